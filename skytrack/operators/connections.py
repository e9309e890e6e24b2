"""Same-day connections between flight legs.

A connection pairs a first leg with a second leg on the same flight date where
the first leg's destination is the second leg's origin (the hub) and the second
leg departs strictly after the first arrives, comparing hhmm clock values as
integers. Carriers need not match and every qualifying pair of rows counts.

Two strategies:

* ``connection_pairs`` lists every pair: an equi-join on (flight_date, hub) with
  the time test as a residual condition. The output is the pairs themselves, so
  the work is proportional to it; adaptive skew-join handling splits a hot
  (date, hub) key across tasks.
* ``connection_summary`` and friends only need counts and delay sums. Each side is
  first aggregated per (date, hub, clock time); clock times and airports are fixed
  domains, so both sides shrink to a size independent of the data volume before
  the shuffle. A running sum over time per (date, hub) then gives every arrival the
  totals of all later departures in one pass. Pair counts and delay totals are
  rebuilt exactly from the per-side counts and sums: for n1 first legs (nn1 with a
  delay summing s1) and n2 second legs (nn2, s2), pairs = n1*n2, pairs with both
  delays = nn1*nn2 and their total delay = s1*nn2 + s2*nn1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrack.functions.expressions import clock_gap_minutes, hhmm_minutes


def connection_pairs(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every (first, second) connection with its total arrival delay.

    Returns flight_date, hub, first_line_no, second_line_no, first_arr_time,
    second_dep_time, total_delay (null if either leg's delay is null), plus the
    first leg's year and month.
    """
    f = first.select(
        F.col("flight_date").alias("f_date"), F.col("dest").alias("f_hub"),
        F.col("line_no").alias("first_line_no"), F.col("arr_time").alias("first_arr_time"),
        F.col("arr_delay").alias("f_delay"), F.col("year").alias("year"),
        F.col("month").alias("month"))
    s = second.select(
        F.col("flight_date").alias("s_date"), F.col("origin").alias("s_hub"),
        F.col("line_no").alias("second_line_no"), F.col("dep_time").alias("second_dep_time"),
        F.col("arr_delay").alias("s_delay"))
    cond = ((f.f_date == s.s_date) & (f.f_hub == s.s_hub)
            & (s.second_dep_time > f.first_arr_time))
    return f.join(s, cond, "inner").select(
        F.col("f_date").alias("flight_date"), F.col("f_hub").alias("hub"),
        "first_line_no", "second_line_no", "first_arr_time", "second_dep_time",
        (F.col("f_delay") + F.col("s_delay")).alias("total_delay"), "year", "month")


def _leg_summary(legs: DataFrame, hub_col: str, time_col: str,
                 keys: Mapping[str, Column] | None = None) -> DataFrame:
    """Per (date, hub, clock time t, keys): rows n, rows with a delay nn, delay sum s."""
    grouped = legs.where(F.col(time_col).isNotNull() & F.col("flight_date").isNotNull()
                         & F.col(hub_col).isNotNull())
    return grouped.groupBy(
        F.col("flight_date").alias("date"), F.col(hub_col).alias("hub"), F.col(time_col).alias("t"),
        *[expr.alias(name) for name, expr in (keys or {}).items()]).agg(
        F.count(F.lit(1)).alias("n"), F.count("arr_delay").alias("nn"),
        F.coalesce(F.sum("arr_delay"), F.lit(0.0)).alias("s"))


def _with_partners(legs: DataFrame, others: DataFrame, later: bool = True,
                   keys: Sequence[str] = ()) -> DataFrame:
    """Add other_n, other_nn, other_s: totals of ``others`` strictly later (or earlier) than each leg.

    Both sides share date, hub, t and ``keys``. Legs without a partner go. Per (date, hub,
    keys) one running sum over time passes each summary once.
    """
    partners = others.select("date", "hub", "t", *keys, F.col("n").alias("_n"), F.col("nn").alias("_nn"),
                             F.col("s").alias("_s"), F.lit(False).alias("_leg"))
    marked = legs.withColumn("_leg", F.lit(True)).unionByName(partners, allowMissingColumns=True)
    # Legs come before partners of the same time, whose sums therefore miss them.
    w = (Window.partitionBy("date", "hub", *keys)
         .orderBy(F.desc("t") if later else F.asc("t"), F.desc("_leg"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (marked.select(*legs.columns, "_leg",
                          *[F.sum(f"_{c}").over(w).alias(f"other_{c}") for c in ("n", "nn", "s")])
            .where(F.col("_leg") & (F.col("other_n") > 0)).drop("_leg"))


def _pair_stats() -> tuple[Column, Column, Column]:
    """Pair count, pairs with both delays, and their delay total of a leg group and its partners."""
    return (F.col("n") * F.col("other_n"), F.col("nn") * F.col("other_nn"),
            F.col("s") * F.col("other_nn") + F.col("other_s") * F.col("nn"))


def pair_totals(first: DataFrame, second: DataFrame,
                first_keys: Mapping[str, Column] | None = None,
                second_keys: Mapping[str, Column] | None = None,
                condition: Column | str | None = None,
                group_by: list[str] | None = None) -> DataFrame:
    """Pair counts and delay totals of connections, grouped by the given keys.

    ``first_keys`` / ``second_keys`` are extra grouping columns taken from each
    side (name -> expression over that side's legs); ``group_by`` chooses which of
    them (or ``hub``) the result is grouped by, default all keys. ``condition`` is a
    pair test over those columns and ``hub``. Returns the group columns and n_pairs
    (all pairs), n_both (pairs where both legs have a delay) and total (their summed
    total delay).
    """
    f = _leg_summary(first, "dest", "arr_time", first_keys)
    s = _leg_summary(second, "origin", "dep_time", second_keys)
    if second_keys:
        # Later departures per arrival time and second key, looked up by every first leg group.
        ends = s.select("date", "hub", *second_keys).distinct()
        times = f.select("date", "hub", "t").distinct().join(ends, ["date", "hub"])
        pairs = f.join(_with_partners(times, s, keys=list(second_keys)), ["date", "hub", "t"])
    else:
        pairs = _with_partners(f, s)
    if condition is not None:
        pairs = pairs.where(condition)
    keys = group_by if group_by is not None else [*(first_keys or {}), *(second_keys or {})]
    n, both, total = _pair_stats()
    return pairs.groupBy(*keys).agg(F.sum(n).cast("bigint").alias("n_pairs"),
                                    F.sum(both).cast("bigint").alias("n_both"), F.sum(total).alias("total"))


def mean_of_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate ``pair_totals`` rows to n_pairs and avg_total_delay per keys.

    With no keys the result is one row, or none when there are no pairs.
    """
    agg = [F.sum("n_pairs").cast("bigint").alias("n_pairs"),
           F.try_divide(F.sum("total"), F.sum("n_both").cast("double")).alias("avg_total_delay")]
    if keys:
        return totals.groupBy(*keys).agg(*agg)
    return totals.agg(*agg).where(F.col("n_pairs") > 0)


def connection_summary(first: DataFrame, second: DataFrame,
                       first_keys: Mapping[str, Column] | None = None,
                       second_keys: Mapping[str, Column] | None = None,
                       condition: Column | str | None = None,
                       group_by: list[str] | None = None) -> DataFrame:
    """n_pairs and avg_total_delay of connections grouped by the keys (see pair_totals)."""
    keys = group_by if group_by is not None else (list(first_keys or {}) + list(second_keys or {}))
    totals = pair_totals(first, second, first_keys, second_keys, condition, keys)
    return mean_of_totals(totals, keys)


def best_onward_connection(first: DataFrame, second: DataFrame) -> DataFrame:
    """For each first leg, the onward leg that departs earliest after it lands.

    Ties on departure time go to the smaller second line_no. An as-of lookup, not a
    pair listing: second legs are reduced to the best row per (date, hub, departure
    time) and first legs to their distinct (date, hub, arrival time); a running
    window over those bounded summaries finds each arrival's next departure, and
    the answer is joined back to the first legs.
    """
    s = (second.where(F.col("dep_time").isNotNull() & F.col("flight_date").isNotNull())
         .groupBy(F.col("flight_date").alias("d"), F.col("origin").alias("hub"),
                  F.col("dep_time").alias("t"))
         .agg(F.min(F.struct(F.col("line_no"), F.col("arr_delay"))).alias("b"))
         .select("d", "hub", "t", F.lit(0).alias("kind"),
                 F.struct(F.col("t").alias("dep_time"), F.col("b.line_no").alias("line_no"),
                          F.col("b.arr_delay").alias("arr_delay")).alias("best")))
    arrivals = (first.where(F.col("arr_time").isNotNull())
                .select(F.col("flight_date").alias("d"), F.col("dest").alias("hub"),
                        F.col("arr_time").alias("t"))
                .distinct()
                .select("d", "hub", "t", F.lit(1).alias("kind"),
                        F.lit(None).cast(s.schema["best"].dataType).alias("best")))
    # Descending time, arrivals before departures at equal time: every departure
    # that precedes an arrival row departs strictly later than it.
    w = (Window.partitionBy("d", "hub").orderBy(F.desc("t"), F.desc("kind"))
         .rowsBetween(Window.unboundedPreceding, -1))
    nxt = (s.unionByName(arrivals)
           .withColumn("next", F.last("best", ignorenulls=True).over(w))
           .where((F.col("kind") == 1) & F.col("next").isNotNull())
           .select("d", "hub", "t", "next"))
    f = first.select(F.col("line_no").alias("first_line_no"), F.col("flight_date"),
                     F.col("dest").alias("f_hub"), F.col("arr_time").alias("f_t"),
                     F.col("arr_delay").alias("f_delay"))
    j = f.join(nxt, (f.flight_date == nxt.d) & (f.f_hub == nxt.hub) & (f.f_t == nxt.t), "inner")
    return j.select(
        "first_line_no",
        F.col("next.line_no").alias("second_line_no"),
        "flight_date",
        F.col("f_hub").alias("hub"),
        clock_gap_minutes(F.col("next.dep_time"), F.col("f_t")).alias("layover_minutes"),
        (F.col("f_delay") + F.col("next.arr_delay")).alias("total_delay"))


def three_leg_summary(first: DataFrame, middle: DataFrame, third: DataFrame) -> DataFrame:
    """n_trips and avg_total_delay of first -> middle -> third same-day chains.

    Middle legs, summarised per departure and arrival, get the totals of the first legs that
    landed before them. Re-summarised per arrival, those two-leg chains get the totals of the
    third legs that leave later. Each step is one running sum over time.
    """
    middles = _leg_summary(middle.where(F.col("arr_time").isNotNull()), "origin", "dep_time",
                           {"next_hub": F.col("dest"), "next_t": F.col("arr_time")})
    n, both, total = _pair_stats()
    chains = (_with_partners(middles, _leg_summary(first, "dest", "arr_time"), later=False)
              .groupBy("date", F.col("next_hub").alias("hub"), F.col("next_t").alias("t"))
              .agg(F.sum(n).alias("n"), F.sum(both).alias("nn"), F.sum(total).alias("s")))
    return (_with_partners(chains, _leg_summary(third, "origin", "dep_time"))
            .agg(F.sum(n).cast("bigint").alias("n_trips"),
                 F.try_divide(F.sum(total), F.sum(both).cast("double")).alias("avg_total_delay"))
            .where(F.col("n_trips") > 0))


def pairs_in_order(firsts: DataFrame, seconds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: ``n_pairs``, the pairs with a greater ``t`` on the second side, by one running sum of counts ``n``."""
    w = Window.partitionBy(*keys).orderBy("t", "first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = [side.groupBy(*keys, "t").agg(F.sum("n").alias("n")).withColumn("first", F.lit(is_first))
             for side, is_first in ((firsts, True), (seconds, False))]  # second sides of the same t come before
    met = sides[0].union(sides[1]).withColumn("met", F.sum(F.when(F.col("first"), F.col("n"))).over(w))
    return met.where("not first and met > 0").groupBy(*keys).agg(F.sum(F.col("n") * F.col("met")).alias("n_pairs"))


def pairs_in_order_but_late(firsts: DataFrame, seconds: DataFrame, keys: Sequence[str], bits: int = 12) -> DataFrame:
    """Per ``keys``: ``n_late``, the pairs with a greater ``t`` but no greater ``u`` on the second side.

    Both sides hold ``keys``, ``t`` (an int below 2**bits), ``u`` and a count ``n``. Two conditions of
    order can't share one running sum, so ``t`` is split by bits: the second ``t`` is greater exactly
    when the two agree above some bit that is 0 in the first and 1 in the second. For each bit, rows
    that agree above it meet in one group, where a running sum over ``u`` counts. No pair is formed.
    """
    def by_bit(side: DataFrame, value: int) -> DataFrame:
        bit = F.explode(F.sequence(F.lit(0), F.lit(bits - 1))).alias("bit")
        return (side.select(*keys, "t", "u", "n", bit).where(F.expr("shiftright(t, bit) & 1") == value)
                .select(*keys, "u", "bit", F.expr("shiftright(t, bit + 1)").alias("above"),
                        F.lit(value == 0).alias("first"), "n"))

    w = (Window.partitionBy(*keys, "bit", "above").orderBy("u", "first")  # second sides of the same u come before
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = by_bit(firsts, 0).union(by_bit(seconds, 1)).withColumn("met", F.sum(F.when(~F.col("first"), F.col("n"))).over(w))
    return met.where("first and met > 0").groupBy(*keys).agg(F.sum(F.col("n") * F.col("met")).alias("n_late"))


def planned_connection_outcomes(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per hub: planned connections, how many broke and how many were missed.

    A connection is planned when the second leg is scheduled to leave after the first is scheduled to
    land. It breaks if either leg is cancelled or diverted, and is missed if the second leg left
    before the first had landed. Connections of flown legs with an unknown delay are left out.
    """
    def side(legs: DataFrame, hub: str, time: str, delay: str) -> DataFrame:
        flown = (F.col("cancelled") != 1) & (F.col("diverted") != 1)
        return (legs.where(F.col("flight_date").isNotNull()).groupBy(
            F.col("flight_date").alias("date"), F.col(hub).alias("hub"), F.col(time).alias("t"),
            F.when(flown, hhmm_minutes(time) + F.col(delay)).alias("u"))
            .agg(F.count("*").alias("n"), F.count_if(flown).alias("s")))

    firsts, seconds = side(first, "dest", "crs_arr_time", "arr_delay"), side(second, "origin", "crs_dep_time", "dep_delay")
    # All pairs, pairs of flown legs (s) and pairs of flown legs with both delays known (nn).
    totals = [x.groupBy("date", "hub", "t").agg(F.sum("n").alias("n"), F.sum("s").alias("s"),
                                                F.sum(F.when(F.col("u").isNotNull(), F.col("n")).otherwise(0)).alias("nn"))
              for x in (firsts, seconds)]
    planned = _with_partners(*totals).groupBy("hub").agg(
        F.sum(F.col("n") * F.col("other_n") - F.col("s") * F.col("other_s")).alias("n_broken"),
        F.sum(F.col("nn") * F.col("other_nn")).alias("n_known"))
    late = (pairs_in_order_but_late(*(x.where("u is not null") for x in (firsts, seconds)), ["date", "hub"])
            .groupBy("hub").agg(F.sum("n_late").alias("n_missed")))
    n_planned, n_missed = F.col("n_broken") + F.col("n_known"), F.coalesce("n_missed", F.lit(0))
    return (planned.join(late, "hub", "left").where(n_planned > 0)
            .select("hub", n_planned.alias("n_planned"), "n_broken", n_missed.alias("n_missed"),
                    ((F.col("n_broken") + n_missed) / n_planned).alias("failed_share")))
