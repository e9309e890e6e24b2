"""Approximate statistics stay inside their stated error bounds (sf0.01)."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from skytrack.plans import approx
from skytrack.tables import FLIGHTS, PLAYS, read_table
from tests.conftest import tables

SF = "sf0.01"


def _within_rank(sorted_values, v, q, tol=0.01):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, v) / n       # share strictly below v
    hi = bisect.bisect_right(sorted_values, v) / n      # share not greater than v
    return v in set(sorted_values) and lo - tol <= q <= hi + tol


def test_distinct_aircraft_within_five_percent(spark):
    f = read_table(spark, tables(SF), FLIGHTS).where("carrier IS NOT NULL AND tail_num IS NOT NULL")
    exact = {(r.carrier, r.year): r.n for r in
             f.groupBy("carrier", "year").agg(F.count_distinct("tail_num").alias("n")).collect()}
    est = {(r.carrier, r.year): r.n_aircraft for r in approx.distinct_aircraft_approx(spark, tables(SF)).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_delay_percentiles_rank_error(spark):
    f = read_table(spark, tables(SF), FLIGHTS).where(
        "cancelled = 0 AND diverted = 0 AND carrier IS NOT NULL AND arr_delay IS NOT NULL")
    values = defaultdict(list)
    for r in f.select("carrier", "arr_delay").collect():
        values[r.carrier].append(r.arr_delay)
    for r in approx.delay_percentiles_approx(spark, tables(SF)).collect():
        vs = sorted(values[r.carrier])
        assert r.n_flights == len(vs)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _within_rank(vs, v, q)


def test_user_total_quantiles(spark):
    plays = read_table(spark, tables(SF), PLAYS)
    totals = sorted(r.t for r in plays.groupBy("user_id").agg(
        F.sum(F.coalesce("listen_count", F.lit(0))).alias("t")).collect())
    rows = approx.listen_count_quantiles_approx(spark, tables(SF)).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.n_users == len(totals) and _within_rank(totals, r.value, r.q)


def test_heavy_hitters(spark):
    songs = [r.song_id for r in read_table(spark, tables(SF), PLAYS).select("song_id").collect()]
    counts, total = Counter(songs), len(songs)
    got = {r.song_id: r.est_rows for r in approx.heavy_hitter_songs_approx(spark, tables(SF)).collect()}
    assert {s for s, c in counts.items() if c > 0.01 * total} <= set(got)
    assert all(counts[s] >= 0.005 * total and abs(got[s] - counts[s]) <= 0.005 * total for s in got)


def test_genre_listeners_within_five_percent(spark):
    from skytrack.plans.genres import genre_distinct_listeners, genre_listeners_approx
    exact = {r.genre: r.n_listeners for r in genre_distinct_listeners(spark, tables(SF)).collect()}
    est = {r.genre: r.n_listeners for r in genre_listeners_approx(spark, tables(SF)).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


def test_rolling_years_come_from_stored_summaries(spark):
    from skytrack.plans.month_summaries import carrier_rolling_year_approx

    values, aircraft = defaultdict(list), defaultdict(set)
    f = read_table(spark, tables("odd"), FLIGHTS).where(
        "cancelled = 0 AND diverted = 0 AND carrier IS NOT NULL AND arr_delay IS NOT NULL")
    for r in f.select("carrier", "year", "month", "arr_delay", "tail_num").collect():
        values[r.carrier, r.year * 12 + r.month].append(r.arr_delay)
        aircraft[r.carrier, r.year * 12 + r.month].add(r.tail_num)
    found = carrier_rolling_year_approx(spark, tables("odd"))
    assert "flights.parquet" not in found._jdf.queryExecution().executedPlan().toString()
    rows = found.collect()
    assert {(r.carrier, r.year * 12 + r.month) for r in rows} == set(values)
    for r in rows:
        window = [(r.carrier, r.year * 12 + r.month - back) for back in range(12)]
        delays = sorted(v for w in window for v in values.get(w, []))
        tails = set().union(*(aircraft.get(w, set()) for w in window)) - {None}
        assert r.n_flights == len(delays) and abs(r.n_aircraft - len(tails)) <= 0.05 * len(tails)
        assert _within_rank(delays, r.p50, 0.5) and _within_rank(delays, r.p90, 0.9)
