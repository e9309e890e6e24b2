"""What disruptions do to the rest of a day: delays handed on, and ways around cancelled flights.

Both jobs keep one record per flight, the one delivered last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.operators.dedup import latest_per_key
from skytrack.operators.filters import flown
from skytrack.operators.options import best_from
from skytrack.operators.runs import runs_in_groups
from skytrack.tables import FLIGHT_KEY, FLIGHTS, read_table


def _records(flights: DataFrame, *columns: str) -> DataFrame:
    """The newest record of each flight."""
    rows = flights.select(*dict.fromkeys([*FLIGHT_KEY, "received_at", "line_no", *columns]))
    return latest_per_key(rows, FLIGHT_KEY, ["received_at", "line_no"])


def delay_chains(flights: DataFrame) -> DataFrame:
    """Late flights that held up later flights of the same aircraft on the same day.

    A flight hands delay on to the aircraft's next one if that leaves from where it landed, and both were
    late: the smaller of its arrival delay and the other's departure delay. A chain is a flight
    that was handed no delay and the unbroken run of flights after it that were.
    """
    legs = _records(flights, "tail_num", "flight_date", "crs_dep_time", "dep_delay", "arr_delay", "cancelled").where(
        (F.col("cancelled") == 0) & F.col("tail_num").isNotNull() & F.col("flight_date").isNotNull())
    held_up = (F.col("before.dest") == F.col("origin")) & (F.col("before.arr_delay") > 0) & (F.col("dep_delay") > 0)
    linked = runs_in_groups(legs.select("tail_num", "flight_date", "crs_dep_time", "line_no", "origin", "dest", "dep_delay", "arr_delay"),
                            ["tail_num", "flight_date"], ["crs_dep_time", "line_no"], ["dest", "arr_delay"], held_up)
    starts = F.col("before").isNull()
    chains = linked.groupBy("run").agg(
        F.max(F.when(starts, F.struct("line_no", "tail_num", "flight_date", "origin"))).alias("first"),
        F.count_if(~starts).cast("int").alias("n_held_up"),
        F.sum(F.when(~starts, F.least("before.arr_delay", "dep_delay"))).alias("inherited_minutes"))
    return chains.where("n_held_up > 0").select("first.*", "n_held_up", "inherited_minutes")


def delay_knock_on(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_chains(read_table(spark, tables_dir, FLIGHTS))


def replacements(flights: DataFrame) -> DataFrame:
    """For each cancelled flight, the earliest same-day way to its destination: one leg, or two by way of a third airport.

    A replacement leaves at or after the cancelled flight's planned departure. Of those that arrive first,
    direct ones win, then the smaller line numbers. Legs are summarised per airports and clock times
    before anything is paired, and only routes with a cancelled flight that day are looked into.
    """
    records = _records(flights, "flight_date", "crs_dep_time", "dep_time", "arr_time", "cancelled", "diverted")
    cancelled = records.where("cancelled = 1").select("line_no", "flight_date", "origin", "dest", F.col("crs_dep_time").alias("time"))
    legs = (records.where(flown() & F.col("flight_date").isNotNull() & (F.col("arr_time") > F.col("dep_time")))
            .groupBy("flight_date", "origin", "dest", F.col("dep_time").alias("time"), "arr_time").agg(F.min("line_no").alias("line_no")))

    routes = cancelled.select("flight_date", "origin", "dest").distinct()
    # Each first leg towards a hub asks for the best leg from there, leaving later than it lands.
    firsts = (legs.select("flight_date", "origin", F.col("dest").alias("hub"), F.col("time").alias("leaves"),
                          F.col("arr_time").alias("time"), F.col("line_no").alias("first_line_no"))
              .join(routes, ["flight_date", "origin"]).where("hub <> dest AND hub <> origin"))
    onward = legs.select("flight_date", F.col("origin").alias("hub"), "dest", "time", F.struct("arr_time", "line_no").alias("onward"))
    two = best_from(firsts, onward, ["flight_date", "hub", "dest"], "time", "onward", later=True).select(
        "flight_date", "origin", "dest", F.col("leaves").alias("time"),
        F.struct(F.col("onward.arr_time").alias("arr_time"), F.lit(2).alias("n_legs"), "first_line_no",
                 F.col("onward.line_no").alias("second_line_no")).alias("way"))
    one = legs.select("flight_date", "origin", "dest", "time", F.struct(
        "arr_time", F.lit(1).alias("n_legs"), F.col("line_no").alias("first_line_no"),
        F.lit(None).cast("long").alias("second_line_no")).alias("way"))

    route = ["flight_date", "origin", "dest"]
    ways = one.union(two).groupBy(*route, "time").agg(F.min("way").alias("way"))
    found = best_from(cancelled.select(*route, "time").distinct(), ways, route, "time", "way")
    return cancelled.join(found, [*route, "time"], "left").select(
        "line_no", "origin", "dest", F.coalesce("way.n_legs", F.lit(0)).alias("n_legs"), "way.first_line_no",
        "way.second_line_no", "way.arr_time")


def cancelled_flight_rebooking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replacements(read_table(spark, tables_dir, FLIGHTS))
