"""Operational reports over flight records: rates, shares, routes, airports, aircraft.

Each is one grouped aggregate (partial aggregation before the shuffle), with a
window only over already-aggregated rows where a share or rank within a group is
needed. Codes compare as exact text, so 'ORD ' and 'ORD' stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrack.functions.expressions import clock_gap_minutes, safe_ratio
from skytrack.operators.filters import flown
from skytrack.operators.ranking import next_in_group
from skytrack.tables import FLIGHTS, read_table


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, True))


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLIGHTS)


def carrier_cancellation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier, year and month: cancellation and diversion counts and rates."""
    f = _flights(spark, tables_dir).where(F.col("carrier").isNotNull())
    agg = f.groupBy("carrier", "year", "month").agg(
        F.count("cancelled").alias("n_flights"),
        _count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        _count_if(F.col("diverted") == 1).alias("n_diverted"))
    return agg.where(F.col("n_flights") > 0).select(
        "carrier", "year", "month", "n_flights", "n_cancelled",
        safe_ratio("n_cancelled", "n_flights").alias("cancel_rate"), "n_diverted",
        safe_ratio("n_diverted", "n_flights").alias("divert_rate"))


def carrier_on_time_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of completed flights per carrier and year arriving under 15 minutes late."""
    f = _flights(spark, tables_dir).where(
        flown() & F.col("arr_delay").isNotNull() & F.col("carrier").isNotNull())
    agg = f.groupBy("carrier", "year").agg(
        F.count(F.lit(1)).alias("n_flights"), _count_if(F.col("arr_delay") < 15).alias("n_on_time"))
    return agg.select("carrier", "year", "n_flights", "n_on_time",
                      safe_ratio("n_on_time", "n_flights").alias("on_time_share"))


def route_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin-destination route: flights, cancellations, delay mean and maximum."""
    f = _flights(spark, tables_dir)
    delay_if_flown = F.when(flown(), F.col("arr_delay"))
    return f.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("n_flights"),
        _count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        F.avg(delay_if_flown).alias("avg_arr_delay"),
        F.max(delay_if_flown).alias("max_arr_delay"))


def airport_daily_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport and day: departures, cancellations, mean departure delay."""
    f = _flights(spark, tables_dir).where(F.col("flight_date").isNotNull())
    return f.groupBy("origin", "flight_date").agg(
        F.count(F.lit(1)).alias("n_departures"),
        _count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        F.avg("dep_delay").alias("avg_dep_delay"))


def delay_by_departure_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay of completed flights by scheduled departure hour (24 is 0)."""
    f = _flights(spark, tables_dir).where(flown() & F.col("arr_delay").isNotNull())
    hour = (F.floor(F.col("crs_dep_time") / 100) % 24).cast("int")
    return f.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("arr_delay").alias("avg_arr_delay"))


def weekday_delay_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay of completed flights per carrier and day of week."""
    f = _flights(spark, tables_dir).where(
        flown() & F.col("arr_delay").isNotNull() & F.col("carrier").isNotNull())
    return f.groupBy("carrier", "day_of_week").agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("arr_delay").alias("avg_arr_delay"))


def tail_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground time between consecutive legs of each aircraft on each day.

    Legs are ordered by (dep_time, line_no) within (tail_num, flight_date); the next
    leg is found with a distributed position join rather than a window, so a
    placeholder tail number carrying very many legs does not land on one task.
    """
    f = _flights(spark, tables_dir).where(
        F.col("tail_num").isNotNull() & F.col("flight_date").isNotNull()
        & F.col("dep_time").isNotNull() & F.col("arr_time").isNotNull()
        & (F.col("cancelled") == 0)
    ).select("line_no", "tail_num", "flight_date", "origin", "dest", "dep_time", "arr_time")
    paired = next_in_group(f, ["tail_num", "flight_date"], ["dep_time", "line_no"],
                           ["line_no", "origin", "dep_time"])
    return paired.select(
        "line_no", "next_line_no", "tail_num", "flight_date", "dest", "next_origin",
        clock_gap_minutes(F.col("next_dep_time"), F.col("arr_time")).alias("ground_minutes"),
        F.coalesce(F.col("dest") == F.col("next_origin"), F.lit(False)).alias("same_airport"))


def aircraft_daily_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs flown, miles and diversions per aircraft per day."""
    f = _flights(spark, tables_dir).where(
        F.col("tail_num").isNotNull() & F.col("flight_date").isNotNull()
        & (F.col("cancelled") == 0))
    return f.groupBy("tail_num", "flight_date").agg(
        F.count(F.lit(1)).alias("n_legs"), F.sum("distance").alias("miles"),
        _count_if(F.col("diverted") == 1).alias("n_diverted"))


def cancellation_code_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights per carrier and month by cause code, with each code's share."""
    f = _flights(spark, tables_dir).where((F.col("cancelled") == 1) & F.col("carrier").isNotNull())
    agg = f.groupBy("carrier", "year", "month", "cancellation_code").agg(
        F.count(F.lit(1)).alias("n_cancelled"))
    # At most one row per cause code in each window partition.
    w = Window.partitionBy("carrier", "year", "month")
    return agg.select("carrier", "year", "month", "cancellation_code", "n_cancelled",
                      safe_ratio(F.col("n_cancelled"), F.sum("n_cancelled").over(w)).alias("share"))


def carrier_share_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's share of an origin's departures, ranked within the origin."""
    f = _flights(spark, tables_dir).where(F.col("carrier").isNotNull())
    agg = f.groupBy("origin", "carrier").agg(F.count(F.lit(1)).alias("n_departures"))
    # At most one row per carrier in each window partition.
    w_all = Window.partitionBy("origin")
    w_rank = Window.partitionBy("origin").orderBy(F.desc("n_departures"), F.asc("carrier"))
    return agg.select("origin", "carrier", "n_departures",
                      safe_ratio(F.col("n_departures"), F.sum("n_departures").over(w_all)).alias("share"),
                      F.row_number().over(w_rank).cast("int").alias("rank"))
