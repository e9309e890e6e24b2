"""Two- and three-leg connection analyses over flight records.

The headline question: over June 2007 to May 2008, what is the mean total arrival
delay of same-day ORD -> X -> JFK connections? Variants list the pairs, group them
by month, hub or route, pick the best onward leg, or run the whole job from raw
comma-separated lines with staged text in between.

Analyses that only need counts and means use the running sums of
``skytrack.operators.connections``; only the listing analyses join legs row by row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrack.operators import filters
from skytrack.operators.connections import (
    best_onward_connection, connection_pairs, connection_summary,
    pairs_in_order, pairs_in_order_but_late, planned_connection_outcomes, three_leg_summary)
from skytrack.operators.ranking import global_rank
from skytrack.session import new_work_dir, stored
from skytrack.sources import delimited
from skytrack.sources.flight_lines import parse_lines, read_line_files
from skytrack.tables import FLIGHT_LINES, FLIGHTS, read_table

WINDOW = filters.DEFAULT_WINDOW
ORIGIN, DEST = filters.DEFAULT_ORIGIN, filters.DEFAULT_DEST

# The fields a connection needs, as parsed from raw lines.
LINE_FIELDS = ["year", "month", "flight_date", "origin", "dest", "dep_time", "arr_time",
               "arr_delay", "cancelled", "diverted"]

# Origin, connecting airport and destination of a two-leg trip all differ.
DISTINCT_AIRPORTS = "origin <> dest AND hub <> dest AND hub <> origin"

MEAN_SCHEMA = T.StructType([
    T.StructField("avg_total_delay", T.DoubleType()),
    T.StructField("n_pairs", T.LongType()),
])

PAIR_TEXT_SCHEMA = T.StructType([
    T.StructField("flight_date", T.DateType()),
    T.StructField("total_delay", T.DoubleType()),
])


# ---------------------------------------------------------------- DataFrame level

def two_leg_pairs(flights: DataFrame, origin: str = ORIGIN, dest: str = DEST,
                  start=WINDOW[0], end=WINDOW[1]) -> DataFrame:
    """Every same-day origin -> hub -> dest connection with its total delay."""
    legs = filters.completed_legs(flights, start, end)
    return connection_pairs(filters.first_legs(legs, origin, dest),
                            filters.second_legs(legs, origin, dest))


def two_leg_mean_delay(flights: DataFrame, origin: str = ORIGIN, dest: str = DEST,
                       start=WINDOW[0], end=WINDOW[1], window_on: str = "inputs") -> DataFrame:
    """One row (avg_total_delay, n_pairs), or none when no pair exists.

    ``window_on`` says which legs the month window tests: ``both_legs`` (also called
    ``inputs``) or only the ``first_leg``. A test of one leg's own month gives the same
    pairs before and after pairing, so it is applied before. Both legs of a pair share a
    date, so the forms agree whenever year and month match the date.
    """
    if window_on not in ("inputs", "both_legs", "first_leg"):
        raise ValueError(f"window_on must be inputs, both_legs or first_leg, not {window_on!r}")
    inside = filters.completed_legs(flights, start, end)
    onward = filters.completed_legs(flights, window=False) if window_on == "first_leg" else inside
    return connection_summary(filters.first_legs(inside, origin, dest),
                              filters.second_legs(onward, origin, dest)).select("avg_total_delay", "n_pairs")


def two_leg_mean_by_month(flights: DataFrame, origin: str = ORIGIN, dest: str = DEST,
                          start=WINDOW[0], end=WINDOW[1]) -> DataFrame:
    """n_pairs and avg_total_delay per first-leg (year, month)."""
    legs = filters.completed_legs(flights, start, end)
    return connection_summary(
        filters.first_legs(legs, origin, dest), filters.second_legs(legs, origin, dest),
        first_keys={"year": F.col("year"), "month": F.col("month")}
    ).select("year", "month", "n_pairs", "avg_total_delay")


def hub_ranking(flights: DataFrame, origin: str = ORIGIN, dest: str = DEST,
                start=WINDOW[0], end=WINDOW[1]) -> DataFrame:
    """Connecting airports ranked by pair count (ties by code), with mean delay."""
    legs = filters.completed_legs(flights, start, end)
    hubs = connection_summary(filters.first_legs(legs, origin, dest),
                              filters.second_legs(legs, origin, dest), group_by=["hub"])
    return global_rank(hubs, [F.desc("n_pairs"), F.asc("hub")]).select(
        "hub", "n_pairs", "avg_total_delay", "rank")


def all_routes_mean_delay(flights: DataFrame, start=WINDOW[0], end=WINDOW[1]) -> DataFrame:
    """Two-leg connection count and mean delay for every (origin A, dest B), A <> B.

    A leg A -> X joins X -> B with X <> A and X <> B; the per-(date, airport, time,
    endpoint) summaries keep the work independent of the data volume.
    """
    legs = filters.completed_legs(flights, start, end)
    return connection_summary(
        legs, legs, first_keys={"origin": F.col("origin")}, second_keys={"dest": F.col("dest")},
        condition=DISTINCT_AIRPORTS).select("origin", "dest", "n_pairs", "avg_total_delay")


def all_routes_by_month(flights: DataFrame, start=WINDOW[0], end=WINDOW[1]) -> DataFrame:
    """As ``all_routes_mean_delay``, per first-leg (year, month) as well."""
    legs = filters.completed_legs(flights, start, end)
    return connection_summary(
        legs, legs,
        first_keys={"origin": F.col("origin"), "year": F.col("year"), "month": F.col("month")},
        second_keys={"dest": F.col("dest")}, condition=DISTINCT_AIRPORTS,
    ).select("origin", "dest", "year", "month", "n_pairs", "avg_total_delay")


def three_leg_mean_delay(flights: DataFrame, origin: str = ORIGIN, dest: str = DEST,
                         start=WINDOW[0], end=WINDOW[1]) -> DataFrame:
    """n_trips and avg_total_delay of origin -> X -> Y -> dest same-day chains."""
    legs = filters.completed_legs(flights, start, end)
    ends = [origin, dest]
    first = legs.where((F.col("origin") == origin) & ~F.col("dest").isin(ends))
    middle = legs.where(~F.col("origin").isin(ends) & ~F.col("dest").isin(ends)
                        & (F.col("origin") != F.col("dest")))
    third = legs.where((F.col("dest") == dest) & ~F.col("origin").isin(ends))
    return three_leg_summary(first, middle, third)


def best_connections(flights: DataFrame, origin: str = ORIGIN, dest: str = DEST,
                     start=WINDOW[0], end=WINDOW[1]) -> DataFrame:
    legs = filters.completed_legs(flights, start, end)
    return best_onward_connection(filters.first_legs(legs, origin, dest),
                                  filters.second_legs(legs, origin, dest))


# ---------------------------------------------------------------- raw-line jobs

def _parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, tables_dir, FLIGHT_LINES), LINE_FIELDS, keep=("line_no",))


def write_mean_result(result: DataFrame, out_dir: str) -> DataFrame:
    """Write (avg_total_delay, n_pairs) as tab-separated text to a new folder; read it back."""
    delimited.write_delimited(result.coalesce(1), out_dir)
    return delimited.read_delimited(result.sparkSession, out_dir, MEAN_SCHEMA)


def two_leg_csv_job(lines: DataFrame, stage_dir: str, out_dir: str, origin: str = ORIGIN, dest: str = DEST,
                    start=WINDOW[0], end=WINDOW[1]) -> DataFrame:
    """The two-step job: stage the pairs as text, then average what was staged.

    Step one writes each pair's flight_date and total_delay as tab-separated text.
    Step two reads that text back, averages, and writes one line
    ``avg_total_delay<TAB>n_pairs`` to ``out_dir``, which must not exist. An error
    in step one raises before step two starts.
    """
    spark = lines.sparkSession
    pairs = two_leg_pairs(parse_lines(lines, LINE_FIELDS, keep=("line_no",)), origin, dest, start, end)
    delimited.write_delimited(pairs.select("flight_date", "total_delay"), stage_dir)
    staged = delimited.read_delimited(spark, stage_dir, PAIR_TEXT_SCHEMA)
    mean = (staged.agg(F.avg("total_delay").alias("avg_total_delay"),
                       F.count(F.lit(1)).alias("n_pairs"))
            .where(F.col("n_pairs") > 0))
    # A null mean is written as an empty field so the count keeps its position.
    delimited.write_text_lines(
        mean.select(F.concat_ws("\t", F.coalesce(F.col("avg_total_delay").cast("string"), F.lit("")),
                                F.col("n_pairs").cast("string")).alias("line")).coalesce(1),
        out_dir)
    out = delimited.read_text_lines(spark, out_dir)
    parts = F.split(F.col("line"), "\t")
    return out.select(parts[0].try_cast("double").alias("avg_total_delay"),
                      parts[1].try_cast("bigint").alias("n_pairs"))


REQUEST_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()), T.StructField("dest", T.StringType()),
    T.StructField("start_month", T.IntegerType()), T.StructField("end_month", T.IntegerType()),
    T.StructField("n_pairs", T.LongType()), T.StructField("avg_total_delay", T.DoubleType())])


def two_leg_folder_job(spark: SparkSession, folder: str, requests: Sequence[tuple[str, str, int, int]],
                       out_dir: str) -> DataFrame:
    """Mean total delay of two-leg connections for routes and ranges of months, from a folder of CSV files.

    A request is (origin, dest, first month, last month), months as 200706. The files are parsed once
    for all requests. The result, a row per request with at least one pair, is written to ``out_dir`` as
    tab-separated text and read back.
    """
    # Airports and months that no request asks for are left out before anything is stored.
    asked = reduce(Column.__or__, [
        ((F.col("origin") == origin) | (F.col("dest") == dest)) & filters.in_month_window(divmod(start, 100), divmod(end, 100))
        for origin, dest, start, end in requests])
    parsed = parse_lines(read_line_files(spark, folder), LINE_FIELDS, keep=())
    legs = stored(filters.completed_legs(parsed, window=False).where(asked), "requested-legs")
    means = [two_leg_mean_delay(legs, origin, dest, divmod(start, 100), divmod(end, 100)).select(
        F.lit(origin).alias("origin"), F.lit(dest).alias("dest"), F.lit(start).alias("start_month"),
        F.lit(end).alias("end_month"), "n_pairs", "avg_total_delay") for origin, dest, start, end in requests]
    delimited.write_delimited(reduce(DataFrame.union, means).coalesce(1), out_dir)
    return delimited.read_delimited(spark, out_dir, REQUEST_SCHEMA)


def filter_first_two_leg(lines: DataFrame, origin: str = ORIGIN, dest: str = DEST,
                         start=WINDOW[0], end=WINDOW[1]) -> DataFrame:
    """Two loads of the lines, each filtered to its leg set before the join."""
    first_src = parse_lines(lines, LINE_FIELDS, keep=("line_no",))
    second_src = parse_lines(lines, LINE_FIELDS, keep=("line_no",))
    first = filters.first_legs(filters.completed_legs(first_src, start, end), origin, dest)
    second = filters.second_legs(filters.completed_legs(second_src, start, end), origin, dest)
    return connection_summary(first, second)


def filter_first_single_scan_two_leg(lines: DataFrame, origin: str = ORIGIN, dest: str = DEST,
                                     start=WINDOW[0], end=WINDOW[1]) -> DataFrame:
    """One parse of the lines feeds both leg sets, split before the join."""
    legs = filters.completed_legs(parse_lines(lines, LINE_FIELDS, keep=("line_no",)), start, end)
    return connection_summary(filters.first_legs(legs, origin, dest), filters.second_legs(legs, origin, dest))


# ---------------------------------------------------------------- (spark, tables_dir) jobs

def two_leg_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ORD -> X -> JFK same-day connection, June 2007 to May 2008."""
    return two_leg_pairs(read_table(spark, tables_dir, FLIGHTS)).select(
        "flight_date", "hub", "first_line_no", "second_line_no", "first_arr_time",
        "second_dep_time", "total_delay")


def two_leg_average_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total delay and count of ORD -> X -> JFK connections."""
    return two_leg_mean_delay(read_table(spark, tables_dir, FLIGHTS)).select(
        "avg_total_delay", "n_pairs")


def two_leg_delay_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return two_leg_mean_by_month(read_table(spark, tables_dir, FLIGHTS))


def connection_hub_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hub_ranking(read_table(spark, tables_dir, FLIGHTS))


def two_leg_delay_all_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_routes_mean_delay(read_table(spark, tables_dir, FLIGHTS))


def two_leg_route_delay_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trend of two-leg connections for every origin/destination pair."""
    return all_routes_by_month(read_table(spark, tables_dir, FLIGHTS))


def three_leg_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return three_leg_mean_delay(read_table(spark, tables_dir, FLIGHTS))


def best_connection_per_first_leg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_connections(read_table(spark, tables_dir, FLIGHTS))


def two_leg_delay_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged two-step job over the raw lines table."""
    work = new_work_dir(spark, "two-leg-csv")
    return two_leg_csv_job(read_table(spark, tables_dir, FLIGHT_LINES),
                           f"{work}/pairs", f"{work}/mean")


def two_leg_delay_filter_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, FLIGHT_LINES)
    return write_mean_result(filter_first_two_leg(lines).select("avg_total_delay", "n_pairs"),
                             new_work_dir(spark, "two-leg-filter-first"))


def two_leg_delay_filter_first_single_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, FLIGHT_LINES)
    result = filter_first_single_scan_two_leg(lines).select("avg_total_delay", "n_pairs")
    return write_mean_result(result, new_work_dir(spark, "two-leg-single-scan"))


def two_leg_delay_join_first_both_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _parsed_lines(spark, tables_dir)
    result = two_leg_mean_delay(parsed, window_on="both_legs")
    return write_mean_result(result, new_work_dir(spark, "two-leg-join-first-both"))


def two_leg_delay_join_first_first_leg(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _parsed_lines(spark, tables_dir)
    result = two_leg_mean_delay(parsed, window_on="first_leg")
    return write_mean_result(result, new_work_dir(spark, "two-leg-join-first-first"))


def connection_reliability(flights: DataFrame, origin: str = ORIGIN, dest: str = DEST,
                           start=WINDOW[0], end=WINDOW[1], limit: float = 30) -> DataFrame:
    """Per pair of carriers: connections, and the share with less than ``limit`` minutes of total delay.

    Legs that agree in everything the result depends on are counted first. Each side then meets the carriers
    of the other, not its legs: running sums count the pairs, and those that are too late, per pair of carriers.
    """
    legs = filters.completed_legs(flights, start, end).where(
        F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull() & F.col("flight_date").isNotNull())

    def side(legs: DataFrame, hub: str, time: str, carrier: str, delay: Column) -> DataFrame:
        # A pair is late when the second delay is at least what the first leaves of the limit: u2 <= u1.
        return (legs.where(F.col(time).isNotNull())
                .groupBy("flight_date", F.col(hub).alias("hub"), F.col(time).alias("t"), F.col("carrier").alias(carrier), delay.alias("u"))
                .agg(F.count("*").alias("n")))

    first = side(filters.first_legs(legs, origin, dest), "dest", "arr_time", "first_carrier", F.col("arr_delay") - limit)
    second = side(filters.second_legs(legs, origin, dest), "origin", "dep_time", "second_carrier", -F.col("arr_delay"))
    place, carriers = ["flight_date", "hub"], ["first_carrier", "second_carrier"]
    firsts = first.join(second.select(*place, "second_carrier").distinct(), place)
    seconds = second.join(first.select(*place, "first_carrier").distinct(), place)
    late = pairs_in_order_but_late(firsts, seconds, [*place, *carriers]).groupBy(*carriers).agg(F.sum("n_late").alias("n_late"))
    pairs = pairs_in_order(firsts, seconds, [*place, *carriers]).groupBy(*carriers).agg(F.sum("n_pairs").alias("n_pairs"))
    reliable = F.col("n_pairs") - F.coalesce("n_late", F.lit(0))
    return (pairs.join(late, carriers, "left").select(*carriers, "n_pairs", reliable.alias("n_reliable"))
            .withColumn("reliable_share", F.col("n_reliable") / F.col("n_pairs")))


def carrier_connection_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connection_reliability(read_table(spark, tables_dir, FLIGHTS))


def missed_connections(flights: DataFrame, origin: str = ORIGIN, dest: str = DEST,
                       start=WINDOW[0], end=WINDOW[1]) -> DataFrame:
    """How often planned connections fail at each hub. Overnight first legs are out."""
    legs = flights.where(F.col("cancelled").isNotNull() & F.col("diverted").isNotNull()
                         & filters.in_month_window(start, end))
    first = filters.first_legs(legs, origin, dest).where("crs_arr_time > crs_dep_time")
    return planned_connection_outcomes(first, filters.second_legs(legs, origin, dest))


def missed_connections_by_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_connections(read_table(spark, tables_dir, FLIGHTS))
