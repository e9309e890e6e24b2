"""Loading the delivery feed: parsing, validation, keyed merging and delivery checks.

Flight records arrive in monthly files. Files can repeat records unchanged, carry
corrections of earlier records, or hold records of an earlier month. These jobs
turn raw lines into typed rows, quarantine lines that cannot be read, keep a keyed
table current file by file, and report on repeated and late deliveries.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from skytrack.functions.expressions import month_index
from skytrack.operators.dedup import earliest_per_key, latest_per_key, record_columns
from skytrack.session import new_work_dir
from skytrack.sources.deliveries import numbered, together
from skytrack.sources.flight_lines import (
    TYPED_COLUMNS, classify_lines, good_rows, is_header, quarantine_rows, typed_field, with_record)
from skytrack.sources.versions import (
    partition_name, read_appended, read_version, version_numbers, version_parts, write_version)
from skytrack.tables import DELIVERY_COLUMNS, FLIGHT_KEY, FLIGHT_LINES, FLIGHTS, read_table

# Columns kept per key by the keyed flights table.
MERGED_VALUE_COLUMNS = ["line_no", "flight_date", "arr_delay", "cancelled", "diverted"]
NEWEST = ["received_at", "line_no"]
# Columns that a merge takes from a delivery.
MERGED_COLUMNS = [*FLIGHT_KEY, "received_at", *MERGED_VALUE_COLUMNS]

MAX_COMMITS = 12  # of a feed that is merged whole


# ---------------------------------------------------------------- parsing and validation

def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Typed rows, one per line that is neither a header nor empty."""
    parsed = with_record(lines)
    kept = parsed.where(~is_header(F.col("rec")) & (F.col("line") != ""))
    return kept.select("line_no", "source_file",
                       *[typed_field(F.col("rec"), c) for c in TYPED_COLUMNS])


def validated_load(lines: DataFrame, good_dir: str, quarantine_dir: str) -> DataFrame:
    """Write good lines as typed rows partitioned by year and month, bad lines with a reason.

    Each run adds a new version of both tables, which replaces the last one. Every line
    lands in exactly one of them. Returns the quarantine as written.
    """
    classified = classify_lines(lines)
    write_version(good_rows(classified), good_dir, ["year", "month"])
    write_version(quarantine_rows(classified), quarantine_dir)
    return read_version(lines.sparkSession, quarantine_dir)


def flight_csv_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_flight_lines(read_table(spark, tables_dir, FLIGHT_LINES))


def flight_csv_validated_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "validated-load")
    return validated_load(read_table(spark, tables_dir, FLIGHT_LINES),
                          f"{work}/flights", f"{work}/quarantine").select(
        "line_no", "source_file", "reason", "line")


# ---------------------------------------------------------------- keyed merge, file by file

def merged_flights(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """The keyed table as of a merge, by default the last one."""
    return read_version(spark, table_dir, version)


def merge_rows(rows: DataFrame, table_dir: str, merge: int, newest: Sequence[str], label: str | None = None) -> None:
    """Upsert flight records into a keyed table as merge number ``merge``; the greatest ``newest`` wins a key.

    The table is partitioned by year and month, which are part of the flight key, so new
    records can only collide with those of the months they carry. Those months are read,
    merged and written anew; the new version takes over the others as they are. A merge that
    was already committed is not repeated.
    """
    spark = rows.sparkSession
    done = version_numbers(spark, table_dir)
    if merge in done:
        return
    if earlier := [n for n in done if n < merge]:
        months = [partition_name(r.asDict()) for r in rows.select("year", "month").distinct().collect()]
        rows = rows.unionByName(read_version(spark, table_dir, max(earlier), months))
    write_version(latest_per_key(rows, FLIGHT_KEY, newest), table_dir, ["year", "month"], merge,
                  keep_rest=True, label=label)


def merge_file(spark: SparkSession, delivered: DataFrame, table_dir: str, merge: int,
               label: str | None = None) -> None:
    """Upsert one delivered file into the keyed flights table."""
    merge_rows(delivered.select(*MERGED_COLUMNS), table_dir, merge,
               NEWEST, label)


def merge_deliveries(rows: DataFrame, table_dir: str, files: Sequence[Row]) -> None:
    """Upsert consecutive delivered files into the keyed table at once, as one merge per file.

    ``rows`` have their file's number as ``merge``. Stored are the records that replaced another or were new, with
    the merge that brought them, so the table can be read as of every merge (``flights_as_of``). Records can only
    collide with those of the months they carry; only these are read. One commit publishes all the merges.
    """
    spark, last = rows.sparkSession, files[-1].delivery
    done = version_numbers(spark, table_dir)
    if last in done:
        return
    rows = latest_per_key(rows.select(*FLIGHT_KEY, "merge", "received_at", *MERGED_VALUE_COLUMNS), [*FLIGHT_KEY, "merge"], NEWEST)
    if done:
        months = [F.col("year").eqNullSafe(r.year) & F.col("month").eqNullSafe(r.month)
                  for r in rows.select("year", "month").distinct().collect()]
        rows = rows.unionByName(read_appended(spark, table_dir).drop("version").where(reduce(Column.__or__, months, F.lit(False))))
    # A record has one row per merge at most.
    before = Window.partitionBy(*FLIGHT_KEY).orderBy("merge").rowsBetween(Window.unboundedPreceding, -1)
    stored = F.max(F.struct(*NEWEST)).over(before)
    changes = rows.withColumn("stored", stored).where(
        (F.col("merge") >= files[0].delivery) & (F.col("stored").isNull() | (F.struct(*NEWEST) > F.col("stored")))).drop("stored")
    write_version(changes, table_dir, ["year", "month"], last, label=json.dumps([[f.delivery, f.source_file] for f in files]))


def flights_as_of(spark: SparkSession, table_dir: str, merge: int | None = None) -> DataFrame:
    """The keyed table that ``merge_deliveries`` writes, as of a merge, by default the last one."""
    rows = read_appended(spark, table_dir).drop("version")
    return latest_per_key(rows if merge is None else rows.where(F.col("merge") <= merge), FLIGHT_KEY, NEWEST)


def incremental_merge(flights: DataFrame, state_dir: str, max_files: int | None = None, commits: int = MAX_COMMITS) -> DataFrame:
    """Merge delivered files, oldest first, into ``state_dir/table``; resumable.

    The feed is split once, so that each commit reads only its own files. Every file is a merge of its own, recorded
    with the file's name; a restart goes on after the last one. A feed of many files merges several per commit, to
    need about ``commits`` of them. ``max_files`` stops after that many merges, as a stopped job would.
    """
    spark, table_dir, split = flights.sparkSession, f"{state_dir}/table", f"{state_dir}/deliveries"
    if not version_numbers(spark, split):
        deliveries = numbered(flights.select("source_file", *MERGED_COLUMNS))
        size = together(deliveries.agg(F.max("delivery")).first()[0] or 1, commits)
        write_version(deliveries.withColumn("step", F.floor((F.col("delivery") - 1) / size).cast("int")), split, ["step"], number=0)
    deliveries = read_version(spark, split)
    merged = max(version_numbers(spark, table_dir), default=0)
    # One row per delivered file.
    files = deliveries.select("step", "delivery", "source_file").distinct().where(F.col("delivery") > merged).orderBy("delivery").collect()
    for step, found in groupby(files[:max_files], key=lambda f: f.step):
        group = list(found)
        rows = deliveries.where((F.col("step") == step) & F.col("delivery").between(group[0].delivery, group[-1].delivery))
        merge_deliveries(rows.withColumn("merge", F.col("delivery")), table_dir, group)
    return flights_as_of(spark, table_dir).select(*FLIGHT_KEY, *MERGED_VALUE_COLUMNS)


def flights_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_merge(read_table(spark, tables_dir, FLIGHTS),
                             new_work_dir(spark, "incremental-merge"))


def merge_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each merge did to the keyed table, read back from its versions.

    Every stored record is read once and compared with the same flight's record before it. What a
    merge added to the table's totals is summed up over the merges, one row each.
    """
    values = F.struct("flight_date", "arr_delay", "cancelled", "diverted")
    before = F.lag(values).over(Window.partitionBy(*FLIGHT_KEY).orderBy("merge"))  # a row per merge at most
    delay, old = F.coalesce("arr_delay", F.lit(0.0)), F.coalesce("before.arr_delay", F.lit(0.0))
    is_new = F.col("before").isNull()
    changes = (read_appended(spark, table_dir).select(*FLIGHT_KEY, "merge", "arr_delay", values.alias("now"), before.alias("before"))
               .groupBy("merge").agg(
                   F.count_if(is_new).alias("n_new"), F.count_if(~is_new & ~F.col("before").eqNullSafe(F.col("now"))).alias("n_changed"),
                   (F.count("arr_delay") - F.count("before.arr_delay")).alias("n_delays"), F.sum(delay - old).alias("delays")))
    names = F.explode(F.from_json("label", "array<array<string>>")).alias("file")
    files = version_parts(spark, table_dir).select("label").distinct().select(names).select(
        F.col("file")[0].cast("int").alias("merge"), F.col("file")[1].alias("source_file"))
    so_far = Window.orderBy("merge")  # one row per delivered file
    return (files.join(changes, "merge", "left").fillna(0, ["n_new", "n_changed"]).select(
        F.col("merge").alias("version"), "source_file", F.sum("n_new").over(so_far).alias("n_flights"), "n_new", "n_changed",
        F.try_divide(F.sum("delays").over(so_far), F.sum("n_delays").over(so_far)).alias("avg_arr_delay")))


def flight_table_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivered files one by one, then report on every version of the table."""
    state = new_work_dir(spark, "flight-versions")
    incremental_merge(read_table(spark, tables_dir, FLIGHTS), state)
    return merge_history(spark, f"{state}/table")


# ---------------------------------------------------------------- delivery checks

def first_deliveries(flights: DataFrame) -> DataFrame:
    """The earliest delivery of every distinct record (corrections are other records)."""
    record = record_columns(flights, DELIVERY_COLUMNS)
    return earliest_per_key(flights, record, ["received_at", "line_no"])


def flights_exact_redelivery_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_deliveries(read_table(spark, tables_dir, FLIGHTS)).select("line_no", "source_file")


def flight_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight keys delivered more than once, with their number of distinct versions."""
    f = read_table(spark, tables_dir, FLIGHTS)
    record = record_columns(f, DELIVERY_COLUMNS)
    order = F.struct(F.col("received_at"), F.col("line_no"))
    agg = f.groupBy(*FLIGHT_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in record])).alias("n_versions"),
        F.min(order).alias("_first"), F.max(order).alias("_last"))
    return agg.where(F.col("n_rows") >= 2).select(
        *FLIGHT_KEY, "n_rows", "n_versions",
        F.col("_first.line_no").alias("first_line_no"), F.col("_last.line_no").alias("last_line_no"))


def file_month() -> tuple[Column, Column]:
    """Year and month that a delivered file covers, from its name."""
    return tuple(F.regexp_extract("source_file", r"ontime_(\d{4})_(\d{2})", i).try_cast("int") for i in (1, 2))


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, rows of an earlier month than the file, largest lag."""
    f = read_table(spark, tables_dir, FLIGHTS)
    lag = month_index(*file_month()) - month_index()
    return f.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(lag > 0, True)).alias("n_late"),
        F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).cast("int").alias("max_lag_months"))
