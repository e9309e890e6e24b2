"""A keyed table in Spark's bucketed storage, for merges that leave stored rows in place.

Rows are stored in buckets by key, sorted. A merge deals out only the incoming rows by key; each
task reads its bucket of the table, merges and writes the new bucket. No stored row is shuffled,
however large the table has grown.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.functions.expressions import build_key
from skytrack.operators.dedup import latest_per_key
from skytrack.session import new_work_dir
from skytrack.tables import FLIGHT_KEY, FLIGHTS, read_table

KEY = "row_key"
NEWEST = ["received_at", "line_no"]


def write_bucketed(rows: DataFrame, table: str, buckets: int, location: str) -> None:
    """Store rows with a ``row_key`` as table ``table`` over a new folder; an earlier table of that name
    gives way, its files stay."""
    spark = rows.sparkSession
    unnamed = f"{table}_{uuid.uuid4().hex[:8]}"
    rows.write.bucketBy(buckets, KEY).sortBy(KEY).option("path", location).saveAsTable(unnamed)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(f"{table} owns its files and is not replaced")
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER TABLE {unnamed} RENAME TO {table}")


def merged_rows(spark: SparkSession, table: str, incoming: DataFrame, newest: Sequence[str] = NEWEST) -> DataFrame:
    """The table's rows with newer or new ones from ``incoming``; the greatest ``newest`` wins a key."""
    stored = spark.table(table)
    # Dealt out like the stored rows, or the join would deal out both sides again.
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first().data_type)
    new = (latest_per_key(incoming, [KEY], newest).select(KEY, F.struct(*[c for c in stored.columns if c != KEY]).alias("new"))
           .repartition(buckets, KEY))
    order = [F.struct(*[F.col(f"{side}{c}") for c in newest]) for side in ("new.", "")]
    takes = F.col("new").isNotNull() & (F.col(newest[0]).isNull() | (order[0] > order[1]))
    return stored.join(new, KEY, "full_outer").select(
        KEY, *[F.when(takes, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in stored.columns if c != KEY])


def bucketed_flight_merge(spark: SparkSession, tables_dir: str, table: str = "keyed_flights", buckets: int = 64) -> DataFrame:
    """Flight records by key, after the files of 2008 were merged into the stored ones of 2007."""
    columns = [*FLIGHT_KEY, *NEWEST, "flight_date", "arr_delay", "cancelled", "diverted"]
    rows = read_table(spark, tables_dir, FLIGHTS).withColumn(KEY, build_key(FLIGHT_KEY))
    first_year = F.col("source_file").startswith("ontime_2007")
    known, late = (rows.where(c).select(KEY, *columns) for c in (first_year, ~first_year))
    work = new_work_dir(spark, "bucketed-flights")
    write_bucketed(latest_per_key(known, [KEY], NEWEST), table, buckets, f"{work}/first")
    write_bucketed(merged_rows(spark, table, late), table, buckets, f"{work}/merged")
    return spark.table(table).select(KEY, "line_no", "received_at", "flight_date", "arr_delay", "cancelled", "diverted")
