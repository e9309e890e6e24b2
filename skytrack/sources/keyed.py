"""The keyed flight table: one stored line per flight key.

A load replaces the whole table (so reloading never accumulates) with one row
per key: the key text, the winning line's number and every field of that line,
plus typed copies of the fields the monthly job filters on. The table is
partitioned by year, so a scan for one year reads one partition and the
cancelled filter is pushed into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.functions.text import field_at, parse_double, parse_int
from skytrack.sources.flight_lines import keyed_lines
from skytrack.sources.versions import read_version, write_version

# Typed columns stored beside the raw fields, by 0-based field position.
TYPED_KEYED_COLUMNS = {
    "year": (0, "int"),
    "month": (2, "int"),
    "carrier": (6, "string"),
    "arr_delay": (37, "double"),
    "cancelled": (41, "double"),
}


def _typed(fields, pos: int, kind: str):
    raw = field_at(fields, pos)
    if kind == "int":
        return parse_int(raw)
    if kind == "double":
        return parse_double(raw)
    return raw


def keyed_table_rows(lines: DataFrame) -> DataFrame:
    """row_key, line_no, fields and the typed filter columns, one row per key."""
    keyed = keyed_lines(lines)
    return keyed.select("row_key", "line_no", "fields", *[
        _typed(F.col("fields"), pos, kind).alias(name)
        for name, (pos, kind) in TYPED_KEYED_COLUMNS.items()])


def load_keyed_table(lines: DataFrame, target: str) -> None:
    """Replace the table at ``target`` with the keyed rows of ``lines``."""
    write_version(keyed_table_rows(lines), target, ["year"])


def scan_keyed_table(spark: SparkSession, target: str, equals: Mapping[str, object] | None = None,
                     columns: list[str] | None = None) -> DataFrame:
    """Rows of the keyed table passing every column = value test (pushed to the scan)."""
    df = read_version(spark, target)
    for c, v in (equals or {}).items():
        df = df.where(F.col(c) == F.lit(v))
    return df.select(*columns) if columns else df
