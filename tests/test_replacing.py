"""Tables that a later run replaces: readers see only the new rows, and no file is deleted."""

from __future__ import annotations

from pyspark.sql import functions as F

from skytrack.plans.genres import top_genres_since_2000
from skytrack.plans.ingest import merge_file, merged_flights
from skytrack.sources.keyed import load_keyed_table, scan_keyed_table
from skytrack.tables import FLIGHT_LINES, FLIGHTS, read_table
from tests.conftest import tables


def _files(folder):
    return {p for p in folder.rglob("*.parquet")}


def test_keyed_load_replaces_the_table_and_spares_other_files(spark, tmp_path):
    lines = read_table(spark, tables("odd"), FLIGHT_LINES)
    other = tmp_path / "notes.txt"
    other.write_text("not part of the table")
    load_keyed_table(lines, str(tmp_path))
    before = _files(tmp_path)
    some = lines.where(F.col("line_no") % 3 == 0)
    load_keyed_table(some, str(tmp_path))
    numbers = {r.line_no for r in scan_keyed_table(spark, str(tmp_path)).collect()}
    assert numbers and numbers <= {r.line_no for r in some.collect()}
    assert other.exists() and before <= _files(tmp_path)


def test_result_table_is_replaced(spark):
    first = top_genres_since_2000(spark, tables("odd")).collect()
    assert top_genres_since_2000(spark, tables("odd")).collect() == first
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith("top_genres")] == ["top_genres_since_2000"]


def test_a_repeated_merge_changes_nothing(spark, tmp_path):
    flights = read_table(spark, tables("sf0.001"), FLIGHTS)
    table = str(tmp_path / "table")
    parts = [flights.where(F.col("line_no") % 2 == k) for k in (0, 1)]
    for k in (0, 1, 1, 0):
        merge_file(spark, parts[k], table, k)
    direct = str(tmp_path / "direct")
    merge_file(spark, flights, direct, 0)
    got, expected = (merged_flights(spark, t) for t in (table, direct))
    assert got.count() == expected.count() and got.exceptAll(expected.select(got.columns)).isEmpty()
