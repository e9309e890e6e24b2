"""Distributed ranking and numbering against plain Python sorting."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skytrack.operators.ranking import (
    global_rank, next_in_group, positions_in_groups, positions_of_values, top_k, top_k_per_group)


def _data(spark, n=600, seed=3):
    rnd = random.Random(seed)
    # One hot group holds half of the rows; values repeat so ties occur.
    rows = [("hot" if i % 2 == 0 else f"g{rnd.randrange(40)}", rnd.randrange(50), i) for i in range(n)]
    return rows, spark.createDataFrame(rows, "g string, v int, id int").repartition(7)


def test_global_rank_is_a_total_order(spark):
    rows, df = _data(spark)
    got = {r.id: r.rank for r in global_rank(df, [F.desc("v"), F.asc("id")], num_partitions=5).collect()}
    expected = {row[2]: i for i, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[2])), start=1)}
    assert got == expected


def test_positions_span_partitions(spark):
    rows, df = _data(spark)
    got = positions_in_groups(df, ["g"], ["v", "id"], num_partitions=6).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: i for i, r in enumerate(members, start=1)})
    assert {r.id: r.position for r in got} == expected


def test_next_in_group(spark):
    rows, df = _data(spark)
    got = {r.id: r.next_id for r in next_in_group(df, ["g"], ["v", "id"], ["id"]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expected.update({a[2]: b[2] for a, b in zip(members, members[1:])})
    assert got == expected


def test_top_k_and_per_group(spark):
    rows, df = _data(spark)
    top = [r.id for r in top_k(df, [F.desc("v"), F.asc("id")], 5).orderBy("rank").collect()]
    assert top == [r[2] for r in sorted(rows, key=lambda r: (-r[1], r[2]))[:5]]
    per = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 2).collect()
    hot = sorted((r for r in rows if r[0] == "hot"), key=lambda r: (-r[1], r[2]))[:2]
    assert sorted((r.rank, r.id) for r in per if r.g == "hot") == [(1, hot[0][2]), (2, hot[1][2])]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_ranks_of_a_wide_table_are_gapless(spark, adaptive):
    """Columns outside the sort key must not change which rows are numbered."""
    flights = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "flights.parquet"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        got = global_rank(flights, ["line_no"]).agg(
            F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    n = flights.count()
    assert tuple(got) == (n, n, 1, n)


def test_next_in_group_equals_lead_on_a_larger_table(spark):
    flights = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "flights.parquet"))
    copies = spark.range(10).withColumnRenamed("id", "copy")
    legs = flights.where("tail_num is not null").crossJoin(copies).select(
        F.concat("tail_num", F.lit("-"), "copy").alias("tail"), "flight_date", "dep_time",
        (F.col("line_no") * 10 + F.col("copy")).alias("line"), "origin", "dest_city")
    got = next_in_group(legs, ["tail"], ["dep_time", "line"], ["line"]).select("line", "next_line")
    order = Window.partitionBy("tail").orderBy("dep_time", "line")
    expected = legs.select("line", F.lead("line").over(order).alias("next_line")).where("next_line is not null")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty()


def test_positions_of_values_equal_a_sort(spark):
    # One value holds most rows and fills several blocks, the last of them in full.
    rows = [("a", 10)] * 12 + [("a", 2)] * 3 + [("b", 1)] + [("a", 3)] + [(None, 5)] * 4
    expected = []
    for group in ("a", "b", None):
        values = sorted(v for g, v in rows if g == group)
        expected += [(group, i, v) for i, v in enumerate(values, start=1)]
    df = spark.createDataFrame(rows, "g string, v int")
    found = [tuple(r) for r in positions_of_values(df, ["g"], "v", block=4).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert positions_of_values(df.limit(0), ["g"], "v").isEmpty()
