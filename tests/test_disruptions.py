"""Runs of rows across task borders, and the best option from a time on, against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from skytrack.operators.options import best_from
from skytrack.operators.runs import runs_in_groups


def test_runs_cross_partitions_and_stop_at_groups(spark):
    rng = random.Random(4)
    # One group holds most rows, and one of its runs is longer than any partition.
    rows = [("hot", i, 1 if 100 < i < 500 else rng.choice([0, 1, None])) for i in range(600)]
    rows += [(g, i, rng.choice([0, 1, None])) for g in ("a", "z", None) for i in range(20)]
    expected, before = {}, None
    for g, i, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        goes_on = before is not None and before[0] == g and v == 1
        first = before[2] if goes_on else (g, i)
        expected[g, i] = (first, before[1] if goes_on else None)
        before = (g, i, first)
    df = spark.createDataFrame(rows, "g string, i int, v int").repartition(7)
    found = runs_in_groups(df, ["g"], ["i"], ["i"], F.col("v") == 1).collect()
    firsts = {r.run: (r.g, r.i) for r in found if r.before is None}
    assert {(r.g, r.i): (firsts[r.run], r.before and r.before.i) for r in found} == expected


def test_runs_of_no_rows(spark):
    df = spark.createDataFrame([], "g string, i int, v int")
    assert runs_in_groups(df, ["g"], ["i"], ["i"], F.col("v") == 1).count() == 0


def test_best_option_equals_nested_loop(spark):
    rng = random.Random(5)
    asks = [(i, rng.choice("xyz"), rng.randrange(20)) for i in range(60)]
    options = [(rng.choice("xy"), rng.randrange(20), rng.randrange(100)) for _ in range(40)]
    for later in (False, True):
        expected = {}
        for i, k, t in asks:
            values = [v for k2, t2, v in options if k2 == k and (t2 > t or t2 == t and not later)]
            if values:
                expected[i] = min(values)
        found = best_from(spark.createDataFrame(asks, "i int, k string, t int"),
                          spark.createDataFrame(options, "k string, t int, v int"), ["k"], "t", "v", later)
        assert {r.i: r.v for r in found.collect()} == expected
