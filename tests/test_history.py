"""Histories whose groups span many partitions, against plain Python."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from skytrack.operators.history import changes_in_groups
from skytrack.plans.history import records_as_of, version_history
from skytrack.tables import FLIGHTS, read_table
from tests.conftest import tables


def by_scan(rows):
    out = []
    for group, members in itertools.groupby(sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])), key=lambda r: r[0]):
        members = list(members)
        kept = [r for i, r in enumerate(members) if i == 0 or r[2] != members[i - 1][2]]
        ends = [r[1] for r in kept[1:]] + [None]
        out += [(*r, n, end) for n, (r, end) in enumerate(zip(kept, ends), 1)]
    return sorted(out, key=repr)


def test_changes_cross_partitions(spark):
    rng = random.Random(4)
    # One group holds most rows, with long stretches without a change; some groups and values are null.
    rows = [(rng.choices(["hot", "a", "b", None], [20, 1, 1, 1])[0], i, None if i % 977 < 300 else i // 400) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, at int, v int")
    for parts in ("1", "8", "50"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            found = changes_in_groups(df, ["g"], ["at"], ["v"], "at").collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert sorted(map(tuple, found), key=repr) == by_scan(rows)
    assert changes_in_groups(df.limit(0), ["g"], ["at"], ["v"], "at").count() == 0


def test_every_key_has_one_open_version(spark):
    flights = read_table(spark, tables("odd"), FLIGHTS)
    history = version_history(flights)
    keys = flights.select("carrier", "year", "month", "day", "flight_num", "origin", "dest").distinct().count()
    assert history.where("valid_to is null").count() == keys
    assert records_as_of(history, F.lit("2100-01-01").cast("timestamp")).count() == keys
    assert records_as_of(history, F.lit("2000-01-01").cast("timestamp")).count() == 0
