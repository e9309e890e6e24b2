"""Counting pairs under two conditions of order, against a nested loop."""

from __future__ import annotations

import random
from collections import Counter

from skytrack.operators.connections import pairs_in_order_but_late


def test_equals_nested_loop_without_listing_pairs(spark):
    rng = random.Random(9)
    rows = [(rng.choice("xyz"), rng.choice([0, 59, 830, 1200, 2359, 2400]), float(rng.randrange(6)), rng.randrange(1, 4))
            for _ in range(120)]
    firsts, seconds = rows[:60], rows[60:]
    expected = Counter()
    for k, t, u, n in firsts:
        for k2, t2, u2, n2 in seconds:
            if k == k2 and t2 > t and u2 <= u:
                expected[k] += n * n2
    sides = [spark.createDataFrame(r, "k string, t int, u double, n long") for r in (firsts, seconds)]
    found = pairs_in_order_but_late(*sides, ["k"])
    assert {r.k: r.n_late for r in found.collect()} == dict(expected)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
