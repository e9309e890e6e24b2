"""Monthly delay pattern on the hand-made table: gaps, rounding, keys and missing delays."""

from __future__ import annotations

from skytrack.plans.monthly import delay_pattern, keyed_delay_pattern, report_lines
from tests.fixtures import monthly_df


def _series(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.carrier, {})[r.month] = r.avg_delay
    return {c: {m: v for m, v in months.items() if v} for c, months in out.items()}


def test_direct_pattern(spark):
    assert _series(delay_pattern(monthly_df(spark))) == {
        "AA": {1: 11, 2: 30, 10: 7}, "BB": {1: 15, 4: 50}, "CC": {1: 25}, "EE": {1: 8}}


def test_every_carrier_has_twelve_slots(spark):
    counts = {r.carrier: r["count"] for r in delay_pattern(monthly_df(spark)).groupBy("carrier").count().collect()}
    assert set(counts.values()) == {12}


def test_keyed_pattern(spark):
    got = _series(keyed_delay_pattern(monthly_df(spark)))
    assert got == {"AA": {1: 11, 2: 15, 10: 7}, "BB": {1: 15, 4: 50}, "CC": {1: 40}, "DD": {}}


def test_report_line_layout(spark):
    lines = {r.carrier: r.line for r in report_lines(delay_pattern(monthly_df(spark))).collect()}
    assert lines["AA"] == ("AA, (1, 11), (2, 30), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0), (8, 0), "
                           "(9, 0), (10, 7), (11, 0), (12, 0)")
