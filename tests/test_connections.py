"""Two-leg connection rules on a hand-made leg table with known pairs."""

from __future__ import annotations

import pytest

from skytrack.plans.connections import (
    best_connections, hub_ranking, three_leg_mean_delay, two_leg_mean_by_month,
    two_leg_mean_delay, two_leg_pairs)
from tests.fixtures import legs_df


def test_pairs_follow_the_connection_rules(spark):
    totals = sorted((r.total_delay for r in two_leg_pairs(legs_df(spark)).collect()),
                    key=lambda v: (v is None, v))
    assert totals == [5.0, 10.0, 30.0, None]


@pytest.mark.parametrize("window_on", ["inputs", "both_legs", "first_leg"])
def test_mean_delay_forms_agree(spark, window_on):
    rows = two_leg_mean_delay(legs_df(spark), window_on=window_on).collect()
    assert [(r.avg_total_delay, r.n_pairs) for r in rows] == [(15.0, 4)]


def test_no_pairs_gives_no_row(spark):
    assert two_leg_mean_delay(legs_df(spark), origin="ORD", dest="SFO").count() == 0


def test_by_month_and_hub(spark):
    months = {(r.year, r.month): (r.n_pairs, r.avg_total_delay)
              for r in two_leg_mean_by_month(legs_df(spark)).collect()}
    assert months == {(2007, 6): (3, 20.0), (2008, 5): (1, 5.0)}
    hubs = [(r.hub, r.n_pairs, r.rank) for r in hub_ranking(legs_df(spark)).orderBy("rank").collect()]
    assert hubs == [("ATL", 3, 1), ("DEN", 1, 2)]


def test_best_onward_leg(spark):
    best = {r.first_line_no: (r.second_line_no, r.layover_minutes, r.total_delay)
            for r in best_connections(legs_df(spark)).collect()}
    # ORD-ATL lands 10:00: the 11:00 departure (line 2) wins; the 10:00 one does not connect.
    assert best == {1: (2, 60, 30.0), 14: (15, 300, 5.0)}


def test_three_legs(spark):
    rows = spark.createDataFrame(
        [(1, 2007, 6, "ORD", "ATL", 800, 900, 1.0), (2, 2007, 6, "ATL", "DFW", 1000, 1100, 2.0),
         (3, 2007, 6, "DFW", "JFK", 1200, 1300, 3.0), (4, 2007, 6, "DFW", "JFK", 1100, 1300, 9.0),
         (5, 2007, 6, "ATL", "DFW", 1030, 1130, None), (6, 2007, 6, "ATL", "ATL", 1000, 1050, 0.0)],
        "line_no long, year int, month int, origin string, dest string, dep_time int, "
        "arr_time int, arr_delay double").selectExpr(
        "*", "date'2007-06-01' AS flight_date", "0.0 AS cancelled", "0.0 AS diverted")
    out = three_leg_mean_delay(rows).collect()
    # 1-2-3 (6.0) and 1-5-3 (null delay); leg 4 departs at 11:00, not after 11:00.
    assert [(r.n_trips, r.avg_total_delay) for r in out] == [(2, 6.0)]
