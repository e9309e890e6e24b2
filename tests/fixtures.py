"""Small hand-made tables with known answers (flight codes, ids and values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

LEG_COLUMNS = ("line_no long, year int, month int, flight_date date, origin string, dest string, "
               "dep_time int, arr_time int, arr_delay double, cancelled double, diverted double, "
               "carrier string")

# (flight_date, origin, dest, dep, arr, arr_delay, cancelled, diverted); year and month
# come from the date. Comments give the role of each row.
LEGS = [
    ("2007-06-01", "ORD", "ATL", 800, 1000, 10.0, 0.0, 0.0),    # first leg, first day of window
    ("2007-06-01", "ATL", "JFK", 1100, 1300, 20.0, 0.0, 0.0),   # connects: 30
    ("2007-06-01", "ATL", "JFK", 1500, 1700, 0.0, 0.0, 0.0),    # connects: 10
    ("2007-06-01", "ATL", "JFK", 1200, 1400, None, 0.0, 0.0),   # connects, null total
    ("2007-06-01", "ATL", "JFK", 1000, 1200, 99.0, 0.0, 0.0),   # departs as the first lands
    ("2007-06-01", "ORD", "JFK", 700, 900, 99.0, 0.0, 0.0),     # direct
    ("2007-06-01", "ATL", "JFK", 1600, 1800, 99.0, 1.0, 0.0),   # cancelled
    ("2007-06-01", "ATL", "JFK", 1700, 1900, 99.0, 0.0, 1.0),   # diverted
    ("2007-06-01", "ATL", "JFK", 1800, 2000, 99.0, None, 0.0),  # null flag
    ("2007-06-01", "DFW", "JFK", 1100, 1300, 99.0, 0.0, 0.0),   # another airport
    ("2007-06-02", "ATL", "JFK", 1100, 1300, 99.0, 0.0, 0.0),   # another day
    ("2007-05-31", "ORD", "ATL", 800, 1000, 99.0, 0.0, 0.0),    # before the window
    ("2007-05-31", "ATL", "JFK", 1100, 1300, 99.0, 0.0, 0.0),   # before the window
    ("2008-05-31", "ORD", "DEN", 2300, 100, 5.0, 0.0, 0.0),     # overnight, last window day
    ("2008-05-31", "DEN", "JFK", 600, 1100, 0.0, 0.0, 0.0),     # connects by clock value: 5
    ("2008-06-01", "ORD", "ATL", 800, 1000, 99.0, 0.0, 0.0),    # after the window
    ("2008-06-01", "ATL", "JFK", 1100, 1300, 99.0, 0.0, 0.0),   # after the window
]


def legs_df(spark: SparkSession):
    rows = []
    for i, (d, o, de, dep, arr, delay, c, dv) in enumerate(LEGS, start=1):
        date = dt.date.fromisoformat(d)
        rows.append((i, date.year, date.month, date, o, de, dep, arr, delay, c, dv, "AA"))
    return spark.createDataFrame(rows, LEG_COLUMNS)


MONTHLY_COLUMNS = ("line_no long, received_at timestamp, carrier string, year int, month int, "
                   "day int, flight_num string, origin string, dest string, arr_delay double, "
                   "cancelled double, diverted double")

# (seq, carrier, year, month, flight_num, arr_delay, cancelled); seq is the write order.
MONTHLY = [
    (1, "AA", 2008, 1, "1", 10.0, 0.0),
    (2, "AA", 2008, 1, "2", 10.5, 0.0),     # mean 10.25 rounds up to 11
    (3, "AA", 2008, 2, "1", 30.0, 0.0),
    (4, "AA", 2008, 2, "2", None, 0.0),     # missing delay
    (5, "AA", 2008, 2, "3", 99.0, 1.0),     # cancelled
    (6, "AA", 2007, 1, "1", 99.0, 0.0),     # another year
    (7, "AA", 2008, 10, "1", 7.0, 0.0),     # month 10 sorts after month 2
    (8, "BB", 2008, 1, "1", 10.0, 0.0),
    (9, "BB", 2008, 1, "2", 20.0, 0.0),
    (10, "BB", 2008, 4, "1", 30.0, 0.0),    # after a two-month gap
    (11, "BB", 2008, 4, "2", 50.0, 0.0),
    (12, "BB", 2008, 4, "3", 70.0, 0.0),
    (13, "CC", 2008, 1, "1", 10.0, 0.0),
    (14, "CC", 2008, 1, "1", 40.0, 0.0),    # same key as 13
    (15, "DD", 2008, 1, "1", None, 0.0),    # only a missing delay
    (16, "EE", 2008, 1, "1", 8.0, 0.0),
    (17, "EE", 2008, 1, "1", None, 1.0),    # a later cancellation replaces 16
]


def monthly_df(spark: SparkSession):
    base = dt.datetime(2008, 12, 1)
    rows = [(seq, base + dt.timedelta(minutes=seq), c, y, m, 1, fn, "ORD", "JFK", d, cx, 0.0)
            for seq, c, y, m, fn, d, cx in MONTHLY]
    return spark.createDataFrame(rows, MONTHLY_COLUMNS)


TRACKS = [  # (track_id, song_id, artist_id, year)
    ("T1", "S1", "A1", "2004"),
    ("T2", "S1", "A1", "2000"),   # same song again, on the lower bound
    ("T3", "S2", "A2", "2010"),   # upper bound
    ("T4", "S3", "A1", "1999"),   # too early
    ("T5", "S4", "A2", "2011"),   # only without an upper bound
    ("T6", "S5", "A3", "2005"),   # artist has no tag
    ("T7", "S6", "A2", None),     # no year
]
TAGS = [("A1", "Pop"), ("A1", "Rock"), ("A1", "Jazz"), ("A2", "Pop")]
PLAYS = [("U1", "S1", 1), ("U2", "S1", 2), ("U1", "S2", 5), ("U1", "S3", 100),
         ("U2", "S4", 7), ("U2", "S5", 100), ("U3", "S6", 100), ("U3", "S9", 100)]


def music_dfs(spark: SparkSession):
    tracks = spark.createDataFrame(TRACKS, "track_id string, song_id string, artist_id string, year string")
    tags = spark.createDataFrame(TAGS, "artist_id string, genre string")
    plays = spark.createDataFrame(PLAYS, "user_id string, song_id string, listen_count int")
    return plays, tracks, tags
