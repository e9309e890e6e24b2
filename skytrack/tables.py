"""The input tables and their declared schemas.

Tables are Parquet, one folder (or file) per table below a tables folder. Readers
never infer schemas from text; the declared schemas below are used wherever text
is read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLIGHTS = "flights"
FLIGHT_LINES = "flight_lines"
PLAYS = "plays"
TRACKS = "tracks"
ARTIST_TAGS = "artist_tags"

# The flight key: one scheduled flight on one day.
FLIGHT_KEY = ["carrier", "year", "month", "day", "flight_num", "origin", "dest"]

# Columns that describe a delivery rather than the record itself.
DELIVERY_COLUMNS = ["line_no", "source_file", "received_at"]

# Music tables as declared for tab-separated text (no header, no quoting).
PLAYS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("listen_count", T.IntegerType()),
])

ARTIST_TAGS_SCHEMA = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("genre", T.StringType()),
])

# The fourteen text fields of a track record, in delivered order.
TRACK_FIELDS = ["track_id", "title", "song_id", "release", "artist_id", "artist_mbid",
                "artist_name", "duration", "artist_familiarity", "artist_hotness", "year",
                "digital_id", "shs_perf", "shs_work"]
TRACKS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRACK_FIELDS])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
