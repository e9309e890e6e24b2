"""Raw comma-separated on-time lines: parsing, validation and the keyed load.

Lines arrive as text (one per row, with delivery metadata). Fixed positions are
read with Spark's CSV parser (``from_csv``); where every field of a line is
needed, a regular expression that honours double quotes splits it. Both run in
the JVM, on a table of lines or on text files read with ``spark.read.text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.functions.expressions import build_key
from skytrack.functions.text import (
    csv_field_count, csv_fields, csv_record, field_at, is_decimal, parse_double, parse_int,
    parse_iso_date, record_field)

# 0-based positions of the fields the analyses read, with their types.
FIELD_POSITIONS = {
    "year": (0, "int"),
    "month": (2, "int"),
    "day": (3, "int"),
    "flight_date": (5, "date"),
    "carrier": (6, "string"),
    "flight_num": (10, "string"),
    "origin": (11, "string"),
    "dest": (17, "string"),
    "dep_time": (24, "int"),
    "arr_time": (35, "int"),
    "arr_delay": (37, "double"),
    "cancelled": (41, "double"),
    "diverted": (43, "double"),
}
TYPED_COLUMNS = list(FIELD_POSITIONS)

# Positions of the flight key, in key order: carrier;year;month;day;flight;origin;dest.
KEY_POSITIONS = [6, 0, 2, 3, 10, 11, 17]

# Numeric fields that validation checks, and the minimum field count of a record.
NUMERIC_POSITIONS = [0, 2, 3, 24, 35, 37, 41, 43]
DATE_POSITION = 5
MIN_FIELDS = 44
HEADER_FIRST_FIELD = "Year"


def typed_field(record: Column, name: str) -> Column:
    """A named field of a ``csv_record`` struct, typed."""
    pos, kind = FIELD_POSITIONS[name]
    raw = record_field(record, pos)
    if kind == "int":
        return parse_int(raw).alias(name)
    if kind == "double":
        return parse_double(raw).alias(name)
    if kind == "date":
        return parse_iso_date(raw).alias(name)
    return raw.alias(name)


def with_record(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``rec``: the first 44 fields of each line (all positions the analyses read).

    The parser runs inside a one-row generator (``inline`` of a one-element
    array). Predicates on the parsed fields cannot be pushed below a generator's
    output, so later filters stop there instead of copying the parser into every
    predicate, and each line is parsed exactly once.
    """
    width = MIN_FIELDS
    exploded = lines.select("*", F.inline(F.array(csv_record(F.col(line_col), width))))
    cols = [F.col(f"c{i}") for i in range(width)]
    return exploded.select(*[F.col(c) for c in lines.columns], F.struct(*cols).alias("rec"))


def parse_lines(lines: DataFrame, columns=None, keep=("line_no", "source_file")) -> DataFrame:
    """Typed rows of the chosen fields, one per line (header and blank lines give nulls).

    Each line is parsed once (see ``with_record``) and every typed field is read
    from the parsed record.
    """
    columns = list(columns or TYPED_COLUMNS)
    parsed = with_record(lines.select(*[F.col(k) for k in keep], F.col("line")))
    return parsed.select(*[F.col(k) for k in keep], *[typed_field(F.col("rec"), c) for c in columns])


def is_header(record: Column) -> Column:
    return F.coalesce(record_field(record, 0) == HEADER_FIRST_FIELD, F.lit(False))


def rejection_reason(line: Column, record: Column, n_fields: Column) -> Column:
    """The first failing check of a raw line, or null for a good line."""
    bad_number = F.lit(False)
    for pos in NUMERIC_POSITIONS:
        v = record_field(record, pos)
        bad_number = bad_number | (v.isNotNull() & ~is_decimal(v))
    date_text = record_field(record, DATE_POSITION)
    bad_date = date_text.isNotNull() & parse_iso_date(date_text).isNull()
    return (F.when(is_header(record), F.lit("header"))
            .when(line == "", F.lit("blank"))
            .when(n_fields < MIN_FIELDS, F.lit("short"))
            .when(bad_number, F.lit("bad_number"))
            .when(bad_date, F.lit("bad_date")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parsed record, field count and rejection reason (null when good)."""
    parsed = with_record(lines).withColumn("n_fields", csv_field_count(F.col("line")))
    return parsed.withColumn("reason", rejection_reason(F.col("line"), F.col("rec"), F.col("n_fields")))


def good_rows(classified: DataFrame, keep=("line_no", "source_file")) -> DataFrame:
    """Typed rows of the lines that pass validation."""
    return classified.where(F.col("reason").isNull()).select(
        *keep, *[typed_field(F.col("rec"), c) for c in TYPED_COLUMNS])


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "line_no", "source_file", "reason", "line")


def keyed_lines(lines: DataFrame) -> DataFrame:
    """One row per flight key: every field of the latest line for that key.

    The key joins fields 6, 0, 2, 3, 10, 11 and 17 with ';' (a missing field as
    empty text). The latest line is the one with the greatest
    (received_at, line_no); the choice is a max over a struct, so it is a
    partial-then-final hash aggregate and a hot key never gathers its rows in one
    place.
    """
    tokenised = lines.select("received_at", "line_no", csv_fields(F.col("line")).alias("fields"))
    fields = F.col("fields")
    keyed = tokenised.select(
        build_key([field_at(fields, p) for p in KEY_POSITIONS]).alias("row_key"),
        F.struct(F.col("received_at"), F.col("line_no"), fields.alias("fields")).alias("v"))
    return (keyed.groupBy("row_key").agg(F.max("v").alias("v"))
            .select("row_key", F.col("v.line_no").alias("line_no"),
                    F.col("v.fields").alias("fields")))


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines from text files, with the delivery columns of the lines table.

    ``received_at`` is when the file was last written. ``line_no`` is unique and rises with the
    position inside a file, so of two equal keys in one file the later line is the newer.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("line"))
