"""Delimited text in and out.

Readers always take a declared schema; nothing is inferred. Tab-separated input
is read with quoting switched off, so a field that starts with a double quote is
ordinary text and cannot swallow the fields after it. Writers fail when the
target exists unless told otherwise, so a result is never silently replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text kept exactly: quoting off (the empty string is Spark's "no quote character"
# value) and white space around values kept (Spark's writer trims it by default).
_NO_QUOTE = {"quote": "", "escape": "", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false"}

# The same for tables declared over headerless tab-separated text.
TAB_OPTIONS = {"sep": "\t", "header": "false", "mode": "PERMISSIVE", **_NO_QUOTE}


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Headerless delimited text; a null becomes an empty field."""
    (df.write.mode(mode).option("sep", sep).option("header", "false")
     .option("nullValue", "").option("emptyValue", "").options(**_NO_QUOTE).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Delimited text against a declared schema; bad numbers and empty fields are null."""
    return (spark.read.schema(schema).option("sep", sep).option("header", "false")
            .option("mode", "PERMISSIVE").options(**_NO_QUOTE).csv(path))


def read_delimited_positions(spark: SparkSession, path: str, positions: dict[str, int],
                             width: int, sep: str = "\t") -> DataFrame:
    """Only the fields at the given 0-based positions, named as given."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    df = read_delimited(spark, path, schema, sep)
    return df.select(*[F.col(f"_c{p}").alias(name) for name, p in positions.items()])


def write_text_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """One text line per row from a string column."""
    df.select(F.col(column).cast("string")).write.mode(mode).text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")
