"""How flight records changed after their first delivery.

Late and corrected records change what reports say about a month. These jobs keep every
version of a record with the time it was valid, and compare what was first known about a month
with what is known now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.operators.history import changes_in_groups
from skytrack.plans.ingest import file_month
from skytrack.tables import FLIGHT_KEY, FLIGHTS, read_table

OUTCOME = ["flight_date", "dep_time", "arr_time", "arr_delay", "cancelled", "diverted"]


def version_history(flights: DataFrame) -> DataFrame:
    """Every version of each flight record, with the time from which and until which it was valid.

    A row that repeats the one before it starts no version; a return to earlier values does.
    """
    rows = flights.select(*FLIGHT_KEY, "line_no", *OUTCOME, "received_at")
    found = changes_in_groups(rows, FLIGHT_KEY, ["received_at", "line_no"], OUTCOME, "received_at")
    return found.select(*FLIGHT_KEY, "version", "line_no", *OUTCOME, F.col("received_at").alias("valid_from"),
                        F.col("until").alias("valid_to"))


def records_as_of(history: DataFrame, time) -> DataFrame:
    """The flight records that were valid at a time."""
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def flight_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_history(read_table(spark, tables_dir, FLIGHTS))


def month_restatement(flights: DataFrame) -> DataFrame:
    """Each carrier's mean monthly delay as first published and as known now.

    First published: from the month's own file alone. Both states keep the newest row per
    flight, and one aggregation finds both newest rows.
    """
    file_year, month = file_month()
    on_time = (F.col("year") == file_year) & (F.col("month") == month)
    row = F.struct("received_at", "line_no", "arr_delay", "cancelled")
    newest = flights.groupBy(*FLIGHT_KEY).agg(F.max(F.when(on_time, row)).alias("first"), F.max(row).alias("latest"))

    def delay(state: str):
        return F.when(F.col(f"{state}.cancelled") != 1, F.col(f"{state}.arr_delay"))

    means = (newest.where(F.col("carrier").isNotNull()).groupBy("carrier", "year", "month").agg(
        *[f(delay(s)).alias(f"{name}_{s}") for s in ("first", "latest") for name, f in (("n", F.count), ("avg", F.avg))]))
    return means.where("n_first + n_latest > 0").withColumn("change", F.col("avg_latest") - F.col("avg_first"))


def carrier_month_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_restatement(read_table(spark, tables_dir, FLIGHTS))
