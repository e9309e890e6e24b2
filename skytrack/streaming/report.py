"""A monthly delay report that is kept current while flight files land.

Every run takes the text files that have landed since the last one. Bad lines go to a
quarantine, good ones into a table with one record per flight, and the report is
computed anew only for the carriers and months that they touched. All three are tables of
committed versions, numbered by batch, so a run that stopped anywhere is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.operators.dedup import anti_join_null_safe
from skytrack.operators.series import fill_periods, period_stats, rounded_up_means
from skytrack.plans.ingest import merge_rows
from skytrack.plans.monthly import REPORT_YEAR
from skytrack.sources.flight_lines import classify_lines, good_rows, quarantine_rows
from skytrack.sources.versions import partition_name, read_version, version_numbers, write_version
from skytrack.streaming.jobs import run_available

# What makes a line newer than another of the same flight: its batch, then its file, then its place in the file.
NEWEST = ["batch", "landed_at", "source_file", "block", "line_no"]


def landed_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Stream of the text lines below a landing folder, each with its file and place."""
    meta = "_metadata.file_"
    return spark.readStream.format("text").option("recursiveFileLookup", "true").load(landing).select(
        F.col("value").alias("line"), F.col(f"{meta}name").alias("source_file"),
        F.col(f"{meta}modification_time").alias("landed_at"), F.col(f"{meta}block_start").alias("block"))


def _month_stats(spark: SparkSession, output: str, batch_id: int, touched: DataFrame, year: int) -> None:
    """Renew the stored sums of the touched carriers and months."""
    months = [r.month for r in touched.select("month").distinct().collect()]  # at most twelve
    if not months:
        return
    flights = read_version(spark, f"{output}/flights", batch_id, [partition_name({"year": year, "month": m}) for m in months])
    kept = flights.where("cancelled = 0").join(touched, ["carrier", "month"], "left_semi")
    stats = period_stats(kept, "carrier", "month", F.coalesce("arr_delay", F.lit(0.0)))
    if earlier := [n for n in version_numbers(spark, f"{output}/report") if n < batch_id]:
        old = read_version(spark, f"{output}/report", max(earlier), [partition_name({"month": m}) for m in months])
        stats = stats.unionByName(anti_join_null_safe(old, touched, ["carrier", "month"]))
    # A month whose last flight was cancelled keeps an empty partition in place of its old one.
    slots = spark.createDataFrame([(m,) for m in months], "month int").select(
        F.lit(None).cast("string").alias("carrier"), "month", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total"))
    write_version(stats.select(slots.columns).union(slots), f"{output}/report", ["month"], batch_id, keep_rest=True)


def update_delay_report(spark: SparkSession, landing: str, checkpoint: str, output: str,
                        year: int = REPORT_YEAR) -> None:
    """Take what has landed into ``flights``, ``quarantine`` and ``report`` below ``output``."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumns({"line_no": F.monotonically_increasing_id(), "batch": F.lit(batch_id)})
        classified = classify_lines(lines).persist()
        good = good_rows(classified, NEWEST)
        write_version(quarantine_rows(classified), f"{output}/quarantine", number=batch_id)
        merge_rows(good, f"{output}/flights", batch_id, NEWEST)
        touched = good.where((F.col("year") == year) & F.col("month").between(1, 12) & F.col("carrier").isNotNull())
        if batch_id not in version_numbers(spark, f"{output}/report"):
            _month_stats(spark, output, batch_id, touched.select("carrier", "month").distinct(), year)
        classified.unpersist()

    run_available(landed_lines(spark, landing), checkpoint, on_batch)


def delay_report(spark: SparkSession, output: str) -> DataFrame:
    """The report as of the last batch: carrier, month 1 to 12, n_flights and avg_delay, rounded up."""
    if version_numbers(spark, f"{output}/report"):
        stats = read_version(spark, f"{output}/report").where("n > 0")
    else:
        stats = spark.createDataFrame([], "carrier string, month int, n long, total double")
    return rounded_up_means(fill_periods(stats, "carrier", "month"), "carrier", "month")
