"""Carrier-by-month arrival delay analyses.

The core report: for each carrier, the mean arrival delay in each month of 2008,
rounded up to a whole minute, as twelve slots with 0 for a month without flights.
It comes in two flavours that treat data differently:

* direct (``monthly_delay_pattern``): every delivered row counts, rows without a
  delay are skipped, only the cancelled flag is tested;
* keyed (``monthly_delay_pattern_keyed``): one record per flight key survives (the
  latest delivery), and a missing delay counts as 0 in the mean.

Both aggregate per (carrier, month) first, so only a dozen rows per carrier are
ever grouped by carrier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrack.functions.expressions import key_part
from skytrack.operators.dedup import latest_per_key
from skytrack.operators.filters import filter_equals, require_fields
from skytrack.operators.ranking import positions_of_values
from skytrack.operators.series import fill_periods, period_stats, rounded_up_means, series_lines
from skytrack.session import new_work_dir
from skytrack.sources import delimited
from skytrack.sources.flight_lines import parse_lines
from skytrack.sources.keyed import load_keyed_table, scan_keyed_table
from skytrack.tables import FLIGHT_KEY, FLIGHT_LINES, FLIGHTS, read_table

REPORT_YEAR = 2008

# ---------------------------------------------------------------- DataFrame level

def usable_for_pattern(flights: DataFrame, year: int | None = REPORT_YEAR) -> DataFrame:
    """Rows with carrier, delay and cancelled flag present and not cancelled."""
    present = require_fields(flights, ["carrier", "arr_delay", "cancelled"])
    kept = present.where(F.col("cancelled") != 1)
    return filter_equals(kept, {"year": year}) if year is not None else kept


def delay_pattern(flights: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """carrier, month (1-12), n_flights, avg_delay (rounded up; 0 when empty)."""
    stats = period_stats(usable_for_pattern(flights, year), "carrier", "month", F.col("arr_delay"))
    return rounded_up_means(fill_periods(stats, "carrier", "month"), "carrier", "month")


def keyed_delay_pattern(flights: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """As ``delay_pattern`` after keeping the latest row per flight key, nulls as 0."""
    latest = latest_per_key(
        flights.select(*FLIGHT_KEY, "received_at", "line_no", "arr_delay", "cancelled"),
        FLIGHT_KEY, ["received_at", "line_no"])
    kept = latest.where((F.col("year") == year) & (F.col("cancelled") == 0)
                        & F.col("carrier").isNotNull())
    stats = period_stats(kept, "carrier", "month", F.coalesce(F.col("arr_delay"), F.lit(0.0)))
    return rounded_up_means(fill_periods(stats, "carrier", "month"), "carrier", "month")


def report_lines(pattern: DataFrame) -> DataFrame:
    """One 'AA, (1, 11), ..., (12, 0)' line per carrier from a filled pattern.

    The pattern is hash-partitioned by carrier and sorted by (carrier, month), so
    each carrier's twelve slots reach one task in numeric month order.
    """
    arranged = (pattern.repartition("carrier")
                .sortWithinPartitions("carrier", "month"))
    return series_lines(arranged, "carrier", "month", "avg_delay").select("carrier", "line")


def lines_pattern(lines: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Filled monthly pattern from raw lines (fields 0, 2, 6, 37, 41)."""
    parsed = parse_lines(lines, ["year", "month", "carrier", "arr_delay", "cancelled"], keep=())
    kept = usable_for_pattern(parsed, year).where(F.col("month").between(1, 12))
    stats = period_stats(kept, "carrier", "month", F.col("arr_delay"))
    return rounded_up_means(fill_periods(stats, "carrier", "month"), "carrier", "month")


def keyed_scan_pattern(spark: SparkSession, target: str, year: int = REPORT_YEAR) -> DataFrame:
    """Filled pattern (nulls as 0) from the keyed table, filtering at the scan."""
    rows = scan_keyed_table(spark, target, {"year": year, "cancelled": 0.0},
                            ["carrier", "month", "arr_delay"])
    kept = rows.where(F.col("month").between(1, 12) & F.col("carrier").isNotNull())
    stats = period_stats(kept, "carrier", "month", F.coalesce(F.col("arr_delay"), F.lit(0.0)))
    return rounded_up_means(fill_periods(stats, "carrier", "month"), "carrier", "month")


def write_report(lines_df: DataFrame, out_dir: str) -> DataFrame:
    """Write the report lines as text; return (carrier, line) read back from the output."""
    delimited.write_text_lines(lines_df, out_dir)
    text = delimited.read_text_lines(lines_df.sparkSession, out_dir)
    return text.select(key_part(F.col("line"), 0, ", ").alias("carrier"), "line")


# ---------------------------------------------------------------- (spark, tables_dir) jobs

def monthly_delay_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_pattern(read_table(spark, tables_dir, FLIGHTS))


def monthly_delay_pattern_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_delay_pattern(read_table(spark, tables_dir, FLIGHTS))


def monthly_delay_pattern_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines -> monthly pattern -> one text line per carrier in a new folder."""
    pattern = lines_pattern(read_table(spark, tables_dir, FLIGHT_LINES))
    return write_report(report_lines(pattern), new_work_dir(spark, "monthly-report"))


def keyed_flight_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load raw lines into the keyed table at ``target`` and return its (row_key, line_no, fields).

    An earlier table there is replaced. Without a target the table gets a new folder.
    """
    target = target or new_work_dir(spark, "keyed-flights")
    load_keyed_table(read_table(spark, tables_dir, FLIGHT_LINES), target)
    return scan_keyed_table(spark, target, columns=["row_key", "line_no", "fields"])


def monthly_delay_pattern_keyed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed load of the raw lines, then the report from a filtered scan of that table."""
    work = new_work_dir(spark, "keyed-report")
    load_keyed_table(read_table(spark, tables_dir, FLIGHT_LINES), f"{work}/table")
    pattern = keyed_scan_pattern(spark, f"{work}/table")
    return write_report(report_lines(pattern), f"{work}/report")


def carrier_month_secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's 2008 usable rows in numeric month order, with their positions."""
    kept = usable_for_pattern(read_table(spark, tables_dir, FLIGHTS)).select("carrier", "month")
    return positions_of_values(kept, ["carrier"], "month")


def carrier_month_delay_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded per carrier-month statistics over completed flights, all years."""
    f = read_table(spark, tables_dir, FLIGHTS)
    kept = f.where(F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull()
                   & (F.col("cancelled") == 0) & (F.col("diverted") == 0))
    return kept.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("arr_delay").alias("avg_arr_delay"),
        F.max("arr_delay").alias("max_arr_delay"),
        F.count(F.when(F.col("arr_delay") >= 15, True)).alias("n_late"))


def monthly_pattern_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and month: mean delay in 2007, in 2008 and the change."""
    kept = usable_for_pattern(read_table(spark, tables_dir, FLIGHTS), year=None)
    kept = kept.where(F.col("year").isin(2007, 2008) & F.col("month").between(1, 12))
    agg = kept.groupBy("carrier", "month").agg(
        F.avg(F.when(F.col("year") == 2007, F.col("arr_delay"))).alias("avg_2007"),
        F.avg(F.when(F.col("year") == 2008, F.col("arr_delay"))).alias("avg_2008"))
    return agg.select("carrier", "month", "avg_2007", "avg_2008",
                      (F.col("avg_2008") - F.col("avg_2007")).alias("change"))


def carrier_delay_rank_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers ranked within each (year, month) by mean delay; equal means share a rank."""
    kept = usable_for_pattern(read_table(spark, tables_dir, FLIGHTS), year=None)
    means = kept.groupBy("year", "month", "carrier").agg(F.avg("arr_delay").alias("avg_arr_delay"))
    # At most one row per carrier per month reaches each window partition.
    w = Window.partitionBy("year", "month").orderBy("avg_arr_delay")
    return means.select("year", "month", "carrier", "avg_arr_delay",
                        F.rank().over(w).cast("int").alias("rank"))

