"""Per-entity period series: gap filling and folding into one row.

A carrier's monthly series has at most twelve slots, so folding a carrier's
(month, stats) rows into a map is bounded whatever the data volume; the rows are
aggregated per (carrier, month) before anything is grouped by carrier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.functions.expressions import ceil_mean, format_series


def period_stats(df: DataFrame, entity: str, period: str, value: Column,
                 count: Column | None = None) -> DataFrame:
    """Per (entity, period): n rows counted and the total of ``value``."""
    n = F.count(F.lit(1)) if count is None else F.sum(count)
    return df.groupBy(entity, period).agg(n.alias("n"), F.sum(value).alias("total"))


def fill_periods(stats: DataFrame, entity: str, period: str, first: int = 1,
                 last: int = 12) -> DataFrame:
    """Every entity present gets every period first..last; missing ones have n = 0.

    Returns entity, period, n (bigint) and total (null where n = 0).
    """
    slots = stats.where(F.col(period).between(first, last))
    folded = slots.groupBy(entity).agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.col(period), F.struct(F.col("n"), F.col("total"))))).alias("_m"))
    exploded = folded.select(entity, "_m", F.explode(F.sequence(F.lit(first), F.lit(last))).alias(period))
    v = F.try_element_at(F.col("_m"), F.col(period))
    return exploded.select(
        entity, F.col(period).cast("int").alias(period),
        F.coalesce(v["n"], F.lit(0)).cast("bigint").alias("n"), v["total"].alias("total"))


def rounded_up_means(filled: DataFrame, entity: str, period: str) -> DataFrame:
    """entity, period, n_flights, avg_delay = ceiling of total / n (0 when empty)."""
    return filled.select(entity, period, F.col("n").alias("n_flights"),
                         ceil_mean(F.col("total"), F.col("n")).alias("avg_delay"))


def series_lines(values: DataFrame, entity: str, period: str, value: str) -> DataFrame:
    """One row per entity: the (period, value) array in period order and its text line."""
    folded = values.groupBy(entity).agg(F.array_sort(F.collect_list(F.struct(
        F.col(period).alias("month"), F.col(value).alias("value")))).alias("series"))
    return folded.select(entity, "series", format_series(F.col(entity), F.col("series")).alias("line"))
