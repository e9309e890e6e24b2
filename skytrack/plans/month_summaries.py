"""Small monthly summaries that answer questions about any range of months.

One row per carrier and month holds the number of flights, a sketch of the aircraft seen
(HyperLogLog) and one of the arrival delays (KLL). Sketches of several months merge into that of
all their flights, so a range of months never needs the flights again. With the settings
below, aircraft counts are off by about 1 % and delays by less than 0.5 % in rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.functions.expressions import month_index
from skytrack.operators.filters import flown
from skytrack.session import new_work_dir
from skytrack.sources.versions import read_version, write_version
from skytrack.tables import FLIGHTS, read_table

AIRCRAFT_BITS = 14  # log2 of the registers of an aircraft sketch
DELAY_ITEMS = 1600  # size parameter of a delay sketch


def summarise_months(flights: DataFrame) -> DataFrame:
    """One summary per carrier and month of flown legs with a known delay."""
    kept = flights.where(flown() & F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull())
    return kept.groupBy("carrier", "year", "month").agg(
        F.count("*").alias("n_flights"), F.hll_sketch_agg("tail_num", AIRCRAFT_BITS).alias("aircraft"),
        F.kll_sketch_agg_double("arr_delay", DELAY_ITEMS).alias("delays"))


def answer_ranges(summaries: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Flights, aircraft, median and 90th percentile delay of each range of months.

    ``ranges`` has one row per question: its ``keys``, a ``carrier`` and the months ``first`` and ``last``, counted as
    year * 12 + month. Every question is spread over its months, so the summaries meet it by equal keys.
    """
    asked = ranges.select(*[F.col(k).alias(f"_{k}") for k in keys], "carrier",
                          F.explode(F.sequence("first", "last")).alias("at"))
    merged = (asked.join(summaries.withColumn("at", month_index()), ["carrier", "at"])
              .groupBy(*[F.col(f"_{k}").alias(k) for k in keys]).agg(
                  F.sum("n_flights").alias("n_flights"), F.hll_union_agg("aircraft").alias("aircraft"),
                  F.kll_merge_agg_double("delays").alias("delays")))
    return merged.select(*keys, "n_flights", F.coalesce(F.hll_sketch_estimate("aircraft"), F.lit(0)).alias("n_aircraft"),
                         *[F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))])


def rolling_years(summaries: DataFrame, months: int = 12) -> DataFrame:
    """For each carrier and month with flights, the figures of the ``months`` that end with it."""
    ranges = summaries.select("carrier", "year", "month", (month_index() - months + 1).alias("first"), month_index().alias("last"))
    return answer_ranges(summaries, ranges, ["carrier", "year", "month"])


def carrier_rolling_year_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the monthly summaries, then answer every rolling year from them alone."""
    table = new_work_dir(spark, "month-summaries")
    write_version(summarise_months(read_table(spark, tables_dir, FLIGHTS)), table)
    return rolling_years(read_version(spark, table))
