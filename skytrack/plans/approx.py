"""Approximate statistics with stated error bounds.

Sketches keep per-group state small and mergeable, so they aggregate partially
on every mapper: HyperLogLog++ for distinct counts, Greenwald-Khanna summaries
(``percentile_approx``) for quantiles, and a frequent-items summary for heavy
hitters followed by an exact count of its bounded candidate set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.operators.crediting import play_amount
from skytrack.operators.filters import flown
from skytrack.tables import FLIGHTS, PLAYS, read_table

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def delay_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: exact flight count and approximate p50, p90, p99 arrival delay."""
    f = read_table(spark, tables_dir, FLIGHTS).where(
        flown() & F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull())
    agg = f.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_p"))
    return agg.select("carrier", "n_flights", F.col("_p")[0].alias("p50"),
                      F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def distinct_aircraft_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and year: estimated number of distinct tail numbers."""
    f = read_table(spark, tables_dir, FLIGHTS).where(
        F.col("carrier").isNotNull() & F.col("tail_num").isNotNull())
    return f.groupBy("carrier", "year").agg(
        F.approx_count_distinct("tail_num", rsd=DISTINCT_RSD).cast("bigint").alias("n_aircraft"))


def listen_count_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 of total plays per user, with the user count."""
    plays = read_table(spark, tables_dir, PLAYS)
    per_user = plays.groupBy("user_id").agg(F.sum(play_amount()).alias("total"))
    qs = [0.5, 0.9, 0.99]
    summary = per_user.agg(
        F.percentile_approx("total", qs, QUANTILE_ACCURACY).alias("_v"),
        F.count(F.lit(1)).alias("n_users"))
    return summary.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                               F.col("_v").alias("value"))).alias("z"), "n_users"
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("bigint").alias("value"),
             "n_users")


def heavy_hitter_songs_approx(spark: SparkSession, tables_dir: str,
                              support: float = 0.005) -> DataFrame:
    """Songs holding more than ``support`` of all play rows, with their row counts.

    A frequent-items summary (Karp, Schenker and Papadimitriou) returns a candidate
    set that contains every song above the support and holds at most about
    1/support songs. That set is small by construction, so it is broadcast into an
    exact count over the plays, and the candidates above the support are kept.
    """
    plays = read_table(spark, tables_dir, PLAYS).select("song_id")
    candidates = (plays.stat.freqItems(["song_id"], support)
                  .select(F.explode("song_id_freqItems").alias("song_id")))
    n_total = plays.count()
    counts = (plays.join(F.broadcast(candidates), "song_id")
              .groupBy("song_id").agg(F.count(F.lit(1)).alias("est_rows")))
    return counts.where(F.col("est_rows") > F.lit(n_total * support)).select("song_id", "est_rows")
