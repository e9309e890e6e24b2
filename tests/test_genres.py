"""Genre crediting on the hand-made music tables."""

from __future__ import annotations

from skytrack.plans.genres import top_genres
from tests.fixtures import music_dfs


def test_2000_to_2010(spark):
    rows = top_genres(*music_dfs(spark), lo=2000, hi=2010).orderBy("rank").collect()
    assert [(r.rank, r.genre, r.listen_count) for r in rows] == [
        (1, "Pop", 11), (2, "Jazz", 6), (3, "Rock", 6)]


def test_since_2000(spark):
    rows = top_genres(*music_dfs(spark), lo=2000, hi=None).orderBy("rank").collect()
    assert [(r.genre, r.listen_count) for r in rows] == [("Pop", 18), ("Jazz", 6), ("Rock", 6)]


def test_ties_break_by_genre(spark):
    rows = top_genres(*music_dfs(spark), lo=2000, hi=2010, k=2).orderBy("rank").collect()
    assert [r.genre for r in rows] == ["Pop", "Jazz"]


def test_listeners_of_a_popular_song_stay_spread(spark):
    from pyspark.sql import functions as F
    from skytrack.operators.crediting import join_songs
    # Made-up plays: every user played song "hot", and one of 2000 others.
    users = spark.range(0, 4000, numPartitions=4).select(F.col("id").cast("string").alias("user_id"), "id")
    plays = users.select("user_id", F.explode(F.array(F.lit("hot"), (F.col("id") % 2000).cast("string"))).alias("song_id"))
    catalog = plays.select("song_id").distinct().withColumn("genre", F.lit("Pop"))
    joined = join_songs(plays, catalog, plays).withColumn("task", F.spark_partition_id())
    got = joined.groupBy((F.col("song_id") == "hot").alias("hot")).agg(F.count("*").alias("n"), F.count_distinct("task").alias("tasks"))
    found = {r.hot: r for r in got.collect()}
    assert found[True].n == found[False].n == 4000 and found[True].tasks == 4
