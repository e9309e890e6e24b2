"""Genre popularity over the listening data.

The headline: the ten genres with the most plays over tracks released in the
21st century, each play credited in full to every genre of the track's artist.
"21st century" has two readings, both kept: 2000 to 2010 inclusive, and 2000 on
with no upper bound (computed over catalog tables into a stored result table).
Genres compare as exact text ('Rock', 'rock' and 'Rock ' are three genres);
``genre_spelling_variants`` reports such near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrack.functions.expressions import safe_ratio
from skytrack.operators.crediting import credited, join_songs, song_totals
from skytrack.operators.filters import year_range
from skytrack.operators.pairs import shared_group_counts
from skytrack.operators.ranking import global_rank, top_k, top_k_per_group
from skytrack.session import new_work_dir, stored
from skytrack.sources import catalog, delimited
from skytrack.tables import (
    ARTIST_TAGS, ARTIST_TAGS_SCHEMA, PLAYS, PLAYS_SCHEMA, TRACKS, TRACKS_SCHEMA, read_table,
    table_path)

TOP_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("listen_count", T.LongType()),
])

def genre_order():
    """Total descending, then genre text ascending (code point order)."""
    return [F.desc("listen_count"), F.asc("genre")]


def _music(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, PLAYS), read_table(spark, tables_dir, TRACKS),
            read_table(spark, tables_dir, ARTIST_TAGS))


def _declared(spark: SparkSession, tables_dir: str):
    """The three inputs read with their declared schemas."""
    return tuple(spark.read.schema(schema).parquet(table_path(tables_dir, name))
                 for name, schema in [(PLAYS, PLAYS_SCHEMA), (TRACKS, TRACKS_SCHEMA),
                                      (ARTIST_TAGS, ARTIST_TAGS_SCHEMA)])


def _year_between(lo: int | None, hi: int | None):
    return year_range(F.col("year"), lo, hi)


# ---------------------------------------------------------------- DataFrame level

def top_genres(plays: DataFrame, tracks: DataFrame, artist_tags: DataFrame, lo: int | None = 2000,
               hi: int | None = 2010, k: int = 10) -> DataFrame:
    """rank, genre, listen_count of the k most played genres over tracks from lo to hi."""
    totals = credited(plays, tracks, artist_tags, _year_between(lo, hi))
    return top_k(totals, genre_order(), k).select("rank", "genre", "listen_count")


READINGS_SCHEMA = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("rank_to_2010", T.IntegerType()), T.StructField("plays_to_2010", T.LongType()),
    T.StructField("rank_since_2000", T.IntegerType()), T.StructField("plays_since_2000", T.LongType())])


def compare_readings(plays: DataFrame, tracks: DataFrame, tags: DataFrame, k: int = 10) -> DataFrame:
    """The first k genres of either reading of the 21st century, with rank and plays in both.

    Plays are credited once, by release year; both readings are sums of those totals.
    """
    by_year = credited(plays, tracks, tags, _year_between(2000, None), keep_year=True)
    totals = stored(by_year.groupBy("genre").agg(
        F.sum(F.when(F.col("year") <= 2010, F.col("listen_count"))).alias("plays_to_2010"),
        F.sum("listen_count").alias("plays_since_2000")), "genre-readings")
    to_2010, since_2000 = (
        global_rank(totals.where(f"plays_{name} is not null").select("genre", f"plays_{name}"),
                    [F.desc(f"plays_{name}"), F.asc("genre")], f"rank_{name}") for name in ("to_2010", "since_2000"))
    return (since_2000.join(to_2010, "genre", "left").where((F.col("rank_to_2010") <= k) | (F.col("rank_since_2000") <= k))
            .select(READINGS_SCHEMA.names))


def top_genres_from_folders(spark: SparkSession, folders: dict[str, str], result_dir: str,
                            table: str = "top_genres_by_reading") -> DataFrame:
    """``compare_readings`` over folders of headerless tab-separated text, stored in a result table.

    ``folders`` names the folder of each music table. They are declared as external tables; the
    result table is declared anew over ``result_dir``, a new folder, so a re-run replaces its rows.
    """
    names = catalog.declare_inputs(spark, "text", {
        name: (folders[name], schema) for name, schema in
        [(PLAYS, PLAYS_SCHEMA), (TRACKS, TRACKS_SCHEMA), (ARTIST_TAGS, ARTIST_TAGS_SCHEMA)]}, "csv", delimited.TAB_OPTIONS)
    result = compare_readings(*(spark.table(names[n]) for n in (PLAYS, TRACKS, ARTIST_TAGS)))
    catalog.replace_table(spark, table, READINGS_SCHEMA, result_dir)
    catalog.insert_select(result, table)
    return spark.table(table)


# ---------------------------------------------------------------- (spark, tables_dir) jobs

def top_genres_2000_to_2010(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten genres over tracks of 2000-2010, written as tab-separated text."""
    plays, tracks, tags = _declared(spark, tables_dir)
    result = top_genres(plays, tracks, tags, 2000, 2010, 10)
    out = new_work_dir(spark, "top-genres-2000-2010")
    delimited.write_delimited(result.coalesce(1), out)
    return delimited.read_delimited(spark, out, TOP_SCHEMA)


def top_genres_since_2000(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten genres over tracks from 2000 on, through catalog tables.

    The inputs are declared as external tables over their files (dropping them
    keeps the files); the result table is replaced and the result inserted into it.
    Table names are the same in every run, so a later run leaves one result table.
    """
    names = catalog.declare_inputs(spark, "music", {
        PLAYS: (table_path(tables_dir, PLAYS), PLAYS_SCHEMA),
        TRACKS: (table_path(tables_dir, TRACKS), TRACKS_SCHEMA),
        ARTIST_TAGS: (table_path(tables_dir, ARTIST_TAGS), ARTIST_TAGS_SCHEMA),
    })
    result = top_genres(spark.table(names[PLAYS]), spark.table(names[TRACKS]),
                        spark.table(names[ARTIST_TAGS]), 2000, None, 10)
    table = "top_genres_since_2000"
    catalog.replace_table(spark, table, TOP_SCHEMA, new_work_dir(spark, "top-genres-since-2000"))
    catalog.insert_select(result.select("rank", "genre", "listen_count"), table)
    return spark.table(table)


def genre_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre with its total plays and rank, no year filter."""
    totals = credited(*_music(spark, tables_dir))
    return global_rank(totals, genre_order()).select("genre", "listen_count", "rank")


def top_genres_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each release year 2000-2011, the three most played genres."""
    totals = credited(*_music(spark, tables_dir), year_cond=_year_between(2000, 2011),
                      keep_year=True)
    return top_k_per_group(totals, ["year"], genre_order(), 3).select(
        "year", F.col("rank").cast("int").alias("rank"), "genre", "listen_count")


def genre_popularity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per (release year, genre) with the genre's share of the year."""
    totals = credited(*_music(spark, tables_dir), year_cond=_year_between(1, None),
                      keep_year=True)
    # One row per genre of the year in each window partition.
    w = Window.partitionBy("year")
    return totals.select("year", "genre", "listen_count",
                         safe_ratio(F.col("listen_count"), F.sum("listen_count").over(w))
                         .alias("share"))


def _user_song_genres(plays, tracks, tags) -> DataFrame:
    """Distinct (user, genre) listener pairs: any play joining the genre counts."""
    user_songs = plays.select("user_id", "song_id").distinct()
    sg = (tracks.select("song_id", "artist_id")
          .join(tags.where(F.col("genre").isNotNull()).select("artist_id", "genre"), "artist_id")
          .select("song_id", "genre").distinct())
    return join_songs(user_songs, sg, plays).select("user_id", "genre").distinct()


def genre_distinct_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _user_song_genres(*_music(spark, tables_dir))
    return pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("n_listeners"))


def genre_listeners_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listeners per genre estimated with HyperLogLog++ (1 % relative error)."""
    plays, tracks, tags = _music(spark, tables_dir)
    sg = (tracks.select("song_id", "artist_id")
          .join(tags.where(F.col("genre").isNotNull()).select("artist_id", "genre"), "artist_id")
          .select("song_id", "genre").distinct())
    joined = plays.select("user_id", "song_id").join(sg, "song_id")
    return joined.groupBy("genre").agg(
        F.approx_count_distinct("user_id", rsd=0.01).cast("bigint").alias("n_listeners"))


def genre_co_occurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of genres tagging the same artists, with the number of such artists.

    Tags are made distinct per artist; pairs come from the blocked self-join of
    ``operators.pairs``, so no artist's tag list is paired inside one task.
    """
    tags = read_table(spark, tables_dir, ARTIST_TAGS)
    return shared_group_counts(tags, "artist_id", "genre").select(
        F.col("item_a").alias("genre_a"), F.col("item_b").alias("genre_b"),
        F.col("n_shared").alias("n_artists"))


def user_top_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most credited genre (ties by genre), its total and the user's genre count."""
    per_user = credited(*_music(spark, tables_dir), by_user=True)
    return per_user.groupBy("user_id").agg(
        F.min(F.struct((-F.col("listen_count")).alias("neg"), F.col("genre"))).alias("_top"),
        F.count(F.lit(1)).alias("n_genres")
    ).select("user_id", F.col("_top.genre").alias("genre"),
             (-F.col("_top.neg")).cast("bigint").alias("listen_count"), "n_genres")


def untagged_artist_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play rows and plays that reach no genre: song without track, or untagged artist."""
    plays, tracks, tags = _music(spark, tables_dir)
    tagged_artists = tags.where(F.col("genre").isNotNull()).select("artist_id").distinct()
    song_flags = (tracks.select("song_id", "artist_id")
                  .join(tagged_artists.withColumn("_tagged", F.lit(True)), "artist_id", "left")
                  .groupBy("song_id")
                  .agg(F.max(F.coalesce(F.col("_tagged"), F.lit(False))).alias("tagged")))
    per_song = song_totals(plays)
    joined = per_song.join(song_flags, "song_id", "left")
    category = (F.when(F.col("tagged").isNull(), F.lit("unmatched_song"))
                .when(~F.col("tagged"), F.lit("untagged_artist"))
                .otherwise(F.lit("tagged")))
    return joined.groupBy(category.alias("category")).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("listen_count").cast("bigint").alias("listen_count"))


def genre_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre texts that differ only in case or surrounding white space."""
    tags = read_table(spark, tables_dir, ARTIST_TAGS).where(F.col("genre").isNotNull())
    normalized = F.lower(F.regexp_replace("genre", r"(?U)^\s+|\s+$", ""))
    per_text = tags.groupBy("genre").agg(F.count_distinct("artist_id").alias("n_artists"))
    per_text = per_text.withColumn("normalized", normalized)
    # One row per distinct genre text in each window partition.
    w = Window.partitionBy("normalized")
    return (per_text.withColumn("_variants", F.count(F.lit(1)).over(w))
            .where(F.col("_variants") >= 2).select("genre", "normalized", "n_artists"))


def genre_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five songs credited with the most plays in each genre."""
    totals = credited(*_music(spark, tables_dir), keep_song=True)
    return top_k_per_group(totals, ["genre"], [F.desc("listen_count"), F.asc("song_id")], 5).select(
        "genre", F.col("rank").cast("int").alias("rank"), "song_id", "listen_count")



def user_genre_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How widely each user's credited plays spread over genres.

    Per user with a credited combination: n_genres, listen_count (total credited
    plays) and entropy = -sum p log2 p over genres, p = the genre's share of the
    user's credited plays (genres with 0 plays add nothing; null when the total
    is 0). Built on the per-(user, genre) totals, a handful of rows per user.
    """
    # With c plays of a genre and a total of t: -sum c/t log2(c/t) = (log2(t) sum c - sum c log2 c) / t, in one pass.
    plays = F.when(F.col("listen_count") > 0, F.col("listen_count"))
    sums = credited(*_music(spark, tables_dir), by_user=True).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_genres"), F.sum("listen_count").cast("bigint").alias("listen_count"),
        F.sum(plays).alias("_plays"), F.sum(plays * F.log2(plays)).alias("_logs"))
    entropy = (F.log2("listen_count") * F.col("_plays") - F.col("_logs")) / F.col("listen_count")
    return sums.select("user_id", "n_genres", "listen_count", F.when(F.col("listen_count") > 0, entropy).alias("entropy"))
