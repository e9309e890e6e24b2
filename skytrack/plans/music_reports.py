"""Song, artist, user and catalog reports over the listening data.

Plays are summed per song or per (user, song) before they meet the catalog, so a
song played by most users is reduced on every mapper instead of landing whole on
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.operators.crediting import play_amount, song_totals
from skytrack.operators.graph import connected_components
from skytrack.operators.ranking import top_k
from skytrack.session import new_work_dir
from skytrack.sources import delimited
from skytrack.tables import (
    ARTIST_TAGS, ARTIST_TAGS_SCHEMA, PLAYS, PLAYS_SCHEMA, TRACKS, TRACKS_SCHEMA, read_table)


def top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most played songs with their number of distinct listeners."""
    plays = read_table(spark, tables_dir, PLAYS)
    per_song = plays.groupBy("song_id").agg(
        F.sum(play_amount()).cast("bigint").alias("listen_count"),
        F.count_distinct("user_id").alias("n_listeners"))
    return top_k(per_song, [F.desc("listen_count"), F.asc("song_id")], 10).select(
        F.col("rank").cast("int").alias("rank"), "song_id", "listen_count", "n_listeners")


def top_artists_by_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artists whose songs were played most, each play credited once per artist."""
    plays = read_table(spark, tables_dir, PLAYS)
    tracks = read_table(spark, tables_dir, TRACKS)
    song_artists = tracks.select("song_id", "artist_id").distinct()
    per_song = song_totals(plays).select("song_id", "listen_count")
    totals = (per_song.join(song_artists, "song_id")
              .groupBy("artist_id").agg(F.sum("listen_count").cast("bigint").alias("listen_count")))
    top = top_k(totals, [F.desc("listen_count"), F.asc("artist_id")], 10)
    top_songs = song_artists.join(top.select("artist_id"), "artist_id")
    listeners = (plays.join(top_songs, "song_id")
                 .select("artist_id", "user_id").distinct()
                 .groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_listeners")))
    names = tracks.groupBy("artist_id").agg(
        F.min(F.struct("track_id", "artist_name")).alias("_first"))
    return (top.join(listeners, "artist_id").join(names, "artist_id")
            .select(F.col("rank").cast("int").alias("rank"), "artist_id",
                    F.col("_first.artist_name").alias("artist_name"), "listen_count",
                    "n_listeners"))


def song_listener_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song: play rows, distinct listeners, total and largest play count."""
    plays = read_table(spark, tables_dir, PLAYS)
    return plays.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_listeners"),
        F.sum(play_amount()).cast("bigint").alias("listen_count"),
        F.max("listen_count").alias("max_count"))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: distinct songs, total plays and the most played song (ties by song_id)."""
    per_pair = song_totals(read_table(spark, tables_dir, PLAYS), by_user=True)
    return per_pair.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_songs"),
        F.sum("listen_count").cast("bigint").alias("listen_count"),
        F.min(F.struct((-F.col("listen_count")).alias("neg"), F.col("song_id"))).alias("_top")
    ).select("user_id", "n_songs", "listen_count", F.col("_top.song_id").alias("top_song"))


def tracks_per_song_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs delivered as two or more tracks, which multiplies their genre credits."""
    tracks = read_table(spark, tables_dir, TRACKS)
    agg = tracks.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("n_tracks"), F.count_distinct("artist_id").alias("n_artists"),
        F.count_distinct("year").alias("n_years"))
    return agg.where(F.col("n_tracks") >= 2)


def tracks_year_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks by how their year text reads: null, zero, valid or malformed."""
    tracks = read_table(spark, tables_dir, TRACKS)
    y = F.col("year")
    category = (F.when(y.isNull() | (y == ""), F.lit("null"))
                .when(y == "0", F.lit("zero"))
                .when(y.rlike(r"^[0-9]+$") & (y.try_cast("long") >= 1), F.lit("valid"))
                .otherwise(F.lit("malformed")))
    return tracks.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("n_tracks"), F.count_distinct("song_id").alias("n_songs"))


def music_tsv_round_trip(plays: DataFrame, tracks: DataFrame, artist_tags: DataFrame,
                         out_dir: str) -> dict[str, DataFrame]:
    """Write the three tables as headerless TSV and read them back by declared schema.

    Also reads tracks back by positions 2, 4 and 10 only (song, artist, year).
    """
    spark = plays.sparkSession
    layout = {PLAYS: (plays, PLAYS_SCHEMA), TRACKS: (tracks, TRACKS_SCHEMA),
              ARTIST_TAGS: (artist_tags, ARTIST_TAGS_SCHEMA)}
    back = {}
    for name, (df, schema) in layout.items():
        path = f"{out_dir}/{name}"
        delimited.write_delimited(df.select(*schema.fieldNames()), path)
        back[name] = delimited.read_delimited(spark, path, schema)
    back["tracks_positions"] = delimited.read_delimited_positions(
        spark, f"{out_dir}/{TRACKS}", {"song_id": 2, "artist_id": 4, "year": 10}, len(TRACKS_SCHEMA))
    return back


def music_tsv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plays as read back from tab-separated text."""
    back = music_tsv_round_trip(read_table(spark, tables_dir, PLAYS),
                                read_table(spark, tables_dir, TRACKS),
                                read_table(spark, tables_dir, ARTIST_TAGS),
                                new_work_dir(spark, "music-tsv"))
    return back[PLAYS]


def same_recordings(tracks: DataFrame) -> DataFrame:
    """(song_id, group_id) for songs that share an artist and a title with another song.

    Titles compare in lower case and without outer white space; null and blank titles match nothing.
    A song with several tracks ties their titles together, over any number of steps. ``group_id`` is
    the smallest song_id of the group.
    """
    title = F.lower(F.regexp_replace("title", r"(?U)^\s+|\s+$", "")).alias("title")
    named = tracks.select("song_id", "artist_id", title).where("title <> ''").distinct()
    first = named.groupBy("artist_id", "title").agg(F.min("song_id").alias("b"), F.max("song_id").alias("top")).where("top > b")
    links = named.join(first, ["artist_id", "title"]).select(F.col("song_id").alias("a"), "b").distinct()
    return connected_components(links).select(F.col("node").alias("song_id"), F.col("component").alias("group_id"))


def duplicate_song_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings split over several song ids, with the plays of each song and of the whole group."""
    groups = same_recordings(read_table(spark, tables_dir, TRACKS))
    totals = song_totals(read_table(spark, tables_dir, PLAYS)).select("song_id", "listen_count")
    songs = groups.join(totals, "song_id", "left").withColumn("listen_count", F.coalesce("listen_count", F.lit(0)))
    whole = songs.groupBy("group_id").agg(F.count("*").alias("n_songs"), F.sum("listen_count").alias("group_listen_count"))
    return songs.join(whole, "group_id").select("song_id", "group_id", "n_songs", "listen_count", "group_listen_count")


def album_listen_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per album of two or more songs: its listeners, and the share of them who played every song."""
    songs = (read_table(spark, tables_dir, TRACKS).where("release <> ''")
             .select("artist_id", "release", "song_id").distinct())
    albums = songs.groupBy("artist_id", "release").agg(F.count("*").alias("n_songs")).where("n_songs > 1")
    played = read_table(spark, tables_dir, PLAYS).select("user_id", "song_id").distinct()
    listened = (played.join(songs.join(albums, ["artist_id", "release"]), "song_id")
                .groupBy("artist_id", "release", "user_id").agg((F.count("*") == F.max("n_songs")).alias("whole"))
                .groupBy("artist_id", "release").agg(F.count("*").alias("n_listeners"), F.count_if("whole").alias("n_complete")))
    found = albums.join(listened, ["artist_id", "release"], "left").na.fill(0, ["n_listeners", "n_complete"])
    return found.withColumn("complete_share", F.try_divide("n_complete", "n_listeners"))
