"""Crediting plays to genres through tracks and artist tags.

A play row joins every track with its song_id and each such track every tag row
of the track's artist; every combination adds the play's listen_count (null as 0)
to the tag's genre. Repeated tracks, tags and plays all count again.

Plays are the big table and one song can hold a large share of them. Instead of
joining plays row by row, plays are first summed per song (or per user and song):
a partial aggregate on every mapper, so the hot song is reduced before the
shuffle. The per-song totals then join the song -> genre multiplicities, which
are catalog-sized, and the product of a song's total with the number of
(track, tag) combinations for a genre is exactly the sum over the combinations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.functions.text import digits_year


def play_amount() -> Column:
    return F.coalesce(F.col("listen_count"), F.lit(0)).cast("bigint")


def track_year(year_col: str = "year") -> Column:
    """A track's year when written as digits alone, else null."""
    return digits_year(F.col(year_col))


def song_genres(tracks: DataFrame, artist_tags: DataFrame, year_cond: Column | None = None,
                keep_year: bool = False) -> DataFrame:
    """(song_id[, year], genre, combos): number of (track, tag) rows joining the song to the genre."""
    t = tracks.select("song_id", "artist_id", track_year().alias("year"))
    if year_cond is not None:
        t = t.where(year_cond)
    tags = artist_tags.where(F.col("genre").isNotNull()).select("artist_id", "genre")
    keys = ["song_id", "year", "genre"] if keep_year else ["song_id", "genre"]
    return (t.join(tags, "artist_id", "inner")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("combos")))


def song_totals(plays: DataFrame, by_user: bool = False) -> DataFrame:
    """Per song (or per user and song): play rows and summed listen_count."""
    keys = ["user_id", "song_id"] if by_user else ["song_id"]
    return plays.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.sum(play_amount()).alias("listen_count"))


def join_songs(rows: DataFrame, catalog: DataFrame, plays: DataFrame, share: float = 0.001) -> DataFrame:
    """Join rows per user and song, taken from ``plays``, with a catalog's rows on ``song_id``.

    Songs with more than ``share`` of the plays, a thousand at most, are joined where their rows lie: dealt out by song,
    all listeners of the most played song would meet in one task.
    """
    n = plays.count()
    hot = [r.song_id for r in plays.where("song_id is not null").groupBy("song_id").count().where(F.col("count") > share * n).collect()]
    if not hot:
        return rows.join(catalog, "song_id")
    is_hot = F.col("song_id").isin(hot)
    return rows.where(is_hot).join(F.broadcast(catalog.where(is_hot)), "song_id").unionByName(
        rows.where(~is_hot).join(catalog.where(~is_hot), "song_id"))


def credited(plays: DataFrame, tracks: DataFrame, artist_tags: DataFrame,
             year_cond: Column | None = None, by_user: bool = False,
             keep_year: bool = False, keep_song: bool = False) -> DataFrame:
    """Credited listen_count per genre (plus user, year or song when asked).

    Returns the grouping columns and ``listen_count`` (bigint).
    """
    totals = song_totals(plays, by_user)
    sg = song_genres(tracks, artist_tags, year_cond, keep_year)
    keys = (["user_id"] if by_user else []) + (["year"] if keep_year else []) \
        + (["song_id"] if keep_song else []) + ["genre"]
    joined = join_songs(totals, sg, plays) if by_user else totals.join(sg, "song_id", "inner")
    return joined.groupBy(*keys).agg(
        F.sum(F.col("listen_count") * F.col("combos")).cast("bigint").alias("listen_count"))
