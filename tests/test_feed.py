"""Keyed merging, resuming and round trips over the sf0.001 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from skytrack.plans.ingest import incremental_merge
from skytrack.plans.monthly import keyed_flight_load
from skytrack.plans.music_reports import music_tsv_round_trip
from skytrack.tables import FLIGHTS, PLAYS, TRACKS, ARTIST_TAGS, FLIGHT_KEY, read_table
from tests.conftest import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_resumes_after_a_stop(spark, tmp_path):
    flights = read_table(spark, tables("sf0.001"), FLIGHTS)
    whole = _rows(incremental_merge(flights, str(tmp_path / "once")))
    state = str(tmp_path / "stopped")
    incremental_merge(flights, state, max_files=5)
    resumed = incremental_merge(flights, state)
    assert _rows(resumed) == whole
    assert resumed.groupBy(*FLIGHT_KEY).count().where(F.col("count") > 1).count() == 0
    # Running again merges nothing new and changes nothing.
    assert _rows(incremental_merge(flights, state)) == whole


def test_keyed_load_is_repeatable(spark):
    first = _rows(keyed_flight_load(spark, tables("sf0.001")).select("row_key", "line_no"))
    again = _rows(keyed_flight_load(spark, tables("sf0.001")).select("row_key", "line_no"))
    assert first == again and len({k for k, _ in first}) == len(first)


def test_music_round_trip_loses_nothing(spark, tmp_path):
    folder = tables("odd")
    plays, tracks, tags = (read_table(spark, folder, n) for n in (PLAYS, TRACKS, ARTIST_TAGS))
    back = music_tsv_round_trip(plays, tracks, tags, str(tmp_path / "tsv"))
    empty_as_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in tracks.columns]
    assert _rows(back[PLAYS]) == _rows(plays)
    assert _rows(back[TRACKS]) == _rows(tracks.select(*empty_as_null))
    assert _rows(back[ARTIST_TAGS]) == _rows(tags.select(
        "artist_id", F.when(F.col("genre") == "", None).otherwise(F.col("genre")).alias("genre")))
    assert _rows(back["tracks_positions"]) == _rows(
        tracks.select(*empty_as_null).select("song_id", "artist_id", "year"))


def test_lines_from_text_files_parse_like_the_table(spark, tmp_path):
    from skytrack.sources.flight_lines import parse_lines, read_line_files
    from skytrack.tables import FLIGHT_LINES
    lines = read_table(spark, tables("odd"), FLIGHT_LINES)
    folder = str(tmp_path / "csv")
    lines.select("line").write.text(folder)
    from_files = parse_lines(read_line_files(spark, folder), keep=())
    from_table = parse_lines(lines, keep=())
    assert _rows(from_files) == _rows(from_table)


def test_jobs_run_from_text_files(spark, tmp_path):
    from skytrack.plans.connections import filter_first_single_scan_two_leg, two_leg_csv_job
    from skytrack.sources.flight_lines import read_line_files
    from skytrack.sources.keyed import load_keyed_table, scan_keyed_table
    from skytrack.tables import FLIGHT_LINES
    lines = read_table(spark, tables("sf0.01"), FLIGHT_LINES)
    folder = str(tmp_path / "csv")
    # One file, in delivery order, so that its later lines are the newer ones.
    lines.coalesce(1).sortWithinPartitions("received_at", "line_no").select("line").write.text(folder)
    files = read_line_files(spark, folder)
    route = {"origin": "ORD", "dest": "JFK", "start": (2007, 1), "end": (2008, 12)}
    staged = two_leg_csv_job(files, str(tmp_path / "pairs"), str(tmp_path / "mean"), **route).first()
    direct = filter_first_single_scan_two_leg(lines, **route).first()
    assert staged is not None and staged.n_pairs == direct.n_pairs
    assert abs(staged.avg_total_delay - direct.avg_total_delay) < 1e-9
    load_keyed_table(files, str(tmp_path / "from-files"))
    load_keyed_table(lines, str(tmp_path / "from-table"))
    columns = ["row_key", "fields"]
    assert _rows(scan_keyed_table(spark, str(tmp_path / "from-files"), columns=columns)) == _rows(
        scan_keyed_table(spark, str(tmp_path / "from-table"), columns=columns))
