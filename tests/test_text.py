"""Reading delimited text: CSV tokenising, number and date parsing, TSV round trips."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytrack.functions.text import (
    csv_field_count, csv_fields, digits_year, field_at, parse_double, parse_int, parse_iso_date)
from skytrack.sources import delimited
from skytrack.sources.flight_lines import classify_lines, parse_lines
from skytrack.tables import TRACKS_SCHEMA


def _split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return [r.f for r in df.select(csv_fields("line").alias("f")).collect()]


def test_quotes_commas_and_empties(spark):
    got = _split(spark, ['a,"Chicago, IL",b', '"a ""q"" b",,x', 'x,', '', ',a'])
    assert got == [["a", "Chicago, IL", "b"], ['a "q" b', "", "x"], ["x", ""], [""], ["", "a"]]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.text(alphabet='ab,"\' xé', max_size=6), min_size=1, max_size=6),
                min_size=1, max_size=5))
def test_tokeniser_inverts_a_csv_writer(spark, records):
    lines = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(rec)
        lines.append(buf.getvalue())
    expected = [rec if buf != '""' else [""] for rec, buf in zip(records, lines)]
    assert _split(spark, lines) == expected


def test_numbers_and_dates(spark):
    df = spark.createDataFrame([("0830", "1.00", "x", "2007-06-01", "2007-02-30", " 2004")],
                               "a string, b string, c string, d string, e string, y string")
    r = df.select(parse_int("a").alias("a"), parse_int("b").alias("b"), parse_double("c").alias("c"),
                  parse_iso_date("d").alias("d"), parse_iso_date("e").alias("e"),
                  digits_year("y").alias("y")).first()
    assert (r.a, r.b, r.c, str(r.d), r.e, r.y) == (830, 1, None, "2007-06-01", None, None)


def test_field_beyond_the_line_is_null(spark):
    df = spark.createDataFrame([("a,b",)], "line string")
    assert df.select(field_at(csv_fields("line"), 5).alias("v")).first().v is None


def _line(fields):
    return ",".join(fields)


def test_validation_reasons(spark):
    # Made-up raw lines: a header, a blank, a short line, a bad number, a bad date, a good one.
    good = ["2008", "1", "3", "4", "5", "2008-03-04", "AA"] + ["1"] * 37
    bad_num = list(good)
    bad_num[24] = "x"
    bad_date = list(good)
    bad_date[5] = "2008-02-30"
    lines = ['"Year","Quarter"', "", _line(good[:20]), _line(bad_num), _line(bad_date), _line(good)]
    df = spark.createDataFrame([(i, "f.csv", x) for i, x in enumerate(lines)],
                               "line_no long, source_file string, line string")
    reasons = [r.reason for r in classify_lines(df).orderBy("line_no").collect()]
    assert reasons == ["header", "blank", "short", "bad_number", "bad_date", None]
    typed = parse_lines(df.where(F.col("line_no") == 5)).first()
    assert (typed.year, typed.carrier, typed.dep_time, typed.cancelled) == (2008, "AA", 1, 1.0)


def test_tsv_keeps_a_leading_quote(spark, tmp_path):
    # A made-up track whose title starts with a double quote.
    row = ("TR1", '"Open quote', "SO1", "r", "AR1", "", "n", "1.0", "0.1", "0.2", "2004", "7", "-1", "-1")
    df = spark.createDataFrame([row], TRACKS_SCHEMA)
    path = str(tmp_path / "tracks")
    delimited.write_delimited(df, path)
    back = delimited.read_delimited(spark, path, TRACKS_SCHEMA).first()
    assert back.title == '"Open quote' and back.year == "2004" and back.artist_mbid is None


def test_very_long_quoted_fields(spark):
    """Made-up lines: long fields, many doubled quotes and a quote that is never closed."""
    long, doubled = "x" * 100_000, '""' * 50_000
    got = _split(spark, [f'a,"{long}",b', f'a,"{doubled}",b', f'a,"{long},b'])
    assert got == [["a", long, "b"], ["a", '"' * 50_000, "b"], ["a", '"' + long, "b"]]
    count = spark.createDataFrame([(f'a,"{long},",b',)], "line string").select(csv_field_count("line")).first()[0]
    assert count == 3
