"""The report over a landing folder, with stops and resumes. All lines are made up for the test."""

from __future__ import annotations
from skytrack.streaming.report import delay_report, update_delay_report


def line(carrier, month, flight, delay, cancelled="0.00", year=2008):
    fields = [""] * 50
    fields[0], fields[2], fields[3], fields[5] = str(year), str(month), "1", f"{year}-{month:02d}-01"
    fields[6], fields[10], fields[11], fields[17] = f'"{carrier}"', f'"{flight}"', '"ORD"', '"JFK"'
    fields[37], fields[41], fields[43] = delay, cancelled, "0.00"
    return ",".join(fields)


FILES = [
    [line("AA", 1, 1, "10.00"), line("AA", 1, 2, "11.00"), line("BB", 1, 1, "4.00"), "", "x,y"],
    [line("AA", 1, 1, "30.00"), line("AA", 1, 1, "20.00"), line("AA", 2, 1, ""), line("CC", 3, 1, "5.00", year=2007)],
    [line("BB", 1, 1, "4.00", "1.00"), line("AA", 3, "x", "bad")],
]


def rows(df):
    return {(r.carrier, r.month): (r.n_flights, r.avg_delay) for r in df.collect() if r.n_flights}


def test_no_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    update_delay_report(spark, str(tmp_path / "landing"), str(tmp_path / "c"), str(tmp_path / "out"))
    assert delay_report(spark, str(tmp_path / "out")).isEmpty()
