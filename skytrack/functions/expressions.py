"""Scalar column expressions shared by the analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_index(year="year", month="month") -> Column:
    """Months since year 0, so a year-month range is one integer range."""
    return _col(year) * 12 + _col(month)


def hhmm_minutes(hhmm) -> Column:
    """Clock time written as hhmm (830 = 08:30) to minutes after midnight."""
    c = _col(hhmm)
    return (F.floor(c / 100) * 60 + c % 100).cast("int")


def clock_gap_minutes(later_hhmm, earlier_hhmm) -> Column:
    """Minutes from one hhmm clock value to another; negative when the later is smaller."""
    return hhmm_minutes(later_hhmm) - hhmm_minutes(earlier_hhmm)


def ceil_mean(total, count) -> Column:
    """Mean rounded toward +infinity as int; 0 when there is nothing to average."""
    return F.coalesce(F.ceil(F.try_divide(_col(total), _col(count))), F.lit(0)).cast("int")


def build_key(columns: Sequence, sep: str = ";") -> Column:
    """Join values with a separator, a null value as empty text, so positions never shift."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns])


def key_part(key, index: int, sep: str = ";") -> Column:
    """The 0-based part of a separated key."""
    return F.split_part(_col(key), F.lit(sep), F.lit(index + 1))


def format_series(label, series) -> Column:
    """Report line 'AA, (1, 11), (2, 30), ..., (12, 0)' from an array of (month, value)."""
    pairs = F.transform(_col(series), lambda s: F.format_string("(%d, %d)", s["month"], s["value"]))
    return F.concat_ws(", ", _col(label), F.array_join(pairs, ", "))


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
