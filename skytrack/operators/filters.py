"""Row filters over flight records.

Each returns a lazy DataFrame; Catalyst pushes the predicates into the Parquet
scan where the columns allow it. Flags and codes are compared as stored: a null
flag never satisfies a comparison, so it drops the row, and airport and carrier
codes match as exact text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.functions.expressions import month_index

# June 2007 to May 2008, the window of the two-leg analyses, as (year, month).
DEFAULT_WINDOW = ((2007, 6), (2008, 5))
DEFAULT_ORIGIN = "ORD"
DEFAULT_DEST = "JFK"


def not_cancelled_or_diverted() -> Column:
    """cancelled and diverted are both non-null and not 1."""
    return (F.col("cancelled") != 1) & (F.col("diverted") != 1)


def flown() -> Column:
    """Completed flights: cancelled = 0 and diverted = 0 (null flags excluded)."""
    return (F.col("cancelled") == 0) & (F.col("diverted") == 0)


def in_month_window(start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1],
                    year="year", month="month") -> Column:
    """Inclusive (year, month) range, correct across any number of year ends."""
    lo = start[0] * 12 + start[1]
    hi = end[0] * 12 + end[1]
    return month_index(year, month).between(lo, hi)


def completed_legs(flights: DataFrame, start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1],
                   window: bool = True) -> DataFrame:
    """Legs usable for connections: not cancelled, not diverted, optionally in the window."""
    cond = not_cancelled_or_diverted()
    if window:
        cond = cond & in_month_window(start, end)
    return flights.where(cond)


def first_legs(legs: DataFrame, origin: str = DEFAULT_ORIGIN, dest: str = DEFAULT_DEST) -> DataFrame:
    """Legs leaving the origin for anywhere but the final destination."""
    return legs.where((F.col("origin") == origin) & (F.col("dest") != dest))


def second_legs(legs: DataFrame, origin: str = DEFAULT_ORIGIN, dest: str = DEFAULT_DEST) -> DataFrame:
    """Legs reaching the final destination from anywhere but the origin."""
    return legs.where((F.col("dest") == dest) & (F.col("origin") != origin))


def require_fields(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the columns."""
    return df.na.drop(subset=list(columns))


def filter_equals(df: DataFrame, equals: Mapping[str, object]) -> DataFrame:
    """Conjunction of column = value tests."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def year_range(year: Column, lo: int | None = 2000, hi: int | None = None) -> Column:
    """Inclusive year range with optional bounds, over an int year column."""
    cond = year.isNotNull()
    if lo is not None:
        cond = cond & (year >= lo)
    if hi is not None:
        cond = cond & (year <= hi)
    return cond
