"""Column expressions: text parsing and report formatting, all built-in Spark SQL."""

from skytrack.functions.expressions import (
    build_key, ceil_mean, clock_gap_minutes, format_series, hhmm_minutes, key_part,
    month_index, safe_ratio)
from skytrack.functions.text import (
    csv_field_count, csv_fields, digits_year, field_at, is_decimal, is_iso_date,
    parse_double, parse_int, parse_iso_date, unquote)

__all__ = [
    "build_key", "ceil_mean", "clock_gap_minutes", "format_series", "hhmm_minutes",
    "key_part", "month_index", "safe_ratio", "csv_field_count", "csv_fields",
    "digits_year", "field_at", "is_decimal", "is_iso_date", "parse_double", "parse_int",
    "parse_iso_date", "unquote",
]
