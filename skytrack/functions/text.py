"""Column expressions that read delimited text.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double-quoted run; a doubled quote inside it is one quote character. Possessive
# quantifiers keep the matcher from using stack per character. A run that is never closed
# ends before the line's last quote if that one is doubled.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"|"[\s\S]*"(?="[^"]*$)'

# One comma-separated field, quoted or a run of non-commas, including the comma that
# precedes it. The line gets a leading comma so every field, the first included, has one.
_CSV_FIELD = f",({_QUOTED}|[^,]*)"

# A decimal number as text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. NaN and Infinity are not numbers here.
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"

_DIGITS = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unquote(field: Column) -> Column:
    """Strip surrounding double quotes and turn each doubled quote into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def csv_fields(line) -> Column:
    """Split a CSV line into its unquoted fields (array<string>).

    Commas inside double quotes do not split. Empty fields are empty strings and a
    trailing comma adds an empty last field; an empty line has one empty field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_CSV_FIELD), 1)
    return F.transform(raw, unquote)


def csv_field_count(line) -> Column:
    """Number of fields of a CSV line: commas outside double quotes, plus one."""
    unquoted = F.regexp_replace(_col(line), _QUOTED, "")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")


def csv_record(line, width: int) -> Column:
    """The first ``width`` fields of a CSV line as a struct of strings c0, c1, ...

    Spark's CSV parser (``from_csv``) reads the line: double quotes group commas,
    a doubled quote inside quotes is one quote, a shorter line leaves the missing
    fields null and extra fields are ignored.
    """
    ddl = ", ".join(f"c{i} string" for i in range(width))
    return F.from_csv(_col(line), ddl, {"escape": '"', "mode": "PERMISSIVE"})


def record_field(record, index: int) -> Column:
    """Field ``index`` of a ``csv_record`` struct; empty text is null."""
    return F.nullif(_col(record)[f"c{index}"], F.lit(""))


def field_at(fields, index: int) -> Column:
    """Field at a 0-based position; null when the line is shorter or the field empty."""
    return F.nullif(F.try_element_at(_col(fields), F.lit(index + 1)), F.lit(""))


def is_decimal(text) -> Column:
    return F.trim(_col(text)).rlike(_DECIMAL)


def parse_double(text) -> Column:
    """Text to double; null unless the text is a decimal number."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_int(text) -> Column:
    """Text to int through double, truncating toward zero ('0830' is 830, '1.00' is 1)."""
    return parse_double(text).try_cast("int")


def parse_iso_date(text) -> Column:
    """yyyy-MM-dd text to date; any other text, or an impossible date, is null."""
    t = _col(text)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def is_iso_date(text) -> Column:
    return parse_iso_date(text).isNotNull()


def digits_year(text) -> Column:
    """A year written as digits alone, as int; ' 2004', '19xx', '' and null give null."""
    t = _col(text)
    return F.when(t.rlike(_DIGITS), t.try_cast("int"))
