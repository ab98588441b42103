"""Strict parsing and type casting of single-line CSV records.

Spark's CSV reader repairs stray quotes and accepts values such as `` 7`` or ``1e3``. Malformed
lines in manually maintained files must be rejected instead, so their cells are validated here.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    try_to_date,
    when,
)
from pyspark.sql.types import DateType, DecimalType, IntegralType, StructField

# Possessive quantifiers keep matching linear and free of recursion on very long cells.
_CELL_AND_COMMA_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_RECORD_PATTERN = rf"\A(?:{_CELL_AND_COMMA_PATTERN})*+\z"

_INTEGER_PATTERN = r"\A(-?[0-9]+)(?:\.0)?\z"
_MONEY_PATTERN = r"\A(-?[0-9]+(?:\.[0-9]{1,2})?)\z"

YEAR = "(?!0000)[0-9]{4}"
HOUR = "(?:[01][0-9]|2[0-3])"
MINUTE = "[0-5][0-9]"
_ISO_DATE_PATTERN = rf"\A({YEAR}-[0-9]{{2}}-[0-9]{{2}})(?: {HOUR}:{MINUTE}:{MINUTE})?\z"
_US_DATE_PATTERN = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({YEAR})\z"

# One Spark datetime pattern, or several to try in order; None selects the default formats.
DatePatterns = Sequence[str] | str | None


def split_record(line: Column) -> Column:
    """Split a line into raw cells, keeping quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(_RECORD_PATTERN),
        regexp_extract_all(terminated_line, lit(_CELL_AND_COMMA_PATTERN), 1),
    )


def cell_text(raw: Column) -> Column:
    """Return the unquoted text of a raw cell, or null if it is empty."""
    unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
    return when(~raw.isin("", '""'), when(raw.startswith('"'), unquoted).otherwise(raw))


def parse_calendar_date(text: Column) -> Column:
    """Parse dates like ``2024-03-01``, ``2024-03-01 17:05:09`` or ``3/1/2024``; otherwise null."""
    iso_date = when(
        text.rlike(_US_DATE_PATTERN), regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    ).otherwise(regexp_extract(text, _ISO_DATE_PATTERN, 1))
    return iso_date.try_cast("date")


def is_date_column_name(name: str) -> bool:
    return "date" in name or "Date" in name


def is_date_field(field: StructField) -> bool:
    """Return whether a field is a ``DateType`` or has ``date`` or ``Date`` in its name."""
    return is_date_column_name(field.name) or isinstance(field.dataType, DateType)


def parse_cell(
    text: Column, field: StructField, date_format: DatePatterns = None
) -> Column:
    """Parse a cell according to ``field``. Return null if it is malformed or out of range."""
    if is_date_field(field):
        patterns = [date_format] if isinstance(date_format, str) else date_format or []
        parsed_dates = [try_to_date(text, pattern) for pattern in patterns]
        return coalesce(*parsed_dates) if parsed_dates else parse_calendar_date(text)
    if isinstance(field.dataType, IntegralType):
        return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(field.dataType)
    if isinstance(field.dataType, DecimalType):
        return regexp_extract(text, _MONEY_PATTERN, 1).try_cast(field.dataType)
    return text.try_cast(field.dataType)
