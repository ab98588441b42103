"""Strict date parsing for a given format.

Spark's parser depends on session settings and accepts some inexact matches. Format detection
requires a cell to either match a format exactly or be rejected.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    when,
)

from weekone.functions.cells import HOUR, MINUTE, YEAR

# Date formats common in raw files. Where two are similar, the more likely one comes first.
COMMON_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy/M/d",
    "yyyyMMdd",
    "d MMM yyyy",
)

_MONTH_NAMES = "jan feb mar apr may jun jul aug sep oct nov dec".split()

_DATE_FIELDS = {
    "yyyy": ("year", YEAR),
    "MMM": ("month", "[A-Za-z]{3}"),
    "MM": ("month", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
}
_TIME_FIELDS = {"HH": HOUR, "mm": MINUTE, "ss": MINUTE}

# Matches a single-quoted literal, a run of the same letter, or any other character.
_TOKEN_PATTERN = re.compile(r"'([^']+)'|(([A-Za-z])\3*)|(.)", re.DOTALL)


def parse_date_with_format(text: Column, date_format: str) -> Column:
    """Parse a date, returning null unless the entire untrimmed text matches ``date_format``.

    The format requires ``yyyy``, one of ``M``, ``MM`` or ``MMM``, and ``d`` or ``dd``. Optional
    ``HH``, ``mm`` and ``ss`` fields are validated and dropped. Other letters must be single-quoted.
    """
    regex, fields = _date_format_to_regex(date_format)
    parts = {
        _DATE_FIELDS[field][0]: regexp_extract(text, regex, group)
        for group, field in enumerate(fields, 1)
    }
    if "MMM" in fields:
        parts["month"] = array_position(lit(_MONTH_NAMES), lower(parts["month"]))
    iso_date = concat_ws("-", parts["year"], parts["month"], parts["day"])
    return when(text.rlike(regex), iso_date.try_cast("date"))


def _date_format_to_regex(date_format: str) -> tuple[str, list[str]]:
    """Return a regex for the date format and the date fields captured by its groups."""
    regex, fields = "", []
    for quoted, field, _, literal_char in _TOKEN_PATTERN.findall(date_format):
        if field in _DATE_FIELDS:
            regex += f"({_DATE_FIELDS[field][1]})"
            fields.append(field)
        elif field and field not in _TIME_FIELDS:
            raise ValueError(
                f"the spelling {date_format!r} has the unknown field {field}"
            )
        else:
            regex += _TIME_FIELDS.get(field) or re.escape(quoted or literal_char)
    if sorted(_DATE_FIELDS[field][0] for field in fields) != ["day", "month", "year"]:
        raise ValueError(
            f"the spelling {date_format!r} must have one year, one month and one day"
        )
    return rf"\A{regex}\z", fields
