"""Date expressions that are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    trunc,
    unix_date,
)

Period = tuple[date, date]


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal comparable with posting times; dates map to midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def epoch_week(date_col: Column | str) -> Column:
    """Return the index of the date's seven-day period, counted from 1970-01-01."""
    return floor(unix_date(date_col) / 7)


def first_day_of_week(week: Column) -> Column:
    """Return the start date of an :func:`epoch_week`."""
    return date_from_unix_date((7 * week).cast("int"))


def cohort_month() -> Column:
    """Return the month in which a feature row's first week ended."""
    return truncate_to_month("seventh_tran_date").alias("cohort_month")


def posting_date() -> Column:
    """Return the date on which a row was posted to the ledger."""
    return col("time_post").cast("date")


def posting_delay_days() -> Column:
    """Return the calendar days from transaction to posting; negative if posted in advance."""
    return datediff(posting_date(), "transaction_date")


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]
