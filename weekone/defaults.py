"""Default run dates for the named queries."""

from datetime import date

RUN_DATE = date(2024, 3, 8)
FIRST_RUN_DATE = date(2023, 7, 2)
LAST_RUN_DATE = date(2024, 7, 1)
