"""Minimal test data for queries whose expected results are calculated by hand."""

from datetime import date
from itertools import count

from tests.support.build import Posting, account, make_posting

OPEN_DATE = date(2024, 2, 20)
ACCOUNTS = [account(account_id, OPEN_DATE, limit=1000) for account_id in range(1, 21)]

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)

_ID_COUNTER = count(1000)


def march(day: int) -> date:
    return date(2024, 3, day)


def charge(
    account_id: int | None, dated: str | date = MARCH, *details, **more
) -> Posting:
    """Build a posting with a unique ID. Defaults to a purchase of 10.00 on March 1."""
    return make_posting(next(_ID_COUNTER), account_id, dated, *details, **more)
