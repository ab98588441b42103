"""Golden dataset with one account per business rule and hand-calculated expected features."""

from datetime import date
from pathlib import Path

from tests.support.build import account, make_feature_row, make_posting, write_dataset

RUN_DATE = date(2024, 3, 8)

LEDGER = [
    # A fee does not start the week, day 7 is included, and a watch-listed cash advance counts twice.
    make_posting(1, 1, "2024-02-25", "fee", 39, "D", 6012),
    make_posting(2, 1, "2024-03-01", "purchase", 100),
    make_posting(3, 1, "2024-03-03", "purchase", 50, "D", 5541),
    make_posting(4, 1, "2024-03-04", "cash", 200, "D", 6011),
    make_posting(5, 1, "2024-03-07", "purchase", 25),
    make_posting(6, 1, "2024-03-08", "purchase", 999, "D", 5541),
    # The historical job adds credits and the daily job subtracts them. Counts can be negative.
    make_posting(7, 2, "2024-03-01", "purchase", 100),
    make_posting(8, 2, "2024-03-02", "purchase", 30, "C", 5541),
    make_posting(9, 2, "2024-03-03", "cash", 20, "C", 6011),
    # Activity before the open date shifts the anchor date in the historical job only.
    make_posting(10, 3, "2024-03-01", "purchase", 10),
    make_posting(11, 3, "2024-03-06", "purchase", 20),
    make_posting(12, 3, "2024-03-12", "purchase", 40),
    make_posting(13, 3, "2024-03-13", "purchase", 80),
    # First use at an account age of exactly 90 days, at 91 days, and with no account row.
    make_posting(14, 4, "2024-03-01", "transfer", 300, "D", 6012),
    make_posting(15, 5, "2024-03-01"),
    make_posting(16, 6, "2024-03-01"),
    # First use on the open date, with a zero credit limit.
    make_posting(17, 7, "2024-03-01"),
    make_posting(18, 7, "2024-03-02", "check", 60, "D", 6051),
    # An exact duplicate, plus a distinct transaction with the same date and amount.
    make_posting(19, 8, "2024-03-01"),
    make_posting(19, 8, "2024-03-01"),
    make_posting(20, 8, "2024-03-01"),
    # A code with duplicate lookup rows.
    make_posting(21, 9, "2024-03-01", "listed_twice"),
    # An unmapped code does not qualify, a null code matches, and 0.125 percent rounds half to even.
    make_posting(22, 10, "2024-02-28", "unlisted", 500),
    make_posting(23, 10, "2024-03-01", "null_code", 1),
    # No qualifying transactions.
    make_posting(24, 11, "2024-03-01", "fee", 39),
    # Prior activity one day before the lookback window, and on its first day.
    make_posting(25, 12, "2023-12-01", "purchase", 5),
    make_posting(26, 12, "2024-03-01"),
    make_posting(27, 13, "2023-12-02", "purchase", 5),
    make_posting(28, 13, "2024-03-01"),
    # The first week is incomplete on the run date.
    make_posting(29, 14, "2024-03-02"),
    # A code mapped to two groups counts in both.
    make_posting(30, 15, "2024-03-01", "two_groups", 10, "D", 6010),
    # All activity precedes the open date, and a lowercase indicator contributes nothing.
    make_posting(31, 16, "2024-03-01"),
    make_posting(32, 16, "2024-03-02", "purchase", 7, "d", 5541),
    # The lowest account ID excluded from a trial run.
    make_posting(33, 200, "2024-03-01"),
]

ACCOUNTS = [
    *(
        account(account_id, "2024-02-20")
        for account_id in (1, 8, 9, 11, 12, 13, 14, 15, 200)
    ),
    account(2, "2024-02-20", 500),
    account(3, "2024-03-05"),
    account(4, "2023-12-02"),
    account(5, "2023-12-01"),
    account(7, "2024-03-01", 0),
    account(10, "2024-02-20", 800),
    account(16, "2024-03-20"),
]

HISTORICAL_ROWS = [
    make_feature_row(1, "2024-03-07", 10, 175, 17.5, 2, 1),
    make_feature_row(2, "2024-03-07", 10, 130, 26, 0, -1),
    make_feature_row(3, "2024-03-07", 1, 70, 7, 0, 0),
    make_feature_row(4, "2024-03-07", 90, 0, 0, 1, 0),
    make_feature_row(5, "2024-03-07", 0, 10, 1, 0, 0),
    make_feature_row(6, "2024-03-07", 0, 10, 0, 0, 0),
    make_feature_row(7, "2024-03-07", 0, 10, 0, 1, 0),
    make_feature_row(8, "2024-03-07", 10, 30, 3, 0, 0),
    make_feature_row(9, "2024-03-07", 10, 20, 2, 0, 0),
    make_feature_row(10, "2024-03-07", 10, 1, 0.12, 0, 0),
    make_feature_row(12, "2023-12-07", 10, 15, 1.5, 0, 0),
    make_feature_row(13, "2023-12-08", 10, 15, 1.5, 0, 0),
    make_feature_row(14, "2024-03-08", 11, 10, 1, 0, 0),
    make_feature_row(15, "2024-03-07", 10, 10, 1, 2, 1),
    make_feature_row(16, "2024-03-07", 0, 10, 1, 0, 0),
    make_feature_row(200, "2024-03-07", 10, 10, 1, 0, 0),
]

DAILY_ROWS = [
    make_feature_row(1, "2024-03-07", 10, 175, 17.5, 2, 1),
    make_feature_row(2, "2024-03-07", 10, 70, 14, 0, -1),
    make_feature_row(3, "2024-03-07", -4, 30, 3, 0, 0),
    make_feature_row(4, "2024-03-07", 90, 0, 0, 1, 0),
    make_feature_row(7, "2024-03-07", 0, 10, 0, 1, 0),
    make_feature_row(8, "2024-03-07", 10, 20, 2, 0, 0),
    make_feature_row(9, "2024-03-07", 10, 10, 1, 0, 0),
    make_feature_row(10, "2024-03-07", 10, 1, 0.12, 0, 0),
    make_feature_row(12, "2024-03-07", 10, 10, 1, 0, 0),
    make_feature_row(15, "2024-03-07", 10, 10, 1, 2, 1),
    make_feature_row(16, "2024-03-07", 0, 10, 1, 0, 0),
    make_feature_row(200, "2024-03-07", 10, 10, 1, 0, 0),
]

ALL_DAILY_RUN_ROWS = [
    *DAILY_ROWS,
    make_feature_row(12, "2023-12-07", 0, 5, 0.5, 0, 0),
    make_feature_row(13, "2023-12-08", 0, 5, 0.5, 0, 0),
    make_feature_row(14, "2024-03-08", 11, 10, 1, 0, 0),
]


def write(output_dir: Path) -> str:
    return write_dataset(output_dir, card_transactions=LEDGER, card_accounts=ACCOUNTS)
