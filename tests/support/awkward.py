"""A small random portfolio that exercises the edge cases of every business rule.

Account ages, transaction gaps and posting delays fall on or near their boundaries. Any column
can be null, every table has duplicate rows and keys, and one pooled account holds a third of
the ledger.
"""

import csv
import io
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

from tests.support.build import (
    TRANSACTION_CODES,
    LOOKUP_ROWS,
    Posting,
    account,
    money,
    make_posting,
    write_dataset,
)
from weekone.sources.records import QA_HEADER

POOLED_ACCOUNT = 9_000_000_001

BUSY_DAY = date(2024, 3, 1)
ACCOUNT_AGE_DAYS = (-100, -20, -7, -6, -1, 0, 0, 1, 5, 30, 84, 85, 89, 90, 91, 400)
TRANSACTION_GAP_DAYS = (0, 0, 0, 0, 1, 1, 1, 2, 3, 5, 6, 7, 8, 30, 89, 90, 91, 97)
POSTING_DELAY_DAYS = (-1, 0, 0, 0, 0, 0, 1, 2, 3, 4, 6, 7, 8, 40, 100)
TIMES = (time.min, time(9, 30), time(9, 30, 0, 1), time(2, 30), time.max)
TRANSACTION_TYPES = ("purchase",) * 5 + ("cash",) * 3 + tuple(TRANSACTION_CODES)
INDICATORS = ("D",) * 14 + ("C",) * 5 + ("d", "D ", "", "Ｄ", "R")
MERCHANT_CODES = (0, 5411, 5411, 5812, 5541, 6011, 7994, 7995)
DATE_FORMATS = ("%Y-%m-%d", "%Y-%m-%d 17:05:09", "%m/%d/%Y")
CREDIT_LIMITS = (None, -500, 0, 0.03, 800, 800, 1000, 1600, 2500)

# These lines are deliberately malformed, except the last three, which are unusual but valid.
EDGE_CASE_QA_LINES = [
    '1,5,2024-03-01,1.00,2024-02-01,500,1,1,1,5411,"D',
    '1,5,2024-03-01,1.00,2024-02-01,500,1,1,1,5411,"D"x',
    "1,5,2024-03-01,1.00,2024-02-01,500,1,1,1,5411",
    "1,5,2024-03-01,1.00,2024-02-01,500,1,1,1,5411,D,",
    "1,5,2023-02-29,1.00,2024-02-01,500,1,1,1,5411,D",
    "1,5,2024-03-01 25:00:00,1.00,2024-02-01,500,1,1,1,5411,D",
    "1,5,13/1/2024,1.00,2024-02-01,500,1,1,1,5411,D",
    "1,5,2024-03-01,$1.00,2024-02-01,500,1,1,1,5411,D",
    "1,5,2024-03-01,1.005,2024-02-01,500,1,1,1,5411,D",
    "1,5,2024-03-01,1.00,2024-02-01,500,2147483648,1,1,5411,D",
    "1, 5,2024-03-01,1.00,2024-02-01,500,1,1,1,5411,D",
    ",,,,,,,,,,",
    '"a ""b"", c","005.0",3/1/2024,"-0.5",02/01/2024,500,1.0,1,"",5411,"D,"',
    "1,777777,2024-03-01,1.00,2024-02-01,500,1,1,1,5411,D",
]

# The next lookup version regroups, adds and drops codes; the last three lines are deliberately malformed.
LOOKUP_FILE = [
    "",
    'note,TRAN_GROUP,"tran_terms_bal",tran_code,Tran_Cat_Code',
    ",Purchases,1,1,1",
    '"was unlisted, ""new""",Purchases,1.0,1,2',
    ",Cash Advance Amount,1,2,1",
    "",
    ",Fees,1,3,1",
    ",Purchases,1,6,1",
    ',Purchases,"",7,1',
    ",Purchases,1,8,1",
    ",Cash Advance Amount,1,8,1",
    ",Purchases,1,x,1",
    ",Purchases,1,4",
    ',"Purchases,1,4,1',
]


def write(output_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    ledger, accounts = portfolio(rng)
    edge_case_lookup_rows = [
        (None, 1, 1, "Purchases"),
        (5, 1, 1, None),
        (1, None, 1, "Purchases "),
    ]
    run_dates = [date(2023, 10, 1) + timedelta(rng.randrange(290)) for _ in range(500)]
    return write_dataset(
        output_dir,
        card_transactions=ledger,
        card_accounts=accounts,
        code_lookup=LOOKUP_ROWS + edge_case_lookup_rows,
        lookup_lines=enumerate(LOOKUP_FILE, 1),
        qa_lines=[
            (n, "qa.csv", line)
            for n, line in enumerate(_generate_qa_lines(rng, ledger, accounts))
        ],
        daily_runs=[
            (n, day, rng.choice((True, False, None))) for n, day in enumerate(run_dates)
        ],
        account_outcomes=[
            _generate_outcome(rng, account_id)
            for account_id in range(0, 260)
            if account_id % 9
        ],
    )


def portfolio(rng: Random) -> tuple[list[Posting], list[tuple]]:
    """Generate rows for the ledger and account tables."""
    ledger = []
    accounts = [account(None, BUSY_DAY), account(999, "1900-01-01")]
    for account_id in range(-2, 240):
        near_offset = rng.randint(-7, 2)
        far_offset = rng.randint(-250, 120)
        first_use_date = BUSY_DAY + timedelta(
            rng.choice((0, near_offset, near_offset, far_offset))
        )
        accounts += _generate_account_rows(rng, account_id, first_use_date)
        transaction_date = first_use_date
        for _ in range(rng.randrange(14)):
            ledger += _generate_postings(rng, len(ledger), account_id, transaction_date)
            transaction_date += timedelta(rng.choice(TRANSACTION_GAP_DAYS))
    accounts += [account(POOLED_ACCOUNT, BUSY_DAY, 50_000_000)] * 2
    for _ in range(len(ledger) // 2):
        transaction_date = BUSY_DAY + timedelta(rng.randint(-10, 30))
        ledger += _generate_postings(rng, len(ledger), POOLED_ACCOUNT, transaction_date)
    rng.shuffle(ledger)
    return ledger, accounts


def _generate_account_rows(
    rng: Random, account_id: int, first_use_date: date
) -> list[tuple]:
    rows = []
    for _ in range(rng.choice((0, 1, 1, 1, 1, 1, 2, 3))):
        open_date = (
            first_use_date - timedelta(rng.choice(ACCOUNT_AGE_DAYS))
            if rng.random() > 0.05
            else None
        )
        rows += [
            account(account_id, open_date, rng.choice(CREDIT_LIMITS))
        ] * rng.choice((1, 1, 1, 2))
    return rows


def _generate_postings(
    rng: Random, transaction_id: int, account_id: int, transaction_date: date
) -> list[Posting]:
    """Generate one transaction, sometimes with duplicates, a repost or a conflicting version."""
    amount = rng.choice((0, 1, 3, -25, rng.randrange(100_000) / 100, rng.randrange(90)))
    posted_at = datetime.combine(
        transaction_date + timedelta(rng.choice(POSTING_DELAY_DAYS)), rng.choice(TIMES)
    )
    details = (
        rng.choice(TRANSACTION_TYPES),
        amount,
        rng.choice(INDICATORS),
        rng.choice(MERCHANT_CODES),
    )
    row = make_posting(
        transaction_id, account_id, transaction_date, *details, posted_at.isoformat()
    )
    row = Posting(*(None if rng.random() < 0.02 else value for value in row))
    repost = row._replace(posted=posted_at + timedelta(1))
    duplicate_variants = [
        [row],
        [row, row],
        [repost],
        [repost._replace(amount=money(49_000_000))],
    ]
    return [row, *rng.choice(duplicate_variants + [[]] * 25)]


def _generate_qa_lines(
    rng: Random, ledger: list[Posting], accounts: list[tuple]
) -> list[str]:
    buffer = io.StringIO()
    for row in ledger:
        if row.account is not None and row.account < 60:
            account_terms = [
                fields for key, *fields in accounts if key == row.account
            ] or [[None, None]]
            for open_date, limit in account_terms * rng.choice((0, 2) + (1,) * 20):
                formatted_date = row.day and row.day.strftime(rng.choice(DATE_FORMATS))
                csv_row = [
                    'a "remark", é',
                    row.account,
                    formatted_date,
                    row.amount,
                    open_date,
                    limit,
                    *row[3:8],
                ]
                quoting = rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
                csv.writer(buffer, quoting=quoting).writerow(csv_row)
    return [
        ",".join(QA_HEADER),
        "",
        *buffer.getvalue().splitlines(),
        *EDGE_CASE_QA_LINES,
    ]


def _generate_outcome(rng: Random, account_id: int) -> tuple:
    outcome_date = rng.choice((None, BUSY_DAY + timedelta(rng.randint(-200, 100))))
    return account_id, rng.choice((True, False, False, False, None)), outcome_date
