"""A random portfolio where first-week activity predicts outcomes, for model and sketch tests."""

from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.support.build import (
    FUEL_STATION_MCC,
    GROCERY_MCC,
    Posting,
    account,
    make_posting,
    write_dataset,
)

NUM_ACCOUNTS = 3000
POOLED_ACCOUNT = 9_000_000_001
FIRST_DAY = date(2023, 11, 1)


def write(output_dir: Path) -> str:
    rng = Random(0)
    ledger = []
    accounts = [account(POOLED_ACCOUNT, FIRST_DAY, 1_000_000)]
    outcomes = []
    for account_id in range(NUM_ACCOUNTS):
        risk = rng.random() ** 2
        first_use_date = FIRST_DAY + timedelta(
            rng.choice((121, *rng.choices(range(170), k=7)))
        )
        open_date = first_use_date - timedelta(int(rng.expovariate(0.05 + risk)))
        limit = rng.choice((None, 0, *(500, 1000, 5000) * 10))
        accounts += [account(account_id, open_date, limit)] * rng.choice(
            (0, 2, *(1,) * 30)
        )
        for offset in (0, *rng.choices(range(12), k=rng.randrange(8))):
            ledger.append(
                _generate_posting(
                    rng, len(ledger), account_id, first_use_date, offset, risk
                )
            )
        is_bad = rng.random() < 0.05 + 0.6 * risk if account_id % 11 else None
        outcome_date = (
            first_use_date + timedelta(rng.randint(10, 50)) if account_id % 13 else None
        )
        outcomes += [(account_id, is_bad, outcome_date)] if account_id % 17 else []
    for offset in rng.choices(range(20), k=len(ledger) // 2):
        ledger.append(
            _generate_posting(rng, len(ledger), POOLED_ACCOUNT, FIRST_DAY, offset, 0.3)
        )
    return write_dataset(
        output_dir,
        card_transactions=ledger,
        card_accounts=accounts,
        account_outcomes=outcomes,
    )


def _generate_posting(
    rng: Random,
    transaction_id: int,
    account_id: int,
    first_use_date: date,
    offset: int,
    risk: float,
) -> Posting:
    row = make_posting(
        transaction_id,
        account_id,
        first_use_date + timedelta(offset),
        kind=(
            "cash"
            if rng.random() < 0.4 * risk
            else rng.choice(("purchase", "two_groups"))
        ),
        amount=round(rng.lognormvariate(3 + 2 * risk, 1) - 5, 2),
        indicator=rng.choice("DDDDDDDDC"),
        merchant=FUEL_STATION_MCC if rng.random() < 0.7 * risk else GROCERY_MCC,
    )
    return Posting(*(None if rng.random() < 0.005 else value for value in row))
