"""Helpers for building small test tables."""

from collections import namedtuple
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekone.schemas import FEATURES
from weekone.sources.dataset import TABLES

Posting = namedtuple(
    "Posting",
    "account day amount code category terms merchant indicator reference id posted",
)
FeatureRow = namedtuple("FeatureRow", FEATURES.names)

TRANSACTION_CODES = {
    "purchase": (1, 1, 1),
    "cash": (2, 1, 1),
    "transfer": (3, 1, 1),
    "check": (4, 1, 1),
    "fee": (5, 1, 1),
    "listed_twice": (6, 1, 1),
    "null_code": (7, 1, None),
    "two_groups": (8, 1, 1),
    "unlisted": (1, 2, 1),
}

LOOKUP_ROWS = [
    (*TRANSACTION_CODES["purchase"], "Purchases"),
    (*TRANSACTION_CODES["cash"], "Cash Advance Amount"),
    (*TRANSACTION_CODES["transfer"], "Balance Transfer Amount"),
    (*TRANSACTION_CODES["check"], "Convenience Check Amount"),
    (*TRANSACTION_CODES["fee"], "Fees"),
    (*TRANSACTION_CODES["listed_twice"], "Purchases"),
    (*TRANSACTION_CODES["listed_twice"], "Purchases"),
    (*TRANSACTION_CODES["null_code"], "Purchases"),
    (*TRANSACTION_CODES["two_groups"], "Purchases"),
    (*TRANSACTION_CODES["two_groups"], "Cash Advance Amount"),
]

GROCERY_MCC = 5411
FUEL_STATION_MCC = 5541  # on the watch list


def day(value: str | date | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def make_posting(
    number: int,
    account: int | None,
    transaction_date: str | date,
    kind: str = "purchase",
    amount=10,
    indicator: str | None = "D",
    merchant: int | None = GROCERY_MCC,
    posted: str | None = None,
) -> Posting:
    """Build a ledger row. The posting timestamp defaults to noon on the transaction date."""
    posted_at = (
        datetime.fromisoformat(posted)
        if posted
        else datetime.combine(day(transaction_date), time(12))
    )
    details = merchant, indicator, str(number), number, posted_at
    return Posting(
        account,
        day(transaction_date),
        money(amount),
        *TRANSACTION_CODES[kind],
        *details,
    )


def account(account_id: int | None, open_date: str | date | None, limit=1000) -> tuple:
    return account_id, day(open_date), money(limit)


def make_feature_row(
    account_id,
    week_end_date,
    days_to_first_use,
    amount,
    percent,
    watchlist_count,
    cash_count,
) -> FeatureRow:
    amounts = money(amount), money(percent)
    return FeatureRow(
        account_id,
        day(week_end_date),
        days_to_first_use,
        *amounts,
        watchlist_count,
        cash_count,
        watchlist_count + cash_count,
    )


def write_parquet(path: Path, rows: Iterable[Sequence], schema: StructType) -> str:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write_dataset(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a Parquet dataset. Omitted tables are empty, except the lookup, which has default rows."""
    tables = {"code_lookup": LOOKUP_ROWS, **tables}
    for name, schema in TABLES.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)
