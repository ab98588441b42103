"""Ledger aggregation to one row per account and day.

This is how the library avoids data skew. A pooled account may hold a third of the ledger, but
each task partially aggregates its rows before the shuffle, and the result has at most one row
per day for that account. Windows and joins by account run only on these daily aggregates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from weekone.functions.measures import net_measures
from weekone.operators.lookup import filter_card_activity, qualifying_rows
from weekone.portfolio import Portfolio
from weekone.rules import Rules
from weekone.schemas import build_schema

DAY_KEY = ("account_id", "transaction_date")

DAY_TOTALS_SCHEMA = build_schema(
    account_id=LongType(),
    transaction_date=DateType(),
    purchase_cents=LongType(),
    cash_count=LongType(),
    watch_count=LongType(),
)


def deduplicate_ledger(df: DataFrame, rules: Rules) -> DataFrame:
    """Drop exact duplicates if the rules require it. ``df`` must contain full ledger rows."""
    return df.distinct() if rules.distinct_rows else df


def counted_rows(portfolio: Portfolio, rules: Rules) -> DataFrame:
    """Return the qualifying ledger rows, deduplicated if the rules require it."""
    return deduplicate_ledger(
        qualifying_rows(portfolio.ledger, portfolio.lookup, rules), rules
    )


def sums(measures: Mapping[str, Column]) -> list[Column]:
    """Build a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(measure).alias(name) for name, measure in measures.items()]


def day_totals(portfolio: Portfolio, rules: Rules) -> DataFrame:
    """Sum the net measures of qualifying rows per account and day. A null total means 0."""
    return (
        counted_rows(portfolio, rules).groupBy(*DAY_KEY).agg(*sums(net_measures(rules)))
    )


def active_days(portfolio: Portfolio, rules: Rules) -> DataFrame:
    """Return each account and day with a qualifying row, reading only IDs, dates and codes."""
    return (
        filter_card_activity(portfolio.ledger, portfolio.lookup, rules)
        .select(*DAY_KEY)
        .distinct()
    )
