"""Container for the three input DataFrames used by every feature computation."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from weekone.functions.dates import timestamp_literal
from weekone.operators.pruning import account_id_in


@dataclass(frozen=True)
class Portfolio:
    """A card ledger with internal column names, plus its accounts and code lookup tables."""

    ledger: DataFrame
    accounts: DataFrame
    lookup: DataFrame

    def where(self, condition: Column) -> "Portfolio":
        """Return a copy of the portfolio with the ledger filtered by ``condition``."""
        return replace(self, ledger=self.ledger.where(condition))

    def dated(self, start_date: date, end_date: date) -> "Portfolio":
        """Filter to transactions dated from ``start_date`` to ``end_date``, inclusive."""
        return self.where(col("transaction_date").between(start_date, end_date))

    def known_before(self, cutoff: date | datetime) -> "Portfolio":
        """Filter to rows posted before ``cutoff``, always keeping rows with no posting time."""
        posted_at = col("time_post")
        return self.where(posted_at.isNull() | (posted_at < timestamp_literal(cutoff)))

    def below(self, account_cap: int | None) -> "Portfolio":
        """Filter to account IDs below ``account_cap`` for a trial run. None keeps all accounts."""
        return (
            self
            if account_cap is None
            else self._accounts(col("account_id") < account_cap)
        )

    def only(self, account_ids: Sequence[int] | None) -> "Portfolio":
        """Filter to the given accounts for inspection. None keeps all accounts."""
        return (
            self if account_ids is None else self._accounts(account_id_in(account_ids))
        )

    def _accounts(self, condition: Column) -> "Portfolio":
        return Portfolio(
            self.ledger.where(condition), self.accounts.where(condition), self.lookup
        )
