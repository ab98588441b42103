"""Business rules for feature computation, with presets for the historical and daily jobs."""

from dataclasses import dataclass
from datetime import date, timedelta

PURCHASES = "Purchases"
CASH_ADVANCES = "Cash Advance Amount"

# Transaction groups that count as card usage.
QUALIFYING_GROUPS = (
    PURCHASES,
    CASH_ADVANCES,
    "Balance Transfer Amount",
    "Convenience Check Amount",
)

# Merchant category codes for which a debit counts as high-risk.
HIGH_RISK_MCCS = (
    4814,
    4816,
    4899,
    4900,
    5331,
    5521,
    5541,
    5599,
    5735,
    5931,
    5933,
    5944,
    5967,
    5993,
    6010,
    6011,
    6012,
    6051,
    7273,
    7311,
    7394,
    7993,
    7994,
)


@dataclass(frozen=True)
class Rules:
    """Configuration for computing features from ledger rows.

    Attributes:
        subtract_credits: Subtract purchase credits from debits. Adding them instead gives a
            net amount when the ledger stores credits as negative numbers.
        moving_anchor: Anchor the week on the first qualifying transaction within the age limit
            after opening, rather than the first overall. Earlier rows are still included in the
            week. Daily runs ignore this and use the week that has just ended.
        distinct_rows: Deduplicate identical ledger rows and identical account rows.
        distinct_lookup: Deduplicate identical lookup rows.
        age_gate: Exclude accounts with no qualifying transaction by the end of the age limit.
        week_days: Length of the observation window, in calendar days.
        age_limit_days: Maximum account age, in days since opening, at which usage counts as early.
    """

    subtract_credits: bool
    moving_anchor: bool
    distinct_rows: bool
    distinct_lookup: bool
    age_gate: bool
    week_days: int = 7
    age_limit_days: int = 90
    qualifying_groups: tuple[str, ...] = QUALIFYING_GROUPS
    watch_list: tuple[int, ...] = HIGH_RISK_MCCS

    def __post_init__(self) -> None:
        if self.week_days < 1 or self.age_limit_days < self.week_days:
            raise ValueError(
                "the week needs at least one day and must fit in the age limit"
            )
        if not self.qualifying_groups:
            raise ValueError("at least one transaction group must qualify")

    def week_start(self, run_date: date) -> date:
        """Return the first day of the week that ended the day before ``run_date``."""
        return run_date - timedelta(self.week_days)

    def lookback(
        self, first_run: date, last_run: date | None = None
    ) -> tuple[date, date]:
        """Return the first and last transaction dates read by a daily run or range of runs.

        The window covers the open date of any account that can pass the account age filter.
        """
        last_run = last_run or first_run
        if last_run < first_run:
            raise ValueError("the last run date precedes the first")
        return self.week_start(first_run) - timedelta(
            self.age_limit_days
        ), last_run - timedelta(1)


HISTORICAL = Rules(
    subtract_credits=False,
    moving_anchor=True,
    distinct_rows=False,
    distinct_lookup=False,
    age_gate=False,
)

DAILY = Rules(
    subtract_credits=True,
    moving_anchor=False,
    distinct_rows=True,
    distinct_lookup=True,
    age_gate=True,
)
