"""Features for accounts whose first week ended the day before a run date.

A run emits an account if the earliest activity in its lookback window starts the week that just
ended. There are two steps. The first finds those weeks using only IDs, dates and codes. The
second reads full rows for just those weeks' dates, then deduplicates and aggregates them. The
same two steps handle any number of run dates.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from weekone.functions.dates import date_range, posting_date
from weekone.functions.labels import first_matching_label
from weekone.functions.measures import net_measures
from weekone.operators.accounts import (
    account_profiles,
    earliest_open_date,
    with_profiles,
    within_age_limit,
)
from weekone.operators.days import DAY_KEY, sums, deduplicate_ledger
from weekone.operators.joins import prefilter_if_broadcastable, null_safe_join
from weekone.operators.lookup import filter_card_activity, code_matches, qualifying_rows
from weekone.operators.weeks import (
    day_offset,
    episode_starts,
    over_past_days,
    totals_in_weeks,
    week_features,
)
from weekone.portfolio import Portfolio
from weekone.rules import DAILY, Rules
from weekone.schemas import CODE_COLUMNS, WEEK_FEATURES


def features(portfolio: Portfolio, run_date: date, rules: Rules = DAILY) -> DataFrame:
    """Compute the features for one daily run.

    Only recently opened accounts can pass the age filter. If they are few enough to broadcast,
    the lookback rows of all other accounts are dropped before the shuffle.
    """
    activity = _get_lookback_usage(portfolio, run_date, run_date, rules)
    if rules.age_gate:
        new_accounts = portfolio.accounts.where(
            col("date_open") >= rules.lookback(run_date)[0]
        )
        activity, accounts = prefilter_if_broadcastable(
            new_accounts.select("account_id"), activity, portfolio.accounts
        )
        portfolio = replace(portfolio, accounts=accounts)
    starts = activity.groupBy("account_id").agg(
        F.min("transaction_date").alias("first_date")
    )
    return week_features(
        get_week_daily_totals(portfolio, starts, run_date, run_date, rules), rules
    )


def replay(
    portfolio: Portfolio, first_run: date, last_run: date, rules: Rules = DAILY
) -> DataFrame:
    """Recompute every run from ``first_run`` through ``last_run`` using the current ledger."""
    starts = find_week_starts(portfolio, first_run, last_run, rules)
    return week_features(
        get_week_daily_totals(portfolio, starts, first_run, last_run, rules), rules
    )


def replay_dates(
    portfolio: Portfolio, run_dates: Sequence[date], rules: Rules = DAILY
) -> DataFrame:
    """Like :func:`replay`, but the run dates need not be consecutive."""
    run_range = min(run_dates), max(run_dates)
    weeks = [date_range(rules.week_start(day), day - timedelta(1)) for day in run_dates]
    is_requested = col("first_date").isin([days[0] for days in weeks])
    starts = find_week_starts(portfolio, *run_range, rules).where(is_requested)
    filtered = portfolio.where(
        col("transaction_date").isin(sorted(set().union(*weeks)))
    )
    return week_features(
        get_week_daily_totals(filtered, starts, *run_range, rules), rules
    )


def point_in_time(
    portfolio: Portfolio, first_run: date, last_run: date, rules: Rules = DAILY
) -> DataFrame:
    """Compute features for a range of runs, each using only rows posted before its run date."""
    snapshot = portfolio.known_before(last_run)
    starts = find_point_in_time_week_starts(snapshot, first_run, last_run, rules)
    days = get_week_daily_totals(snapshot, starts, first_run, last_run, rules)
    return week_features(days.where(is_posted_before_run(rules)), rules)


def progress(
    portfolio: Portfolio, first_run: date, last_run: date, rules: Rules = DAILY
) -> DataFrame:
    """Compute cumulative features as of each day of each replayed week."""
    starts = find_week_starts(portfolio, first_run, last_run, rules)
    days = get_week_daily_totals(portfolio, starts, first_run, last_run, rules)
    day_number = explode(sequence(day_offset() + 1, lit(rules.week_days)))
    as_of = date_add("seventh_tran_date", col("day_number") - rules.week_days)
    return week_features(
        days.withColumn("day_number", day_number), rules, ["day_number"]
    ).select(
        "account_id",
        "seventh_tran_date",
        "day_number",
        as_of.alias("as_of_date"),
        *WEEK_FEATURES,
    )


def exclusions(portfolio: Portfolio, run_date: date, rules: Rules = DAILY) -> DataFrame:
    """Label each account in a run's lookback window as emitted or with its exclusion reason."""
    ledger = portfolio.dated(*rules.lookback(run_date)).ledger.where(
        isnotnull("account_id")
    )
    activity_date = when(isnotnull("matches"), col("transaction_date"))
    first_date = col("first_date")
    week_start = rules.week_start(run_date)
    reasons = {
        "no_qualifying_rows": first_date.isNull(),
        "week_ended_earlier": first_date < week_start,
        "week_open": first_date > week_start,
    }
    if rules.age_gate:
        reasons |= {
            "no_open_date": isnull("last_open"),
            "too_old": ~within_age_limit(rules),
        }
    return (
        null_safe_join(
            ledger, code_matches(portfolio.lookup, rules), CODE_COLUMNS, "left"
        )
        .groupBy("account_id")
        .agg(F.min(activity_date).alias("first_date"))
        .join(account_profiles(portfolio.accounts), "account_id", "left")
        .select(
            "account_id",
            "first_date",
            first_matching_label(reasons, "emitted").alias("outcome"),
        )
    )


def earliest_rows(replayed: DataFrame) -> DataFrame:
    """Return each account's earliest row across runs, with its row count in ``daily_rows``."""
    by_account = Window.partitionBy("account_id")
    with_counts = replayed.select(
        "*",
        count("*").over(by_account).alias("daily_rows"),
        F.min("seventh_tran_date").over(by_account).alias("earliest"),
    )
    return with_counts.where("seventh_tran_date = earliest").drop("earliest")


def run_date_column() -> Column:
    """Return the date of the daily run that emits a feature row."""
    return date_add("seventh_tran_date", 1).alias("run_date")


def find_week_starts(
    portfolio: Portfolio, first_run: date, last_run: date, rules: Rules
) -> DataFrame:
    """Return ``account_id`` and ``first_date`` for each first active day in a lookback window."""
    return episode_starts(
        _get_lookback_usage(portfolio, first_run, last_run, rules), rules
    )


def find_point_in_time_week_starts(
    portfolio: Portfolio,
    first_run: date,
    last_run: date,
    rules: Rules,
    delays: Sequence[int] = (0,),
) -> DataFrame:
    """Like :func:`find_week_starts`, but only days posted before a run can start or block its week.

    Each run may be delayed by some days to allow for late-arriving postings. Week starts are
    returned for each value in ``delays``, identified by ``wait_days``.
    """
    days = (
        _get_lookback_usage(portfolio, first_run, last_run, rules)
        .groupBy(*DAY_KEY)
        .agg(F.min(_effective_posting_date()).alias("known_on"))
        .withColumn(
            "blocked_on", over_past_days("min(known_on)", rules.age_limit_days, 1)
        )
        .withColumnRenamed("transaction_date", "first_date")
        .withColumn("wait_days", explode(lit(list(delays))))
    )
    has_prior_activity = coalesce(is_posted_before_run(rules, "blocked_on"), lit(False))
    starts = days.where(is_posted_before_run(rules) & ~has_prior_activity)
    return starts.select("account_id", "first_date", "wait_days")


def get_week_daily_totals(
    portfolio: Portfolio,
    starts: DataFrame,
    first_run: date,
    last_run: date,
    rules: Rules,
    longest_wait: int = 0,
) -> DataFrame:
    """Return daily totals for the weeks in ``starts`` that are emitted by one of the runs.

    The result can be passed to :func:`week_features` and keeps any extra columns of ``starts``.
    Each day is further grouped by ``known_on``, the date its rows were posted. Rows that arrive
    too late for a run even with a delay of ``longest_wait`` days share one group.
    """
    earliest = rules.week_start(first_run)
    latest = rules.week_start(last_run)
    starts_in_range = starts.where(col("first_date").between(earliest, latest))
    weeks = with_profiles(starts_in_range, portfolio.accounts, rules).select(
        *starts.columns,
        col("first_date").alias("anchor_date"),
        "factor",
        "max_limit",
        earliest_open_date(lambda opened: within_age_limit(rules, opened)).alias(
            "opened"
        ),
    )
    if rules.age_gate:
        weeks = weeks.where(isnotnull("opened"))

    def aggregate_daily(df: DataFrame) -> DataFrame:
        late_cutoff = date_add("transaction_date", rules.week_days + longest_wait)
        known_on = least(_effective_posting_date(), late_cutoff).alias("known_on")
        grouped = deduplicate_ledger(df, rules).groupBy(*DAY_KEY, known_on)
        return grouped.agg(*sums(net_measures(rules)))

    filtered = portfolio.dated(earliest, last_run - timedelta(1))
    activity = qualifying_rows(filtered.ledger, filtered.lookup, rules)
    days = totals_in_weeks(activity, aggregate_daily, weeks, rules)
    # The week starts within the age limit of ``opened``, so any activity from that date is early.
    early_open = when(col("transaction_date") >= col("opened"), col("opened"))
    return days.withColumn("early_open", early_open)


def is_posted_before_run(rules: Rules, posting_date_col: str = "known_on") -> Column:
    """Check if the posting date precedes the week's run date, delayed by ``wait_days``."""
    return datediff(posting_date_col, "first_date") < col("wait_days") + rules.week_days


def _effective_posting_date() -> Column:
    """Return the posting date, or the transaction date if the posting date is earlier or null."""
    return greatest("transaction_date", posting_date())


def _get_lookback_usage(
    portfolio: Portfolio, first_run: date, last_run: date, rules: Rules
) -> DataFrame:
    filtered = portfolio.dated(*rules.lookback(first_run, last_run))
    return filter_card_activity(filtered.ledger, filtered.lookup, rules)
