"""Streaming version of the daily job: emits a week's features as soon as the week closes.

The stream clock is the latest posting date seen. State is held in two tables clustered by account:
recent card usage dates, and the full rows of first weeks that are still open. A batch reads state
only for its own accounts and those with a week due, and appends only its own rows. Whole loads
expire as the clock advances, so state is never rewritten. The account table is read only for
accounts whose week is closing, which are far fewer than the active accounts.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    explode,
    lit,
    sequence,
    when,
)

from weekone.functions.dates import epoch_week, posting_date, posting_delay_days
from weekone.operators.bloom import aggregate_by_period
from weekone.operators.days import DAY_KEY
from weekone.operators.joins import fits_broadcast, skew_safe_join
from weekone.operators.lookup import filter_card_activity
from weekone.operators.pruning import narrowing
from weekone.operators.weeks import episode_starts, week_features
from weekone.parallel import side_by_side
from weekone.plans.daily import get_week_daily_totals
from weekone.portfolio import Portfolio
from weekone.rules import DAILY
from weekone.schemas import FEATURES, LEDGER, STORED_NAMES, WORKING_LEDGER, build_schema
from weekone.scratch import materialize
from weekone.sources.clustered import RecentRows
from weekone.sources.inputs import Location, read_accounts, read_lookup
from weekone.sources.tables import Table
from weekone.streaming.feed import MicroBatch, Feed

USAGE_DAYS = build_schema(*(WORKING_LEDGER[name] for name in DAY_KEY))

_ONE_DAY = timedelta(1)


def emit_closed_weeks(
    spark: SparkSession,
    feed: Feed,
    accounts: Location,
    lookup: str,
    target: str,
    set_aside: str,
    lateness_days: int = 3,
) -> None:
    """Append each first week's features once its allowed lateness has elapsed.

    Rows posted more than ``lateness_days`` after their transaction date, or missing either date,
    are excluded from all weeks and quarantined in the ``set_aside`` table. The feed should be in
    posting order. Otherwise, rows that arrive after the run they belong to are also quarantined.
    """
    lookup_df = read_lookup(spark, lookup)
    features_table = Table(spark, target, FEATURES)
    quarantine_table = Table(spark, set_aside, LEDGER)
    usage_table = RecentRows(spark, f"{feed.progress}/recent_use", USAGE_DAYS)
    open_weeks_table = RecentRows(spark, f"{feed.progress}/open_weeks", WORKING_LEDGER)
    lateness = timedelta(lateness_days)
    txn_date = col("transaction_date")
    is_on_time = coalesce(posting_delay_days() <= lateness_days, lit(False))

    def process_runs(
        activity_df: DataFrame, first_run: date, next_run: date, batch: MicroBatch
    ) -> None:
        """Process the daily runs in ``[first_run, next_run)`` and save state for later runs."""
        due_from = DAILY.week_start(first_run)
        open_from = DAILY.week_start(next_run)
        clock = next_run - _ONE_DAY + lateness
        buffered_df = open_weeks_table.read()
        new_days_df = materialize(activity_df.select(*DAY_KEY).distinct())
        account_filter = narrowing(
            new_days_df.union(buffered_df.where(txn_date < open_from).select(*DAY_KEY))
        )
        starts_df = episode_starts(
            account_filter(usage_table.read()).unionByName(new_days_df), DAILY
        )
        pending_df = materialize(starts_df.where(col("first_date") >= due_from))
        first_week_df = materialize(_prefilter_to_weeks(activity_df, pending_df))

        def emit_features() -> None:
            closing_filter = narrowing(pending_df.where(col("first_date") < open_from))
            accounts_df = closing_filter(read_accounts(spark, accounts))
            portfolio = Portfolio(
                buffered_df.unionByName(first_week_df), accounts_df, lookup_df
            )
            totals_df = get_week_daily_totals(
                portfolio, pending_df, first_run, next_run - _ONE_DAY, DAILY
            )
            features_table.append_any(week_features(totals_df, DAILY), batch.notes())

        with side_by_side(spark) as submit:
            if first_run < next_run and batch.missing_from(features_table):
                submit(emit_features)
            if batch.missing_from(open_weeks_table):
                # Retain the due weeks for one more batch, in case this batch is retried.
                open_rows_df = _filter_to_weeks(
                    first_week_df, pending_df.where(col("first_date") >= open_from)
                )
                open_weeks_table.advance(open_rows_df, clock, due_from, batch.notes())
        retention_cutoff = DAILY.lookback(next_run)[0]
        metadata = batch.notes(next_run=str(next_run))
        usage_table.advance(
            _prune_usage_days(new_days_df, open_from), clock, retention_cutoff, metadata
        )

    def quarantine_late_rows(
        batch: MicroBatch, is_late: Column
    ) -> dict[str, date | None]:
        """Quarantine late rows and compute the whole batch's posting date range in the same pass."""
        bounds = F.min(posting_date()).alias("oldest"), F.max(posting_date()).alias(
            "newest"
        )
        if not batch.missing_from(quarantine_table):
            return batch.rows.agg(*bounds).first().asDict()
        observation = Observation()
        late_df = (
            batch.rows.observe(observation, *bounds)
            .where(is_late)
            .withColumnsRenamed(STORED_NAMES)
        )
        quarantine_table.append_any(late_df, batch.notes())
        return observation.get

    def process_batch(batch: MicroBatch) -> None:
        # The usage table is written last, so a batch not committed to it can be retried in full.
        if not batch.missing_from(usage_table):
            return
        saved_next_run = usage_table.noted("next_run")
        is_valid = is_on_time
        if saved_next_run:
            is_valid &= txn_date >= date.fromisoformat(saved_next_run) - _ONE_DAY
        posting_range = quarantine_late_rows(batch, ~is_valid)
        if posting_range["newest"]:
            first_run = (
                date.fromisoformat(saved_next_run)
                if saved_next_run
                else posting_range["oldest"] - lateness
            )
            next_run = max(first_run, posting_range["newest"] - lateness + _ONE_DAY)
            process_runs(
                filter_card_activity(batch.rows.where(is_valid), lookup_df, DAILY),
                first_run,
                next_run,
                batch,
            )

    feed.run(
        feed.read(spark),
        process_batch,
        [features_table, quarantine_table, usage_table, open_weeks_table],
    )


def _prefilter_to_weeks(df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Prefilter ``df`` to the weeks in ``starts_df`` without shuffling its rows.

    If there are too many weeks to broadcast, the result can include false positives, so an exact
    join must follow.
    """
    weeks_df = starts_df.withColumnRenamed("account_id", "week_account")
    first_day = col("first_date")
    last_day = date_add("first_date", DAILY.week_days - 1)
    if fits_broadcast(weeks_df):
        same_account = col("account_id") == col("week_account")
        join_condition = same_account & col("transaction_date").between(
            first_day, last_day
        )
        return df.join(broadcast(weeks_df), join_condition, "left_semi")
    overlapping_weeks = explode(sequence(epoch_week(first_day), epoch_week(last_day)))
    keys_df = weeks_df.select("week_account", overlapping_weeks).toDF(
        "account_id", "week"
    )
    return aggregate_by_period(df, keys_df, lambda filtered_df: filtered_df)


def _filter_to_weeks(df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Return the distinct rows that fall in the weeks in ``starts_df``.

    Later rows can only move a week's start earlier or merge it with earlier activity, so a row
    outside every first week can safely be dropped.
    """
    week_dates = sequence("first_date", date_add("first_date", DAILY.week_days - 1))
    days_df = starts_df.select(
        "account_id", explode(week_dates).alias("transaction_date")
    )
    return skew_safe_join(df, days_df, DAY_KEY, "left_semi").distinct()


def _prune_usage_days(days_df: DataFrame, open_from: date) -> DataFrame:
    """Keep the dates that can start an open week, plus each account's latest earlier date."""
    txn_date = col("transaction_date")
    by_open_day = days_df.groupBy(
        "account_id", when(txn_date >= open_from, txn_date).alias("open_day")
    )
    return by_open_day.agg(F.max(txn_date).alias("transaction_date"))
