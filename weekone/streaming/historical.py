"""Streaming jobs for every account's historical features: feature upserts and early alerts.

These features have no lateness cutoff, since any row can move an account's anchor. Both streams
therefore keep daily totals as state, but only for days that can still fall in the account's week.
This limits state to a few rows per account. State is clustered by account, so a batch reads it
only for the affected accounts and appends only its own days.

State is kept in a table because Spark's per-key streaming state would send all rows of a pooled
account to one task. Here, rows are pre-aggregated by day before the shuffle.

Accounts are reloaded for each batch to pick up newly opened ones. Correcting an account's opening
date later does not restore the days that were pruned under the old date.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, isnotnull, lit

from weekone.functions.measures import NET_MEASURES, net_measures
from weekone.operators.accounts import with_account_terms
from weekone.operators.days import DAY_KEY, DAY_TOTALS_SCHEMA, sums
from weekone.operators.lookup import qualifying_rows
from weekone.operators.pruning import AccountFilter, narrowing
from weekone.operators.weeks import (
    may_fall_in_week,
    in_week,
    week_features,
    with_anchors,
)
from weekone.plans.alerts import (
    ALERTS_SCHEMA,
    first_alerts,
    high_risk_count,
    with_interval_bounds,
)
from weekone.rules import HISTORICAL
from weekone.schemas import FEATURES
from weekone.scratch import materialize
from weekone.sources.clustered import ClusteredTable
from weekone.sources.inputs import Location, read_accounts, read_lookup
from weekone.sources.tables import KeyedTable
from weekone.streaming.feed import MicroBatch, Feed


def keep_features_current(
    spark: SparkSession, feed: Feed, accounts: Location, lookup: str, target: str
) -> None:
    """Upsert historical features to reflect all rows received, regardless of arrival order."""
    state = _DailyTotalsState(spark, feed, accounts, lookup)
    table = KeyedTable(spark, target, FEATURES)
    has_new_days = bool_or("is_new").over(Window.partitionBy("account_id"))

    def process_batch(batch: MicroBatch) -> None:
        if state.has(batch):
            return
        all_days_df = state.days_with(state.new_days(batch), narrowing(batch.rows))
        anchored_df = with_anchors(all_days_df, HISTORICAL).where(
            may_fall_in_week(HISTORICAL)
        )
        days_df = materialize(
            anchored_df.withColumn("revised", has_new_days).where("revised")
        )
        if batch.missing_from(table):
            updates_df = week_features(days_df.where(in_week(HISTORICAL)), HISTORICAL)
            table.append_any(updates_df, batch.notes())
        state.remember(days_df, batch)

    feed.run(feed.read(spark), process_batch, [table, state.table])


def raise_early_alerts(
    spark: SparkSession,
    feed: Feed,
    accounts: Location,
    lookup: str,
    target: str,
    threshold: int = 5,
) -> None:
    """Append an alert the first time an account's high-risk count reaches ``threshold``.

    The feed must be in posting order, and rows with equal posting times must arrive together.
    Rows without a posting time are ignored.
    """
    state = _DailyTotalsState(spark, feed, accounts, lookup)
    table = ClusteredTable(spark, target, ALERTS_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        if state.has(batch):
            return
        # Only accounts with new daily totals can alert, so the filter need not rescan the batch.
        new_days_df = materialize(state.new_days(batch))
        account_filter = narrowing(new_days_df)
        anchored_df = with_anchors(
            with_interval_bounds(
                state.days_with(new_days_df, account_filter), threshold
            ),
            HISTORICAL,
        )
        days_df = materialize(
            anchored_df.where(may_fall_in_week(HISTORICAL) | col("may_alert"))
        )
        if batch.missing_from(table):
            alerts_df = first_alerts(days_df, state.postings(batch), threshold)
            new_alerts_df = alerts_df.join(
                account_filter(table.read()), "account_id", "left_anti"
            )
            table.append_any(materialize(new_alerts_df), batch.notes())
        state.remember(days_df, batch)

    feed.run(
        feed.read(spark).where(isnotnull("time_post")),
        process_batch,
        [table, state.table],
    )


class _DailyTotalsState:
    """Daily totals from earlier batches, stored alongside the stream's checkpoint.

    The state table is written last, so a batch not committed to it can be retried in full.
    """

    def __init__(
        self, spark: SparkSession, feed: Feed, accounts: Location, lookup: str
    ):
        self.accounts = accounts
        self.lookup = read_lookup(spark, lookup)
        self.table = ClusteredTable(
            spark, f"{feed.progress}/day_totals", DAY_TOTALS_SCHEMA
        )
        self.measures = net_measures(HISTORICAL)
        self.totals = sums({name: col(name) for name in NET_MEASURES})

    def has(self, batch: MicroBatch) -> bool:
        return not batch.missing_from(self.table)

    def postings(self, batch: MicroBatch) -> DataFrame:
        """Return the batch's qualifying rows with their posting times and net measures."""
        df = qualifying_rows(batch.rows, self.lookup, HISTORICAL).withColumns(
            self.measures
        )
        return df.select(*DAY_KEY, "time_post", *NET_MEASURES)

    def new_days(self, batch: MicroBatch) -> DataFrame:
        """Return the batch's daily totals with ``is_new``, plus ``arrived`` and ``rise`` for alerts."""
        return (
            self.postings(batch)
            .groupBy(*DAY_KEY)
            .agg(
                *self.totals,
                F.min("time_post").alias("arrived"),
                F.sum(greatest(high_risk_count(), lit(0))).alias("rise"),
                lit(True).alias("is_new"),
            )
        )

    def days_with(
        self, new_days_df: DataFrame, account_filter: AccountFilter
    ) -> DataFrame:
        """Union ``new_days_df`` with the stored daily totals and join the account terms."""
        accounts = account_filter(read_accounts(self.table.spark, self.accounts))
        days_df = new_days_df.unionByName(
            account_filter(self.table.read()), allowMissingColumns=True
        )
        term_columns = ["factor", "max_limit", "last_open", "early_open"]
        return with_account_terms(days_df, accounts, HISTORICAL).select(
            *days_df.columns, *term_columns
        )

    def remember(self, anchored_df: DataFrame, batch: MicroBatch) -> None:
        new_days_df = anchored_df.where(col("is_new") & may_fall_in_week(HISTORICAL))
        self.table.append_any(new_days_df, batch.notes())
