"""Queries that run the streaming jobs against a data directory.

Each query replays the stored ledger as a feed in posting order. The job is restarted for every
delivery and resumes from its checkpoint each time.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from weekone.jobs.inquiry import store_accounts
from weekone.plans.alerts import ALERTS_SCHEMA
from weekone.schemas import FEATURES, LEDGER_WITH_GROUPS
from weekone.scratch import new_scratch_path
from weekone.sources.clustered import ClusteredTable
from weekone.sources.dataset import Dataset
from weekone.sources.folders import Folder
from weekone.sources.tables import KeyedTable, Table
from weekone.streaming import daily, historical, ledger
from weekone.streaming.feed import Feed
from weekone.streaming.replay import deliver_in_posting_order

NUM_DELIVERIES = 3


def stream_daily_features(
    spark: SparkSession, data_dir: str, lateness_days: int = 3
) -> DataFrame:
    """Return the daily job's features, emitted by the stream as each week closes."""
    data = Dataset(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream-daily")
    output_paths = f"{work_dir}/features", f"{work_dir}/set_aside"
    static_paths = _prepare_static_tables(data)
    for feed in _replay_feed(data):
        daily.emit_closed_weeks(
            spark, feed, *static_paths, *output_paths, lateness_days
        )
    return Table(spark, f"{work_dir}/features", FEATURES).read()


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, enriched ledger built by streaming ingestion."""
    data = Dataset(spark, data_dir)
    target = new_scratch_path(spark, "stream-ingest")
    static_paths = _prepare_static_tables(data)
    for feed in _replay_feed(data):
        ledger.ingest(spark, feed, *static_paths, target)
    return Table(spark, target, LEDGER_WITH_GROUPS).read()


def stream_feature_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account's historical features, maintained by streaming upserts."""
    data = Dataset(spark, data_dir)
    target = new_scratch_path(spark, "stream-upserts")
    static_paths = _prepare_static_tables(data)
    for feed in _replay_feed(data):
        historical.keep_features_current(spark, feed, *static_paths, target)
    return KeyedTable(spark, target, FEATURES).read()


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming totals per day and transaction group, including late postings."""
    data = Dataset(spark, data_dir)
    target = new_scratch_path(spark, "stream-totals")
    for feed in _replay_feed(data):
        ledger.keep_group_totals(spark, feed, data.path("code_lookup"), target)
    return Table(spark, target, ledger.GROUP_TOTALS).read()


def stream_early_alerts(
    spark: SparkSession, data_dir: str, threshold: int = 5
) -> DataFrame:
    """Return when each account's first-week high-risk transaction count first hit ``threshold``."""
    data = Dataset(spark, data_dir)
    target = new_scratch_path(spark, "stream-alerts")
    static_paths = _prepare_static_tables(data)
    for feed in _replay_feed(data):
        historical.raise_early_alerts(spark, feed, *static_paths, target, threshold)
    return ClusteredTable(spark, target, ALERTS_SCHEMA).read()


def _prepare_static_tables(data: Dataset) -> tuple[str, str]:
    """Rewrite the accounts for per-batch pruning, and return the accounts and lookup paths."""
    accounts_path = new_scratch_path(data.spark, "accounts")
    store_accounts(data.spark, data.path("card_accounts"), accounts_path)
    return accounts_path, data.path("code_lookup")


def _replay_feed(data: Dataset) -> Iterator[Feed]:
    """Create a temporary feed, yield it after each delivery, and delete it at the end."""
    with Folder(data.spark, new_scratch_path(data.spark, "feed")).staging() as work_dir:
        feed = Feed(f"{work_dir}/inbox", f"{work_dir}/progress")
        for _ in deliver_in_posting_order(
            data.read("card_transactions"), feed.inbox, NUM_DELIVERIES
        ):
            yield feed
