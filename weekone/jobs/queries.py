"""Queries that run the batch jobs against a data directory.

Each query runs a job's real entry point against new tables in the session's checkpoint directory
and returns the stored result. The warehouse queries use an embedded database as the warehouse.
"""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekone.defaults import FIRST_RUN_DATE, LAST_RUN_DATE, RUN_DATE
from weekone.functions.dates import date_range
from weekone.functions.spellings import COMMON_DATE_FORMATS
from weekone.jobs import (
    catch_up,
    files,
    history,
    inquiry,
    refresh,
    upkeep,
    upsert,
)
from weekone.monitoring import review
from weekone.plans import daily
from weekone.schemas import FEATURES, WORKING_NAMES
from weekone.scratch import materialize, new_scratch_path
from weekone.sources.columns import create_literal_df
from weekone.sources.dataset import Dataset
from weekone.sources.tables import Table
from weekone.sources.warehouse import Warehouse, WarehouseTable, embedded_warehouse

BACKFILL_DATE = date(2024, 3, 2)
APPEND_RUN_DATES = (*date_range(date(2024, 3, 3), date(2024, 3, 9)), date(2024, 3, 8))
UPSERT_RUN_DATES = (
    date(2024, 3, 8),
    date(2024, 3, 9),
    date(2024, 3, 7),
    date(2024, 3, 8),
)
FIRST_SCHEDULED_RUN = date(2023, 10, 6)
LAST_REFRESH = datetime(2024, 3, 6)
INGESTION_DATES = (date(2023, 10, 1), date(2024, 1, 1), date(2024, 3, 2))
COMPACTION_CUTOFF = date(2024, 3, 1)


def upsert_daily_features(
    spark: SparkSession,
    data_dir: str,
    backfill_date: date = BACKFILL_DATE,
    run_dates: Sequence[date] = UPSERT_RUN_DATES,
) -> DataFrame:
    """Upsert daily runs into a backfilled table and return the current row for each account."""
    target = new_scratch_path(spark, "upsert")
    inputs = Dataset(spark, data_dir).inputs()
    upsert.backfill(spark, inputs, target, backfill_date)
    upsert.merge_daily(spark, inputs, target, run_dates)
    return upsert.get_current_features_table(spark, target).read()


def catch_up_missed_runs(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_SCHEDULED_RUN,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Backfill the daily runs with no success in the scheduler log and return their rows."""
    work_dir = new_scratch_path(spark, "catch-up")
    data = Dataset(spark, data_dir)
    logs = data.path("daily_runs"), f"{work_dir}/log"
    return catch_up.catch_up(
        spark, data.inputs(), *logs, f"{work_dir}/features", first_run, last_run
    )


def refresh_changed_accounts(
    spark: SparkSession, data_dir: str, built_at: datetime = LAST_REFRESH
) -> DataFrame:
    """Return the stored features after an incremental refresh, with each row's change type."""
    target = new_scratch_path(spark, "refresh")
    inputs = Dataset(spark, data_dir).inputs()
    refresh.build(spark, inputs, target, built_at)
    changes = refresh.refresh(spark, inputs, target).select("account_id", "change")
    stored_df = refresh.get_feature_table(spark, target).read()
    return stored_df.join(changes, "account_id", "left").fillna({"change": "unchanged"})


def reclassify_with_new_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows inserted, updated or deleted by the new lookup version."""
    work_dir = new_scratch_path(spark, "reclassify")
    data = Dataset(spark, data_dir)
    refresh.build(spark, data.inputs(), f"{work_dir}/features")
    return refresh.reclassify(
        spark,
        data.inputs(),
        data.path("lookup_lines"),
        f"{work_dir}/features",
        f"{work_dir}/quarantine",
    )


def feature_history(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_RUN_DATE,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Return every version of each account's historical features, with its effective run dates."""
    target = new_scratch_path(spark, "history")
    inputs = Dataset(spark, data_dir).inputs()
    return history.store_history(spark, inputs, target, first_run, last_run)


def qa_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed lines of the QA extracts as typed rows."""
    work_dir = new_scratch_path(spark, "qa-load")
    lines_path = Dataset(spark, data_dir).path("qa_lines")
    return files.load_qa(
        spark, lines_path, f"{work_dir}/rows", f"{work_dir}/quarantine"
    )


def date_spelling_detection(
    spark: SparkSession, data_dir: str, spellings: Sequence[str] = COMMON_DATE_FORMATS
) -> DataFrame:
    """Convert each QA extract's date columns and return the format detected for each column."""
    work_dir = new_scratch_path(spark, "spellings")
    lines_path = Dataset(spark, data_dir).path("qa_lines")
    return files.convert_dates(
        spark, lines_path, f"{work_dir}/rows", f"{work_dir}/quarantine", spellings
    )


def qa_file_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical features from the QA extracts instead of the warehouse tables."""
    work_dir = new_scratch_path(spark, "qa-features")
    data = Dataset(spark, data_dir)
    files.run_historical_from_qa(
        spark,
        lines=data.path("qa_lines"),
        lookup=data.path("code_lookup"),
        typed_rows=f"{work_dir}/rows",
        quarantine=f"{work_dir}/quarantine",
        target=f"{work_dir}/features",
    )
    return Table(spark, f"{work_dir}/features", FEATURES).read()


def qa_account_sample(
    spark: SparkSession, data_dir: str, per_cohort: int = 20, seed: int = 0
) -> DataFrame:
    """Export a reproducible sample of accounts from each monthly cohort for manual review."""
    target = new_scratch_path(spark, "qa-sample")
    inputs = Dataset(spark, data_dir).inputs()
    return files.export_sample(spark, inputs, target, per_cohort, seed)


def lookup_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed lines of the new lookup file as typed rows."""
    lines_path = Dataset(spark, data_dir).path("lookup_lines")
    return files.load_lookup(
        spark, lines_path, new_scratch_path(spark, "lookup-quarantine")
    )


def account_inquiry(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    account_ids: Sequence[int] | None = None,
    per_day: int = 10,
) -> DataFrame:
    """Return the full history of the given accounts, or of those in a daily run's review queue."""
    table = new_scratch_path(spark, "inquiry")
    data = Dataset(spark, data_dir)
    inquiry.store_ledger(spark, data.path("card_transactions"), table)
    if account_ids is None:
        # A run covers a single cohort, so its queue has at most ``per_day`` rows.
        queue = review.build_review_queue(
            daily.features(data.portfolio(), run_date), per_day
        )
        account_ids = [row.account_id for row in queue.collect()]
    return inquiry.inquire(
        spark, table, data.path("code_lookup"), run_date, account_ids
    )


def ledger_compaction(
    spark: SparkSession,
    data_dir: str,
    delivery_days: Sequence[date] = INGESTION_DATES,
    cutoff: date = COMPACTION_CUTOFF,
) -> DataFrame:
    """Ingest the ledger in batches, compacting old data before the last batch, and return it."""
    table = new_scratch_path(spark, "ledger")
    ledger = Dataset(spark, data_dir).inputs().ledger
    *earlier_ranges, last_range = pairwise([None, *sorted(delivery_days), None])
    for posting_range in earlier_ranges:
        upkeep.deliver(spark, ledger, table, *posting_range)
    upkeep.compact_ledger(spark, table, cutoff)
    upkeep.deliver(spark, ledger, table, *last_range)
    return (
        upkeep.get_ledger_table(spark, table).read().withColumnsRenamed(WORKING_NAMES)
    )


def _populate_warehouse(warehouse: Warehouse, data: Dataset) -> list[WarehouseTable]:
    """Copy the ledger and account tables into the database unchanged."""
    table_names = ("card_transactions", "card_accounts")
    for name in table_names:
        warehouse.create(name, data.read(name))
    return [warehouse.table(name) for name in table_names]


def _create_empty_feature_table(warehouse: Warehouse) -> WarehouseTable:
    """Create an empty target table with a different column order, as a warehouse might have."""
    empty_df = create_literal_df(warehouse.spark, [], FEATURES)
    warehouse.create("account_features", empty_df.select(sorted(FEATURES.names)))
    return warehouse.table("account_features")
