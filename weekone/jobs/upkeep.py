"""Compaction jobs for tables that have accumulated many small files.

Batch ingestion and streams are append-only. These jobs do the rewriting and must run with no
concurrent writers. Each job first commits the compacted rows, after which the library's readers
see only those. It then archives the superseded files so that plain Parquet readers see no
duplicates either. A job interrupted between the two steps can safely be rerun. No files are
deleted; that is left to the table owner's retention policy.
"""

import logging
from calendar import monthrange
from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from weekone.functions.dates import timestamp_literal
from weekone.schemas import LEDGER, STORED_NAMES
from weekone.session import clone_session
from weekone.sources.folders import Folder
from weekone.sources.inputs import Location, read_ledger
from weekone.sources.stored import require_table, find_table
from weekone.sources.tables import DatedTable, load_number

log = logging.getLogger(__name__)

ROWS_PER_FILE = 4_000_000

# Per-month table metadata: the last compacted ``load`` and the last deduplicated ``day``.
_COMPACTED_MONTHS_KEY = "compacted_months"


def get_ledger_table(spark: SparkSession, location: str) -> DatedTable:
    """Return the table written by :func:`deliver`. Any job can use it as its ledger input."""
    return DatedTable(spark, location, LEDGER)


def deliver(
    spark: SparkSession,
    ledger: Location,
    target: str,
    posted_from: date | None = None,
    posted_before: date | None = None,
) -> None:
    """Append the postings in a date range to the stored ledger without rewriting existing data.

    Rows with a null posting time are included only when ``posted_from`` is not set.
    """
    df = read_ledger(spark, ledger)
    posted_at = col("time_post")
    if posted_from:
        df = df.where(posted_at >= timestamp_literal(posted_from))
    if posted_before:
        df = df.where(
            posted_at.isNull() | (posted_at < timestamp_literal(posted_before))
        )
    get_ledger_table(spark, target).append(df.withColumnsRenamed(STORED_NAMES))


def compact_ledger(
    spark: SparkSession, table: str, cutoff: date, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the ledger data dated before ``cutoff`` and drop its exact duplicates.

    Undated and later rows are not deduplicated. Months that are already up to date are not read.
    If the cutoff falls mid-month, that month's later rows are copied unchanged.
    """
    if rows_per_file < 1:
        raise ValueError("a file must hold at least one row")
    require_table(spark, table)
    session = clone_session(
        spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
    )
    ledger_table = get_ledger_table(session, table)
    _archive_compacted_months(ledger_table)
    folders = _group_folders_by_month(ledger_table)
    compacted_months = dict(ledger_table.noted(_COMPACTED_MONTHS_KEY, {}))

    def get_dedup_end_date(month: date) -> str:
        return str(min(_month_end(month), cutoff - timedelta(1)))

    def needs_compaction(month: date) -> bool:
        deduplicated_through = compacted_months.get(str(month), {}).get("day", "")
        return month < cutoff and (
            len(folders[month]) > 1 or deduplicated_through < get_dedup_end_date(month)
        )

    for months in [
        list(months)
        for is_due, months in groupby(sorted(folders), needs_compaction)
        if is_due
    ]:
        period = months[0], _month_end(months[-1])
        for month in months:
            last_load = max(map(load_number, folders[month]))
            compacted_months[str(month)] = {
                "load": last_load,
                "day": get_dedup_end_date(month),
            }
        compacted_df = _repartition_for_compaction(
            ledger_table.read(period), cutoff, rows_per_file
        )
        ledger_table.replace_period(
            compacted_df, period, {_COMPACTED_MONTHS_KEY: compacted_months}
        )
        _archive_compacted_months(ledger_table)
        log.info("compacted %s from %s through %s", table, *period)


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact the loads of any stored table without changing its rows."""
    stored_table = require_table(spark, table)
    stored_table.max_loads = 1
    stored_table.fold()
    stored_table.archive_superseded()


def compact_state(spark: SparkSession, progress: str) -> None:
    """Compact every state table in a stream's progress directory. Call between stream runs."""
    folder = Folder(spark, progress)
    for name in folder.entries():
        if find_table(spark, folder / name):
            compact_table(spark, folder / name)


def list_superseded(spark: SparkSession, table: str) -> None:
    """Print a table's superseded directories, which readers no longer need."""
    for folder in require_table(spark, table).superseded():
        print(folder)


def _repartition_for_compaction(
    df: DataFrame, cutoff: date, rows_per_file: int
) -> DataFrame:
    """Deduplicate rows before ``cutoff`` and range-partition by date into file-sized partitions.

    Sizes are approximate, and a high-volume day can span several partitions.
    """
    is_before_cutoff = col("transaction_date") < cutoff
    num_files = ceil(df.count() / rows_per_file)
    deduplicated_df = (
        df.where(is_before_cutoff).distinct().unionByName(df.where(~is_before_cutoff))
    )
    with_partition_id = deduplicated_df.withColumn("origin", spark_partition_id())
    return with_partition_id.repartitionByRange(
        num_files, "transaction_date", "account_id", "origin"
    )


def _group_folders_by_month(table: DatedTable) -> dict[date, list[str]]:
    folders = defaultdict(list)
    for name in table.folder.matching("load=*/month=[0-9]*"):
        folders[date.fromisoformat(name.rpartition("=")[2])].append(name)
    return folders


def _archive_compacted_months(table: DatedTable) -> None:
    folders = _group_folders_by_month(table)
    for month, metadata in table.noted(_COMPACTED_MONTHS_KEY, {}).items():
        for name in folders[date.fromisoformat(month)]:
            if load_number(name) <= metadata["load"]:
                table.folder.archive(name)


def _month_end(month: date) -> date:
    return month.replace(day=monthrange(month.year, month.month)[1])
