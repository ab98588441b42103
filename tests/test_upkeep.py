"""Tests for compaction: which files are rewritten, read consistency and failure recovery."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, LongType

from tests.support import golden
from tests.support.compare import assert_same_rows
from tests.support.faults import stop_before_publishing
from tests.support.worked import APRIL, MARCH, charge, march
from weekone.jobs import upkeep
from weekone.plans import daily
from weekone.schemas import LEDGER, build_schema
from weekone.sources.clustered import ClusteredTable
from weekone.sources.columns import create_literal_df
from weekone.sources.tables import DatedTable, KeyedTable, Table

JANUARY_ROW = charge(1, "2024-01-31")
FEBRUARY_ROW = charge(None, "2024-02-29")
MARCH_ROW = charge(1, MARCH)
UNDATED_ROW = charge(1)._replace(day=None)
REPOSTED_ROW = FEBRUARY_ROW._replace(posted=None)

BATCH_ROWS = [JANUARY_ROW, FEBRUARY_ROW, REPOSTED_ROW, MARCH_ROW, UNDATED_ROW]
COMPACTED_ROWS = [*BATCH_ROWS, MARCH_ROW, UNDATED_ROW]


@pytest.fixture
def ledger(spark, tmp_path) -> DatedTable:
    table = upkeep.get_ledger_table(spark, f"{tmp_path}/the ledger")
    for _ in range(2):
        table.append(create_literal_df(spark, BATCH_ROWS, LEDGER))
    return table


def list_partition_files(table: Table, month: str = "*") -> set[Path]:
    return set(Path(table.folder.location).glob(f"*/month={month}*/*.parquet"))


def read_raw_parquet_rows(table: Table) -> list[tuple]:
    """Return the rows of all Parquet files under the table directory, including hidden files."""
    paths = Path(table.folder.location).rglob("*.parquet")
    parts = (pq.ParquetFile(path).read(table.schema.names) for path in paths)
    return [tuple(row.values()) for part in parts for row in part.to_pylist()]


def compact(table: Table, cutoff: date = MARCH, **options) -> None:
    upkeep.compact_ledger(table.spark, table.folder.location, cutoff, **options)


def test_compaction_deduplicates_past_months_and_leaves_other_files_untouched(ledger):
    untouched_files = list_partition_files(ledger, "2024-03") | list_partition_files(
        ledger, "__"
    )

    compact(ledger)

    assert_same_rows(ledger.read(), COMPACTED_ROWS)
    assert_same_rows(read_raw_parquet_rows(ledger), COMPACTED_ROWS)
    assert len(list_partition_files(ledger) - untouched_files) == 2
    assert untouched_files < list_partition_files(ledger)
    assert len(ledger.superseded()) == 4


def test_compaction_rerun_rewrites_only_partitions_with_new_data(spark, ledger):
    compact(ledger)
    first_run_files = list_partition_files(ledger)
    compact(ledger)
    assert list_partition_files(ledger) == first_run_files

    ledger.append(create_literal_df(spark, [FEBRUARY_ROW], LEDGER))
    assert_same_rows(ledger.read(), [*COMPACTED_ROWS, FEBRUARY_ROW])
    compact(ledger)

    assert_same_rows(ledger.read(), COMPACTED_ROWS)
    assert_same_rows(read_raw_parquet_rows(ledger), COMPACTED_ROWS)
    assert list_partition_files(ledger) - first_run_files == list_partition_files(
        ledger, "2024-02"
    )


@pytest.mark.parametrize("step", ["the ledger", "-archive"])
def test_interrupted_compaction_can_be_retried_without_data_loss(ledger, step):
    with stop_before_publishing(step):
        compact(ledger)
    assert_same_rows(
        ledger.read(), COMPACTED_ROWS if step == "-archive" else BATCH_ROWS * 2
    )

    compact(ledger)

    assert_same_rows(ledger.read(), COMPACTED_ROWS)
    assert_same_rows(read_raw_parquet_rows(ledger), COMPACTED_ROWS)


def test_compaction_keeps_duplicates_on_or_after_mid_month_cutoff(spark, ledger):
    cutoff_row = charge(1, march(2))
    ledger.append(create_literal_df(spark, [cutoff_row, cutoff_row], LEDGER))

    compact(ledger, march(2))
    assert_same_rows(
        read_raw_parquet_rows(ledger),
        [*BATCH_ROWS, UNDATED_ROW, cutoff_row, cutoff_row],
    )

    compact(ledger, APRIL)
    assert_same_rows(ledger.read(), [*BATCH_ROWS, UNDATED_ROW, cutoff_row])


def test_compaction_bounds_file_size_and_count_for_skewed_data(spark, ledger):
    ledger.append(
        create_literal_df(spark, [charge(1, "2024-01-02") for _ in range(1000)], LEDGER)
    )

    compact(ledger, rows_per_file=300)

    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_partition_files(ledger, "2024-01")
    ]
    assert sum(row_counts) == 1001
    assert max(row_counts) <= 300
    assert len(row_counts) <= 8


def test_daily_features_are_unchanged_by_ledger_compaction(
    spark, golden_data, tmp_path
):
    inputs = golden_data.inputs()
    ledger_path = f"{tmp_path}/ledger"
    upkeep.deliver(spark, inputs.ledger, ledger_path, posted_before=march(3))
    upkeep.deliver(spark, inputs.ledger, ledger_path, posted_from=march(3))

    upkeep.compact_ledger(spark, ledger_path, APRIL)

    portfolio = replace(inputs, ledger=ledger_path).read(spark)
    assert_same_rows(daily.features(portfolio, golden.RUN_DATE), golden.DAILY_ROWS)


@pytest.mark.parametrize("kind", [Table, KeyedTable, DatedTable, ClusteredTable])
def test_each_table_type_compacts_to_single_load_with_same_rows(spark, tmp_path, kind):
    schema = build_schema(account_id=LongType(), transaction_date=DateType())
    table = kind(spark, tmp_path / "table", schema)
    for rows in ([(1, MARCH), (2, None)], [(1, APRIL)], [(3, APRIL)]):
        table.append(create_literal_df(spark, rows, schema))
    if kind is KeyedTable:
        table.merge(create_literal_df(spark, [(2, None)], schema), delete=lit(True))
    expected_rows = table.read().collect()

    upkeep.compact_table(spark, table.folder.location)

    assert len(table.folder.entries()) == 1
    assert_same_rows(table.read(), expected_rows)
    assert_same_rows(read_raw_parquet_rows(table), expected_rows)
