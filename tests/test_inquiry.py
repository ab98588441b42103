"""Tests for data skipping and inquiry results on tables clustered by account."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from tests.support import golden
from tests.support.build import write_dataset
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan_text, count_scanned_rows
from tests.support.worked import charge, march
from weekone.jobs import inquiry
from weekone.operators.joins import BROADCAST_BYTES_CONF
from weekone.operators.pruning import (
    DEFAULT_MAX_PUSHDOWN_ACCOUNTS,
    MAX_PUSHDOWN_ACCOUNTS_CONF,
    account_id_in,
    narrowing,
)
from weekone.plans import historical
from weekone.schemas import SchemaError, build_schema
from weekone.session import IN_FILTER_THRESHOLD_KEY, clone_session
from weekone.sources.clustered import ROWS_PER_PAGE, ClusteredTable, RecentRows
from weekone.sources.columns import create_literal_df
from weekone.sources.inputs import Inputs
from weekone.sources.tables import Table
from weekone.streaming.daily import USAGE_DAYS

NUMBERED_SCHEMA = build_schema(account_id=LongType(), number=LongType())


def create_unordered_df(spark, count: int, step: int = 1, first: int = 0) -> DataFrame:
    """Return ``count`` unsorted rows with account IDs starting at ``first``, spaced by ``step``."""
    account_id_expr = f"id * 7919 % {count} * {step} + {first} AS account_id"
    return spark.range(count, numPartitions=8).selectExpr(
        account_id_expr, "id AS number"
    )


def test_scans_at_most_one_page_per_account_regardless_of_table_size(spark, tmp_path):
    ids = range(5, 40_000, 2500)
    for num_rows in (40_000, 640_000):
        table = ClusteredTable(spark, tmp_path / str(num_rows), NUMBERED_SCHEMA)
        table.append(create_unordered_df(spark, num_rows))

        result_df = table.read().where(account_id_in(ids))

        assert count_scanned_rows(result_df) <= len(ids) * ROWS_PER_PAGE
        assert_same_rows(
            result_df.select("account_id"), [(account_id,) for account_id in ids]
        )


def test_page_skipping_works_at_max_pushdown_accounts(spark, tmp_path):
    num_rows, num_ranges = 1_280_000, 256
    ids_per_range = DEFAULT_MAX_PUSHDOWN_ACCOUNTS // num_ranges
    ids = [
        start + offset
        for start in range(0, num_rows, num_rows // num_ranges)
        for offset in range(ids_per_range)
    ]
    ClusteredTable(spark, tmp_path, NUMBERED_SCHEMA).append(
        create_unordered_df(spark, num_rows)
    )
    range_filter_session = clone_session(spark, {IN_FILTER_THRESHOLD_KEY: "10"})

    result_df = ClusteredTable(spark, tmp_path, NUMBERED_SCHEMA).read_accounts(ids)
    range_filtered_df = ClusteredTable(
        range_filter_session, tmp_path, NUMBERED_SCHEMA
    ).read_accounts(ids)

    assert count_scanned_rows(result_df) <= 1.2 * num_ranges * ROWS_PER_PAGE
    assert count_scanned_rows(range_filtered_df) > 0.8 * num_rows
    assert_same_rows(
        result_df.select("account_id"), [(account_id,) for account_id in ids]
    )


def test_bloom_filters_skip_row_groups_that_min_max_stats_cannot(spark, tmp_path):
    table = ClusteredTable(spark, tmp_path, NUMBERED_SCHEMA)
    num_loads = 4
    for load_index in range(num_loads):
        table.append(
            create_unordered_df(spark, ROWS_PER_PAGE, step=num_loads, first=load_index)
        )
    no_bloom_session = clone_session(spark, {"parquet.filter.bloom.enabled": "false"})

    no_bloom_df = ClusteredTable(
        no_bloom_session, tmp_path, NUMBERED_SCHEMA
    ).read_accounts([2001])

    assert count_scanned_rows(no_bloom_df) == num_loads * ROWS_PER_PAGE
    assert count_scanned_rows(table.read_accounts([2001])) == ROWS_PER_PAGE


def test_read_accounts_prunes_unrelated_buckets(spark, tmp_path):
    table = ClusteredTable(spark, tmp_path / "the table", NUMBERED_SCHEMA, buckets=8)
    boundary_rows = [(-(2**63), 1), (-1, 2), (2**63 - 1, 3)]
    table.replace(create_literal_df(spark, [(-1, 0)], NUMBERED_SCHEMA))
    edge_case_df = create_literal_df(
        spark, [*boundary_rows, (None, 4)], NUMBERED_SCHEMA
    )
    table.replace(create_unordered_df(spark, 800).union(edge_case_df))

    assert (
        len({Path(file).parent for file in table.read_accounts([77]).inputFiles()}) == 1
    )
    assert_same_rows(
        table.read_accounts([row[0] for row in boundary_rows]), boundary_rows
    )
    assert_same_rows(table.read_accounts([]), [])
    assert table.read().count() == 804


def test_heavily_duplicated_row_is_spread_across_write_tasks(shuffling_spark, tmp_path):
    session = clone_session(shuffling_spark, {"spark.sql.shuffle.partitions": "16"})
    account_id_expr = "IF(id % 3 = 0, 7, id) AS account_id"
    skewed_df = session.range(48_000, numPartitions=24).selectExpr(
        account_id_expr, "0L AS number"
    )

    ClusteredTable(session, tmp_path, NUMBERED_SCHEMA).append(skewed_df)

    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 6000
    )


@pytest.mark.parametrize(
    ("settings", "step"),
    [
        ({}, "PushedFilters: [Or("),
        ({MAX_PUSHDOWN_ACCOUNTS_CONF: "2"}, "BroadcastHashJoin"),
        ({MAX_PUSHDOWN_ACCOUNTS_CONF: "2", BROADCAST_BYTES_CONF: "0"}, "bloom_filter"),
    ],
)
def test_account_filter_selects_pushdown_broadcast_or_bloom_by_size(
    spark, tmp_path, settings, step
):
    session = clone_session(spark, settings)
    table = Table(session, tmp_path, NUMBERED_SCHEMA)
    table.append(create_unordered_df(session, 100))
    batch_df = create_literal_df(
        session,
        [(account_id, 0) for account_id in (3, 3, 5, 8, None, 999)],
        NUMBERED_SCHEMA,
    )

    filtered_df = narrowing(batch_df)(table.read())

    assert step in get_plan_text(filtered_df)
    assert filtered_df.count() == 3


def test_account_filter_stays_selective_above_broadcast_limit(shuffling_spark):
    batch_df = create_unordered_df(shuffling_spark, 5000, step=40)
    account_filter = narrowing(batch_df)
    df = create_unordered_df(shuffling_spark, 200_000)

    matched_ids = set(account_filter(df).toArrow()["account_id"].to_pylist())

    assert matched_ids >= set(range(0, 200_000, 40))
    assert len(matched_ids) < 5000 + 0.01 * 195_000
    assert "Exchange" not in get_plan_text(account_filter(df))


def test_retention_expires_whole_loads_but_keeps_future_dated_rows(spark, tmp_path):
    table = RecentRows(spark, tmp_path / "recent", USAGE_DAYS)
    future_row = (9, date(9999, 12, 31))

    for day in range(1, 6):
        batch_df = create_literal_df(
            spark, [(day, march(day)), *[future_row] * (day == 1)], USAGE_DAYS
        )
        table.advance(batch_df, march(day), march(day) - timedelta(2), {})

    expected = [(3, march(3)), (4, march(4)), (5, march(5)), future_row]
    assert_same_rows(table.read(), expected)
    assert len(table.superseded()) == 2
    table.max_loads = 1
    table.fold()
    assert_same_rows(table.read(), expected)


def test_inquiry_counts_duplicates_and_classifies_rows(spark, tmp_path):
    duplicated_row = charge(1, "2023-12-02", "listed_twice")
    cases = [
        (duplicated_row, 2, "in_lookback"),
        (duplicated_row._replace(indicator="D "), 1, "in_lookback"),
        (charge(1, "2024-03-07", "null_code"), 1, "in_lookback"),
        (charge(1, "2023-12-01", "two_groups"), 1, "before_lookback"),
        (charge(2, "2024-03-08"), 1, "after_lookback"),
        (charge(2, "2024-03-08", "fee"), 1, "not_qualifying"),
        (charge(2, kind="unlisted")._replace(day=None, posted=None), 3, "undated"),
    ]
    ledger = [row for row, count, _ in cases for _ in range(count)] + [
        charge(3),
        charge(None),
    ]
    for batch_index, rows in enumerate((ledger[::2], ledger[1::2])):
        data_dir = write_dataset(tmp_path / str(batch_index), card_transactions=rows)
        source_path = f"{data_dir}/card_transactions.parquet"
        inquiry.store_ledger(
            spark, source_path, f"{tmp_path}/stored", buckets=3, append=True
        )
    lookup_path = f"{data_dir}/code_lookup.parquet"

    result_df = inquiry.inquire(
        spark, f"{tmp_path}/stored", lookup_path, march(8), [1, 2, 1, 404]
    )

    assert_same_rows(result_df, [(*row, count, role) for row, count, role in cases])


def test_inquiry_requires_existing_clustered_table(spark, golden_data, tmp_path):
    lookup_path = golden_data.path("code_lookup")
    Table(spark, tmp_path / "plain", NUMBERED_SCHEMA).append(
        create_unordered_df(spark, 1)
    )

    with pytest.raises(FileNotFoundError):
        inquiry.inquire(spark, f"{tmp_path}/absent", lookup_path, march(8), [1])
    with pytest.raises(SchemaError, match="not stored by account"):
        inquiry.inquire(spark, f"{tmp_path}/plain", lookup_path, march(8), [1])


def test_computes_single_account_features_from_clustered_tables(
    spark, golden_data, tmp_path
):
    source_inputs = golden_data.inputs()
    clustered_inputs = Inputs(
        f"{tmp_path}/ledger", f"{tmp_path}/accounts", source_inputs.lookup
    )
    inquiry.store_ledger(spark, source_inputs.ledger, clustered_inputs.ledger)
    inquiry.store_accounts(spark, source_inputs.accounts, clustered_inputs.accounts)

    features_df = historical.features(clustered_inputs.read(spark).only([3]))

    assert_same_rows(
        features_df, [row for row in golden.HISTORICAL_ROWS if row.account_id == 3]
    )
