"""Tests for JDBC reads and appends, run against an embedded database."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import golden
from tests.support.build import Posting, account, make_posting
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan_text
from weekone.schemas import ACCOUNTS, FEATURES, LEDGER, SchemaError
from weekone.sources.columns import create_literal_df
from weekone.sources.warehouse import STAGING_COLUMNS, Warehouse, embedded_warehouse

BUSY_DAY = date(2024, 3, 1)

POSTINGS = [
    *(make_posting(n, 1, BUSY_DAY) for n in range(-200, 200)),
    *(make_posting(n, n, BUSY_DAY + timedelta(n)) for n in range(-100, 100)),
    make_posting(
        1,
        2,
        BUSY_DAY,
        amount=-0.01,
        indicator="D ",
        posted="2024-03-10 02:30:00.000001",
    ),
    make_posting(2, 2, BUSY_DAY, indicator="")._replace(
        reference="確認 é " * 10_000, id=None
    ),
    Posting(*[None] * len(LEDGER)),
]


@pytest.fixture
def warehouse(spark):
    with embedded_warehouse(spark) as database:
        yield database


@pytest.fixture
def ledger(spark, warehouse):
    warehouse.create("ledger", create_literal_df(spark, POSTINGS, LEDGER))
    return warehouse.table("ledger")


@pytest.fixture
def target(warehouse):
    warehouse.execute(
        "CREATE TABLE features (fwnumthigh BIGINT, fwnumcash BIGINT, fwmccnumth BIGINT,"
        " fwpctprchcl DECIMAL(18, 2), fwamtprch DECIMAL(18, 2), days_to_ftran BIGINT,"
        " seventh_tran_date DATE, account_id BIGINT CHECK (account_id <> 13))"
    )
    return warehouse.table("features")


def test_ledger_round_trips_unchanged(ledger):
    assert_same_rows(ledger.read_by_date(LEDGER), POSTINGS)


@pytest.mark.parametrize("first", [BUSY_DAY - timedelta(5), date(2030, 1, 1)])
def test_read_by_date_returns_only_requested_range(ledger, first):
    last = first + timedelta(5)

    assert_same_rows(
        ledger.read_by_date(LEDGER, (first, last)),
        [row for row in POSTINGS if row.day and first <= row.day <= last],
    )


def test_skewed_data_is_spread_across_jdbc_partitions(ledger):
    partition_counts_df = (
        ledger.read_by_date(LEDGER).groupBy(spark_partition_id()).count()
    )

    assert partition_counts_df.agg(F.max("count")).first()[0] < len(POSTINGS) / 5


def test_account_partitions_cover_null_and_negative_ids(spark, warehouse):
    rows = [
        account(account_id, BUSY_DAY)
        for account_id in (None, -(2**63), -3, 0, 5, 5, 2**63 - 1)
    ]
    warehouse.create("accounts", create_literal_df(spark, rows, ACCOUNTS))

    assert_same_rows(warehouse.table("accounts").read_by_account(ACCOUNTS), rows)


def test_missing_column_is_reported_by_name(ledger):
    with pytest.raises(SchemaError, match="date_open"):
        ledger.read_by_account(ACCOUNTS)


def test_failed_append_inserts_no_rows(spark, warehouse, target):
    target.append(create_literal_df(spark, golden.DAILY_ROWS, FEATURES))

    with pytest.raises(Exception, match="check constraint"):
        target.append(
            create_literal_df(spark, golden.HISTORICAL_ROWS, FEATURES).repartition(4)
        )

    assert_same_rows(target.read_by_account(FEATURES), golden.DAILY_ROWS)
    user_tables_query = (
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
    )
    assert_same_rows(warehouse.select(user_tables_query), [("FEATURES",)])


def test_append_deduplicates_task_retries_but_keeps_source_duplicates(
    spark, target, monkeypatch
):
    features_df = create_literal_df(spark, golden.DAILY_ROWS, FEATURES)
    original_create = Warehouse.create
    target.append(features_df)

    def create_with_task_retry(warehouse: Warehouse, name: str, staged_df) -> None:
        original_create(warehouse, name, staged_df.union(staged_df.limit(3)))

    monkeypatch.setattr(Warehouse, "create", create_with_task_retry)
    target.append(features_df.union(features_df))

    assert_same_rows(target.read_by_account(FEATURES), golden.DAILY_ROWS * 3)


@pytest.mark.parametrize("staging", ["inbox", None])
def test_append_works_without_create_table_privilege(
    spark, warehouse, target, monkeypatch, staging
):
    warehouse.execute("CREATE TABLE inbox AS SELECT * FROM features WITH NO DATA")
    for column in STAGING_COLUMNS:
        warehouse.execute(f"ALTER TABLE inbox ADD COLUMN {column} BIGINT")
    warehouse.execute("INSERT INTO inbox (account_id, staged_run) VALUES (77, 1)")
    monkeypatch.setattr(Warehouse, "create", None)
    table = replace(warehouse, staging_table=staging).table(target.name)

    table.append(
        create_literal_df(spark, golden.DAILY_ROWS, FEATURES), may_create_tables=False
    )
    with pytest.raises(Exception, match="check constraint"):
        table.append(
            create_literal_df(spark, golden.HISTORICAL_ROWS, FEATURES),
            may_create_tables=False,
        )

    assert_same_rows(target.read_by_account(FEATURES), golden.DAILY_ROWS)
    assert_same_rows(warehouse.select("inbox").select("account_id"), [(77,)])


def test_connection_settings_do_not_leak_into_repr_or_query_plan(
    spark, warehouse, target
):
    # Dummy password, used only in this test.
    authenticated_warehouse = Warehouse(
        spark, warehouse.url, {"user": "app", "password": "made-up-password"}
    )
    table = authenticated_warehouse.table(target.name)

    debug_output = repr(table) + get_plan_text(table.read_by_account(FEATURES))

    assert "made-up-password" not in debug_output
    assert "jdbc:" not in debug_output
