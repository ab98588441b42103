"""Tests for applying a new account table snapshot to stored features."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, expr

from tests.support.build import account, make_feature_row, write_dataset, write_parquet
from tests.support.compare import assert_same_rows
from tests.support.faults import stop_before_publishing
from tests.support.plans import narrowed_scans
from tests.support.worked import OPEN_DATE, charge, march
from weekone.jobs import inquiry, refresh
from weekone.schemas import ACCOUNTS
from weekone.sources.clustered import ROWS_PER_PAGE
from weekone.sources.dataset import Dataset


def test_each_correction_type_is_applied_exactly_once_after_interruption(
    spark, tmp_path
):
    # Each pair holds an account's rows in the old and new snapshots.
    account_versions = [
        ([], [account(1, OPEN_DATE)]),
        ([account(2, OPEN_DATE)], [account(2, OPEN_DATE, limit=500)]),
        ([account(3, OPEN_DATE)], [account(3, march(15))]),
        ([account(4, OPEN_DATE)] * 2, [account(4, OPEN_DATE)]),
        ([account(5, OPEN_DATE)], []),
        ([account(6, None, limit=None)], [account(6, None, limit=None)]),
        ([account(7, OPEN_DATE, limit=0)], [account(7, OPEN_DATE, limit=None)]),
        ([], [account(404, OPEN_DATE), account(None, OPEN_DATE)]),
    ]
    old_accounts, new_accounts = (sum(rows, []) for rows in zip(*account_versions))
    ledger = [*map(charge, range(1, 8)), charge(3, march(20), amount=5)]
    data_dir = write_dataset(
        tmp_path, card_transactions=ledger, card_accounts=old_accounts
    )
    inputs = Dataset(spark, data_dir).inputs()
    target = f"{tmp_path}/features"
    snapshot_path = write_parquet(tmp_path / "edition.parquet", new_accounts, ACCOUNTS)
    refresh.build(spark, inputs, target)

    with stop_before_publishing(target):
        refresh.correct_accounts(spark, inputs, snapshot_path, target)
    changes_df = refresh.correct_accounts(spark, inputs, snapshot_path, target)

    updated_rows = [
        make_feature_row(1, march(7), 10, 10, 1, 0, 0),
        make_feature_row(2, march(7), 10, 10, 2, 0, 0),
        make_feature_row(3, march(7), 5, 15, 1.5, 0, 0),
        make_feature_row(4, march(7), 10, 10, 1, 0, 0),
        make_feature_row(5, march(7), 0, 10, 0, 0, 0),
    ]
    unchanged_rows = [
        make_feature_row(6, march(7), 0, 10, 0, 0, 0),
        make_feature_row(7, march(7), 10, 10, 0, 0, 0),
    ]
    assert_same_rows(changes_df, [(*row, "updated") for row in updated_rows])
    assert refresh.correct_accounts(spark, inputs, snapshot_path, target).isEmpty()
    assert_same_rows(
        refresh.get_feature_table(spark, target).read(), updated_rows + unchanged_rows
    )


def test_correction_scans_only_affected_pages_of_clustered_ledger(spark, tmp_path):
    source_inputs = Dataset(
        spark, write_dataset(tmp_path, card_transactions=[charge(1)])
    ).inputs()
    ids = explode(expr("sequence(1L, 30000L)"))
    spark.read.parquet(source_inputs.ledger).withColumn(
        "account_id", ids
    ).write.parquet(f"{tmp_path}/all")
    inputs = replace(source_inputs, ledger=f"{tmp_path}/ledger")
    target = f"{tmp_path}/features"
    inquiry.store_ledger(spark, f"{tmp_path}/all", inputs.ledger, buckets=2)
    snapshot_path = write_parquet(
        tmp_path / "edition.parquet", [account(12_345, OPEN_DATE)], ACCOUNTS
    )
    refresh.build(spark, inputs, target)

    with narrowed_scans(
        refresh.correct_accounts, having="transaction_date"
    ) as scanned_row_counts:
        changes_df = refresh.correct_accounts(spark, inputs, snapshot_path, target)

    assert 0 < sum(scanned_row_counts) <= ROWS_PER_PAGE
    assert_same_rows(
        changes_df, [(*make_feature_row(12_345, march(7), 10, 10, 1, 0, 0), "updated")]
    )


def test_corrections_require_existing_feature_table(spark, golden_data, tmp_path):
    inputs = golden_data.inputs()

    with pytest.raises(FileNotFoundError, match="build them first"):
        refresh.correct_accounts(spark, inputs, inputs.accounts, f"{tmp_path}/absent")
