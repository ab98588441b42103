"""Tests comparing sketch and sample estimates with exact results on the same data."""

from datetime import timedelta
from math import sqrt

import pandas as pd
import pytest

from tests.support.compare import assert_same_rows, run_reference_sql
from weekone.defaults import FIRST_RUN_DATE, LAST_RUN_DATE
from weekone.functions.dates import date_range
from weekone.jobs.queries import qa_account_sample
from weekone.monitoring import queries, sketches
from weekone.rules import PURCHASES, QUALIFYING_GROUPS
from weekone.schemas import CODE_COLUMNS


def ledger_rows(dataset, groups) -> pd.DataFrame:
    lookup = pd.read_parquet(dataset.path("code_lookup"))
    codes = lookup.loc[
        lookup.tran_group.isin(groups), list(CODE_COLUMNS)
    ].drop_duplicates()
    return (
        run_reference_sql("ledger", dataset.folder)
        .to_pandas()
        .merge(codes.astype(float))
    )


def assert_near_percentile(values: pd.Series, percentile: int, estimate) -> None:
    assert (values == estimate).any()
    assert 100 * (values < estimate).mean() <= percentile + 0.5
    assert 100 * (values <= estimate).mean() >= percentile - 0.5


def test_amount_quantiles_stay_within_tolerance_after_merging_sketches(risky_data):
    purchases = ledger_rows(risky_data, [PURCHASES]).query(
        "debit_credit_indicator == 'D'"
    )
    amounts_by_category = purchases.transaction_amount.groupby(
        purchases.merchant_category_code.fillna(-1)
    )

    repartitioned_df = risky_data.ledger().repartition(20)
    rows = sketches.amount_quantiles(repartitioned_df, risky_data.lookup()).collect()

    assert len(rows) == amounts_by_category.ngroups
    for row in rows:
        amounts = amounts_by_category.get_group(
            row.merchant_category_code or -1
        ).dropna()
        assert (row.purchase_rows, row.max_amount) == (len(amounts), amounts.max())
        for percentile in sketches.AMOUNT_LEVELS:
            assert_near_percentile(amounts, percentile, row[f"p{percentile}_amount"])


def test_lookback_account_estimates_are_within_five_percent(spark, risky_data):
    activity = ledger_rows(risky_data, QUALIFYING_GROUPS)
    activity = activity.dropna(subset=["account_id", "transaction_date"])

    rows = queries.approx_lookback_accounts(spark, risky_data.folder).collect()

    rows_by_date = {row.run_date: row for row in rows}
    for run_date in date_range(FIRST_RUN_DATE, LAST_RUN_DATE):
        lookback_rows = activity[
            activity.transaction_date.between(
                run_date - timedelta(97), run_date - timedelta(1)
            )
        ]
        assert (run_date in rows_by_date) == (len(lookback_rows) > 0)
        if len(lookback_rows):
            expected_count = pytest.approx(
                lookback_rows.account_id.nunique(), rel=0.05, abs=2
            )
            assert tuple(rows_by_date[run_date]) == (
                run_date,
                len(lookback_rows),
                expected_count,
            )


def test_lookback_estimates_ignore_duplicates_and_row_order(risky_data):
    def estimate_account_counts(ledger_df):
        estimates_df = sketches.lookback_accounts(
            ledger_df, risky_data.lookup(), FIRST_RUN_DATE, LAST_RUN_DATE
        )
        return estimates_df.drop("ledger_rows")

    ledger_df = risky_data.ledger()

    assert_same_rows(
        estimate_account_counts(ledger_df.union(ledger_df).repartition(7)),
        estimate_account_counts(ledger_df),
    )


def test_heavy_hitters_include_frequent_accounts_and_exclude_rare_ones(
    spark, awkward_dir
):
    counts = (
        run_reference_sql("ledger", awkward_dir).to_pandas().account_id.value_counts()
    )
    shares = counts / counts.sum()

    rows = queries.approx_heavy_accounts(spark, awkward_dir).collect()

    heavy_hitter_ids = {row.account_id for row in rows}
    assert (
        set(shares[shares >= 0.003].index)
        <= heavy_hitter_ids
        <= set(shares[shares >= 0.001].index)
    )
    assert_same_rows(
        rows,
        [
            (account_id, counts[account_id], counts.sum())
            for account_id in heavy_hitter_ids
        ],
    )
