"""Tests for feature rules, using hand-calculated accounts and invariants on edge-case data."""

from dataclasses import replace
from datetime import date
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tests.support import golden
from tests.support.build import account, make_feature_row, make_posting, write_dataset
from tests.support.compare import assert_same_rows
from weekone.functions.dates import date_range
from weekone.plans import audit, daily, historical
from weekone.portfolio import Portfolio
from weekone.rules import DAILY, HISTORICAL
from weekone.sources.dataset import Dataset

FIRST, LAST = date(2024, 3, 7), date(2024, 3, 9)


def test_historical_features_match_golden_rows(golden_data):
    assert_same_rows(
        historical.features(golden_data.portfolio()), golden.HISTORICAL_ROWS
    )


def test_daily_features_match_golden_rows(golden_data):
    assert_same_rows(
        daily.features(golden_data.portfolio(), golden.RUN_DATE), golden.DAILY_ROWS
    )


def test_replay_reemits_account_only_after_more_than_90_inactive_days(golden_data):
    replay_df = daily.replay(
        golden_data.portfolio(), date(2023, 1, 1), date(2025, 1, 1)
    )

    assert_same_rows(replay_df, golden.ALL_DAILY_RUN_ROWS)


def test_replay_matches_individual_daily_runs(awkward_data):
    portfolio = awkward_data.portfolio()
    daily_dfs = [
        daily.features(portfolio, run_date) for run_date in date_range(FIRST, LAST)
    ]

    assert_same_rows(
        daily.replay(portfolio, FIRST, LAST), reduce(DataFrame.union, daily_dfs)
    )
    assert_same_rows(
        daily.replay_dates(portfolio, [LAST, FIRST]), daily_dfs[0].union(daily_dfs[-1])
    )


def test_point_in_time_matches_daily_runs_on_ledger_as_of_run_date(awkward_data):
    portfolio = awkward_data.portfolio()
    daily_dfs = [
        daily.features(portfolio.known_before(run_date), run_date)
        for run_date in date_range(FIRST, LAST)
    ]

    assert_same_rows(
        daily.point_in_time(portfolio, FIRST, LAST), reduce(DataFrame.union, daily_dfs)
    )


def test_daily_features_ignore_duplicates_and_row_order(golden_data):
    portfolio = golden_data.portfolio()
    duplicated_dfs = (
        df.union(df).repartition(3)
        for df in (portfolio.ledger, portfolio.accounts, portfolio.lookup)
    )

    assert_same_rows(
        daily.features(Portfolio(*duplicated_dfs), golden.RUN_DATE), golden.DAILY_ROWS
    )


def test_each_account_row_contributes_with_its_own_open_date(spark, tmp_path):
    accounts = [
        account(1, "2020-01-01", 5000),
        account(1, "2024-02-25", 100),
        account(1, "2024-02-25", 100),
        account(1, "2024-02-28", None),
    ]
    write_dataset(
        tmp_path,
        card_transactions=[make_posting(1, 1, "2024-03-01")],
        card_accounts=accounts,
    )
    portfolio = Dataset(spark, str(tmp_path)).portfolio()

    assert_same_rows(
        historical.features(portfolio), [make_feature_row(1, FIRST, 5, 40, 0.8, 0, 0)]
    )
    assert_same_rows(
        daily.features(portfolio, golden.RUN_DATE),
        [make_feature_row(1, FIRST, 5, 30, 0.6, 0, 0)],
    )


def test_max_amounts_stay_exact_and_total_overflow_raises(spark, tmp_path):
    max_amount = "9999999999999999.99"
    amounts = [
        (1, max_amount),
        (1, max_amount),
        (1, f"-{max_amount}"),
        (1, -0.01),
        (2, max_amount),
        (2, 0.01),
    ]
    ledger = [
        make_posting(i, account_id, "2024-03-01", amount=amount)
        for i, (account_id, amount) in enumerate(amounts)
    ]
    portfolio = Dataset(
        spark, write_dataset(tmp_path, card_transactions=ledger)
    ).portfolio()

    expected = make_feature_row(1, FIRST, 0, "9999999999999999.98", 0, 0, 0)
    assert_same_rows(historical.features(portfolio.only([1])), [expected])
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        historical.features(portfolio.only([2])).collect()


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        (
            {"subtract_credits": True},
            make_feature_row(2, "2024-03-07", 10, 70, 14, 0, -1),
        ),
        ({"moving_anchor": False}, make_feature_row(3, "2024-03-07", -4, 30, 3, 0, 0)),
        ({"distinct_rows": True}, make_feature_row(8, "2024-03-07", 10, 20, 2, 0, 0)),
        (
            {"week_days": 3, "watch_list": (5411,)},
            make_feature_row(1, "2024-03-03", 10, 150, 15, 1, 0),
        ),
        (
            {"qualifying_groups": ("Fees",)},
            make_feature_row(1, "2024-03-02", 5, 0, 0, 1, 0),
        ),
    ],
)
def test_historical_rules_can_be_overridden_independently(
    golden_data, change, expected
):
    portfolio = golden_data.portfolio().only([expected.account_id])

    assert_same_rows(
        historical.features(portfolio, replace(HISTORICAL, **change)), [expected]
    )


def test_daily_run_without_age_filter_includes_old_and_unknown_accounts(golden_data):
    portfolio = golden_data.portfolio().only([5, 6])
    rules = replace(DAILY, age_gate=False)

    assert_same_rows(
        daily.features(portfolio, golden.RUN_DATE, rules),
        [row for row in golden.HISTORICAL_ROWS if row.account_id in (5, 6)],
    )


def test_audit_trail_reconciles_with_features(golden_data):
    audit_df = audit.week_transactions(golden_data.portfolio())

    assert_same_rows(
        audit_df.groupBy("account_id").sum(
            "purchase_amount", "cash_count", "watch_count"
        ),
        [
            (r.account_id, r.fwamtprch, r.fwnumcash, r.fwmccnumth)
            for r in golden.HISTORICAL_ROWS
        ],
    )


def test_lookback_covers_age_limit_plus_one_week():
    assert DAILY.lookback(golden.RUN_DATE) == (date(2023, 12, 2), date(2024, 3, 7))
    with pytest.raises(ValueError, match="precedes"):
        DAILY.lookback(LAST, FIRST)


@pytest.mark.parametrize(
    "change", [{"week_days": 0}, {"week_days": 91}, {"qualifying_groups": ()}]
)
def test_rejects_invalid_rules(change):
    with pytest.raises(ValueError):
        replace(DAILY, **change)
