"""Feature and activity queries over a data directory."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from weekone.defaults import FIRST_RUN_DATE, LAST_RUN_DATE
from weekone.plans import activity, audit, daily, historical
from weekone.sources.dataset import Dataset


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_RUN_DATE,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Return features as of each run date, excluding later postings, for model development."""
    return daily.point_in_time(
        Dataset(spark, data_dir).portfolio(), first_run, last_run
    )


def first_week_progress(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_RUN_DATE,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Return cumulative features by day, to assess how early an account could be scored."""
    return daily.progress(Dataset(spark, data_dir).portfolio(), first_run, last_run)


def multi_horizon_features(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = historical.HORIZONS
) -> DataFrame:
    """Return features over multiple observation horizons for comparison."""
    return historical.compute_features_by_horizon(
        Dataset(spark, data_dir).portfolio(), horizons
    )


def first_week_transactions(
    spark: SparkSession, data_dir: str, account_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return an audit trail of transactions and their contributions to the historical features."""
    return audit.week_transactions(
        Dataset(spark, data_dir).portfolio().only(account_ids)
    )


def first_week_workings(
    spark: SparkSession, data_dir: str, account_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return each account's anchor, opening date, limit and gross totals, to audit its features."""
    return audit.week_breakdown(Dataset(spark, data_dir).portfolio().only(account_ids))


def activity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity episodes, split at gaps after which the daily job detects a new first use."""
    return activity.episodes(Dataset(spark, data_dir).portfolio())


def activation_curve(
    spark: SparkSession,
    data_dir: str,
    observed_until: date = LAST_RUN_DATE - timedelta(1),
) -> DataFrame:
    """Return the share of accounts activated after 0 to 90 days, by opening month."""
    return activity.activation_curve(
        Dataset(spark, data_dir).portfolio(), observed_until
    )
