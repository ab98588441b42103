"""Monitoring queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekone.defaults import FIRST_RUN_DATE, LAST_RUN_DATE
from weekone.monitoring import profiles, review, sketches, vintages
from weekone.plans import daily, historical
from weekone.sources.dataset import Dataset


def cohort_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature, by monthly cohort and overall."""
    return profiles.cohort_summary(_features(spark, data_dir))


def feature_drift(
    spark: SparkSession, data_dir: str, baseline_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Measure each feature's drift (PSI) from the baseline in each later cohort."""
    return profiles.drift(_features(spark, data_dir), baseline_before)


def feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every account's portfolio-wide percentile rank for each feature."""
    return profiles.percentiles(_features(spark, data_dir))


def feature_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature redundancy using rank correlations, which are robust to outliers."""
    return profiles.rank_correlations(_features(spark, data_dir))


def review_queue(
    spark: SparkSession,
    data_dir: str,
    per_day: int = 10,
    first_run: date = FIRST_RUN_DATE,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Return each daily cohort's accounts with the most cash advances and watch-list debits."""
    daily_features = daily.replay(
        Dataset(spark, data_dir).portfolio(), first_run, last_run
    )
    return review.build_review_queue(daily_features, per_day)


def watchlist_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first-week usage, double counting and subsequent bad rate per merchant code."""
    dataset = Dataset(spark, data_dir)
    return review.summarize_merchant_codes(
        dataset.portfolio(), dataset.read("account_outcomes")
    )


def vintage_curves(
    spark: SparkSession,
    data_dir: str,
    max_age_months: int = 12,
    observed_until: date = date(2024, 6, 30),
) -> DataFrame:
    """Compute cumulative write-offs per monthly cohort, to compare cohorts at the same age."""
    dataset = Dataset(spark, data_dir)
    outcomes = dataset.read("account_outcomes")
    return vintages.compute_vintage_curves(
        dataset.portfolio(), outcomes, max_age_months, observed_until
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate portfolio-wide feature quantiles, for setting caps and cut-offs."""
    return sketches.feature_quantiles(_features(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount quantiles per merchant code, to detect data entry errors."""
    dataset = Dataset(spark, data_dir)
    return sketches.amount_quantiles(dataset.ledger(), dataset.lookup())


def approx_lookback_accounts(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_RUN_DATE,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Estimate the number of active accounts in each run date's lookback window."""
    dataset = Dataset(spark, data_dir)
    return sketches.lookback_accounts(
        dataset.ledger(), dataset.lookup(), first_run, last_run
    )


def approx_heavy_accounts(
    spark: SparkSession,
    data_dir: str,
    must_share: float = 0.003,
    may_share: float = 0.001,
) -> DataFrame:
    """Find heavy hitters: pooled accounts whose features do not describe a single cardholder."""
    return sketches.heavy_accounts(
        Dataset(spark, data_dir).ledger(), must_share, may_share
    )


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return historical.features(Dataset(spark, data_dir).portfolio())
