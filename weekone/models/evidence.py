"""Univariate measures of how well each feature predicts account outcomes.

The metrics are computed from labelled feature rows, aggregated to counts per distinct value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    log,
    row_number,
    try_divide,
)

from weekone.operators.distributions import deciles_below, feature_values, with_cohorts
from weekone.operators.ranks import running_totals


def with_outcomes(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left-join ``went_bad`` and ``decided_on`` onto the feature rows; unknown outcomes are null."""
    return features.join(outcomes, "account_id", "left")


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a known outcome."""
    return df.where(isnotnull("went_bad"))


def outcome_counts(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``good``, ``bad`` and total ``accounts`` per group and distinct value."""
    counts = values.groupBy(*group_cols, "value").agg(
        count("*").alias("accounts"), count_if("went_bad").alias("bad")
    )
    return counts.withColumn("good", col("accounts") - col("bad"))


def separation(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and Kolmogorov-Smirnov statistic of ``value`` per group.

    Each bad account is concordant with the good accounts at lower values, and ties count as half,
    so pairs can be counted from running totals without a cross join.
    """
    good_total = col("good_total")
    bad_total = col("bad_total")
    concordant_pairs = col("bad") * (col("good_through") - col("good") / 2)
    total_pairs = F.max(good_total).cast("double") * F.max(bad_total)
    cdf_diff = try_divide("bad_through", bad_total) - try_divide(
        "good_through", good_total
    )
    return (
        running_totals(
            outcome_counts(values, group_cols), group_cols, ["value"], ["good", "bad"]
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("good").alias("good_accounts"),
            F.sum("bad").alias("bad_accounts"),
            try_divide(F.sum(concordant_pairs), total_pairs).alias("auc"),
            F.max(F.abs(cdf_diff)).alias("ks"),
        )
    )


def feature_separation(labelled: DataFrame) -> DataFrame:
    """Compute the :func:`separation` of each feature, by cohort and over all accounts."""
    values = feature_values(with_cohorts(labelled), "cohort_month", "went_bad")
    return separation(values, ["feature", "cohort_month"])


def weight_of_evidence(labelled: DataFrame) -> DataFrame:
    """Compute each feature's weight of evidence per decile bin, and its information value.

    The good and bad counts of every bin are smoothed by adding 0.5 to avoid infinite weights.
    """
    counts = outcome_counts(feature_values(labelled, "went_bad"), ["feature"])
    bins = (
        running_totals(counts, ["feature"], ["value"], ["accounts"])
        .groupBy("feature", deciles_below("accounts").alias("deciles_below"))
        .agg(
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            F.sum("good").alias("good_accounts"),
            F.sum("bad").alias("bad_accounts"),
        )
    )
    feature_window = Window.partitionBy("feature")

    def smoothed_share(count_col: str) -> Column:
        smoothed = col(count_col) + 0.5
        return smoothed / F.sum(smoothed).over(feature_window)

    good_share = col("good_share")
    bad_share = col("bad_share")
    woe = log(good_share / bad_share)
    shares = {
        "good_share": smoothed_share("good_accounts"),
        "bad_share": smoothed_share("bad_accounts"),
    }
    return bins.withColumns(shares).select(
        "feature",
        (row_number().over(feature_window.orderBy("deciles_below")) - 1).alias(
            "bin_number"
        ),
        "low_value",
        "high_value",
        "good_accounts",
        "bad_accounts",
        woe.alias("evidence_weight"),
        F.sum((good_share - bad_share) * woe)
        .over(feature_window)
        .alias("information_value"),
    )
