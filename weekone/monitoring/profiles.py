"""Exact feature statistics: summaries, percentiles, rank correlations and drift."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    col,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from weekone.functions.dates import cohort_month
from weekone.functions.numbers import total
from weekone.operators.distributions import (
    DECILES,
    account_ranks,
    deciles_below,
    feature_values,
    value_counts,
    with_cohorts,
)
from weekone.operators.ranks import running_totals
from weekone.schemas import MODEL_INPUTS


def cohort_summary(features: DataFrame) -> DataFrame:
    """Compute counts, min, median, max, mean and stddev per feature, by cohort and overall."""
    group_cols = ["cohort_month", "feature"]
    value = col("value")
    accounts = col("accounts")
    group_size = col("accounts_total")
    counts = value_counts(
        feature_values(with_cohorts(features), "cohort_month"), group_cols
    )
    weighted_df = counts.withColumn("sum", value * accounts)
    cumulative_df = running_totals(
        weighted_df, group_cols, ["value"], ["accounts", "sum"]
    )
    # Subtract in decimal arithmetic so that a constant feature has deviations of exactly 0.
    deviation = (value * group_size - col("sum_total")).cast("double") / group_size
    variance = try_divide(F.sum(accounts * deviation * deviation), F.sum(accounts) - 1)
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum(accounts).alias("accounts"),
        total(when(value == 0, accounts)).alias("zero_accounts"),
        total(when(value < 0, accounts)).alias("negative_accounts"),
        F.min(value).alias("min_value"),
        F.min(when(2 * col("accounts_through") >= group_size, value)).alias(
            "median_value"
        ),
        F.max(value).alias("max_value"),
        (F.sum("sum").cast("double") / F.sum(accounts)).alias("mean_value"),
        sqrt(variance).alias("stddev_value"),
    )


def percentiles(features: DataFrame) -> DataFrame:
    """Return, per account and feature, the fraction of all accounts at or below its value."""
    ranks = account_ranks(features, col("accounts_through") / col("accounts_total"))
    return ranks.withColumnsRenamed({name: f"{name}_share" for name in MODEL_INPUTS})


def rank_correlations(features: DataFrame) -> DataFrame:
    """Compute Spearman's correlation for each feature pair, or null if either is constant."""
    # Twice the deviation from the mean rank is an integer, and exactly 0 for a constant feature.
    centred_rank = 2 * col("accounts_through") - col("accounts") - col("accounts_total")

    def dot_product(col_a: str, col_b: str) -> Column:
        return expr(f"sum({col_a} * {col_b})")

    def pair_stats(col_a: str, col_b: str) -> Column:
        return struct(
            lit(col_a).alias("feature_a"),
            lit(col_b).alias("feature_b"),
            dot_product(col_a, col_b).alias("shared"),
            sqrt(dot_product(col_a, col_a) * dot_product(col_b, col_b)).alias("spread"),
        )

    pairs = array(*(pair_stats(*names) for names in combinations(MODEL_INPUTS, 2)))
    coefficient = greatest(least(col("shared") / col("spread"), lit(1.0)), lit(-1.0))
    correlation = when(col("spread") > 0, coefficient).alias("correlation")
    return (
        account_ranks(features, centred_rank.cast("double"))
        .agg(F.count("*").alias("accounts"), pairs.alias("pairs"))
        .select("accounts", inline("pairs"))
        .select("feature_a", "feature_b", "accounts", correlation)
    )


def drift(features: DataFrame, baseline_before: date) -> DataFrame:
    """Compute the population stability index (PSI) per feature and post-baseline cohort.

    Bin edges are the baseline's deciles. Each bin count is smoothed by adding 0.5, so that an
    empty bin does not make the PSI infinite.
    """
    is_baseline = isnull("cohort_month")
    expected = F.max(when(is_baseline, col("histogram"))).over(
        Window.partitionBy("feature")
    )

    def is_valid_bin(_: Column, bin_index: Column) -> Column:
        return (get("expected", bin_index) > 0) | (bin_index == DECILES - 1)

    def bin_shares(histogram_col: str) -> Column:
        smoothed = transform(
            F.filter(histogram_col, is_valid_bin), lambda count: count + 0.5
        )
        return transform(smoothed, lambda count: count / _array_sum(smoothed))

    psi_terms = zip_with(
        bin_shares("histogram"),
        bin_shares("expected"),
        lambda p, q: (p - q) * log(p / q),
    )
    return (
        _decile_histograms(features, baseline_before)
        .withColumn("expected", expected)
        .where(~is_baseline)
        .withColumn("terms", psi_terms)
        .withColumns({"bins": size("terms"), "psi": _array_sum(col("terms"))})
        .select("feature", "cohort_month", "accounts", "bins", "psi")
    )


def _decile_histograms(features: DataFrame, baseline_before: date) -> DataFrame:
    """Build a histogram of accounts per feature and cohort, binned by the baseline's deciles.

    Baseline rows have a null ``cohort_month``.
    """
    cohort = when(col("seventh_tran_date") >= baseline_before, cohort_month())
    values = feature_values(features, cohort.alias("cohort_month"))
    counts = value_counts(values, ["feature", "cohort_month"]).withColumn(
        "baseline", when(isnull("cohort_month"), col("accounts")).otherwise(0)
    )
    # Sort the baseline last on ties, so that it is not counted as below an equal value.
    order_by = ["value", asc_nulls_last("cohort_month")]
    bin_counts = (
        total(when(col("slot") == i, col("accounts"))) for i in range(DECILES)
    )
    return (
        running_totals(counts, ["feature"], order_by, ["baseline"])
        .where("baseline_total > 0")
        .withColumn("slot", deciles_below("baseline"))
        .groupBy("feature", "cohort_month")
        .agg(F.sum("accounts").alias("accounts"), array(*bin_counts).alias("histogram"))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
