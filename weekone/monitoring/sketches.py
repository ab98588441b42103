"""Approximate statistics from mergeable sketches, with shuffle size independent of input size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
)

from weekone.functions.measures import is_debit
from weekone.operators.joins import MAX_SKETCHES, find_heavy_hitters
from weekone.operators.lookup import filter_card_activity, filter_by_groups
from weekone.rules import DAILY, PURCHASES
from weekone.schemas import MODEL_INPUTS, MONEY

FEATURE_LEVELS = (1, 5, 25, 50, 75, 95, 99)
AMOUNT_LEVELS = (50, 90, 99)

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 1000

# 2**14 HyperLogLog registers give distinct counts with a standard error of about 0.8%.
REGISTER_BITS = 14


def feature_quantiles(
    features: DataFrame, levels: Sequence[int] = FEATURE_LEVELS
) -> DataFrame:
    """Estimate the value of each feature at the given percentile levels."""
    quantiles_df = (
        features.coalesce(MAX_SKETCHES)
        .agg(
            count("*").alias("accounts"),
            *(
                _quantiles(col(name).cast(MONEY), levels).alias(name)
                for name in MODEL_INPUTS
            ),
        )
        .where("accounts > 0")
    )
    level_estimates = arrays_zip(lit(list(levels)).alias("level_percent"), "estimate")
    return (
        quantiles_df.unpivot("accounts", list(MODEL_INPUTS), "feature", "estimate")
        .select("feature", "accounts", inline(level_estimates))
        .select("feature", "level_percent", "accounts", "estimate")
    )


def amount_quantiles(
    ledger: DataFrame, lookup: DataFrame, levels: Sequence[int] = AMOUNT_LEVELS
) -> DataFrame:
    """Compute approximate quantiles and the maximum of purchase debits per merchant code."""
    amount = col("transaction_amount")
    stats_df = (
        filter_by_groups(
            ledger.where(is_debit() & amount.isNotNull()), lookup, [PURCHASES]
        )
        .coalesce(MAX_SKETCHES)
        .groupBy("merchant_category_code")
        .agg(
            count("*").alias("purchase_rows"),
            _quantiles(amount, levels).alias("amounts"),
            F.max(amount).alias("max_amount"),
        )
    )
    quantile_cols = (
        col("amounts")[i].alias(f"p{level}_amount") for i, level in enumerate(levels)
    )
    return stats_df.select(
        "merchant_category_code", "purchase_rows", *quantile_cols, "max_amount"
    )


def lookback_accounts(
    ledger: DataFrame, lookup: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Count card activity rows and estimate distinct accounts in each run's lookback window.

    One HyperLogLog sketch is built per day and merged into every window that covers that day.
    """
    start, end = DAILY.lookback(first_run, last_run)
    activity = filter_card_activity(
        ledger.where(col("transaction_date").between(start, end)), lookup, DAILY
    )
    daily_sketches = (
        activity.coalesce(MAX_SKETCHES)
        .groupBy("transaction_date")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("account_id", REGISTER_BITS).alias("seen"),
        )
    )
    run_dates = sequence(
        greatest(date_add("transaction_date", 1), lit(first_run)),
        least(date_add("transaction_date", (first_run - start).days), lit(last_run)),
    )
    merged_sketch = hll_union_agg("seen")
    # Merging a sketch with itself discards its running estimate, which depends on row order.
    estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return (
        daily_sketches.withColumn("run_date", explode(run_dates))
        .groupBy("run_date")
        .agg(F.sum("rows").alias("ledger_rows"), estimate.alias("estimated_accounts"))
    )


def heavy_accounts(ledger: DataFrame, must_share: float, may_share: float) -> DataFrame:
    """Find all accounts with at least ``must_share`` of the rows, and none below ``may_share``."""
    if not 0 < may_share <= must_share < 1:
        raise ValueError("the shares must satisfy 0 < may_share <= must_share < 1")
    heavy_hitters = find_heavy_hitters(
        ledger, col("account_id"), (must_share + may_share) / 2
    )
    return heavy_hitters.withColumnsRenamed(
        {"key": "account_id", "key_rows": "estimated_rows"}
    )


def _quantiles(value: Column, levels: Sequence[int]) -> Column:
    return percentile_approx(
        value, [level / 100 for level in levels], QUANTILE_ACCURACY
    )
