"""Exact distributions of the six features, as counts of accounts per distinct value.

Aggregating before sorting matters because most accounts share a handful of small count values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, least, lit, when

from weekone.functions.dates import cohort_month
from weekone.operators.joins import skew_safe_join
from weekone.operators.ranks import running_totals
from weekone.schemas import MODEL_INPUTS, MONEY
from weekone.scratch import materialize

DECILES = 10


def feature_values(features: DataFrame, *id_cols: str | Column) -> DataFrame:
    """Unpivot to one row per account and feature, with ``feature`` and ``value`` columns."""
    cast_df = features.select(
        *id_cols, *(F.col(name).cast(MONEY) for name in MODEL_INPUTS)
    )
    return cast_df.unpivot(
        cast_df.columns[: len(id_cols)], list(MODEL_INPUTS), "feature", "value"
    )


def value_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the ``accounts`` with each distinct ``value`` in each group."""
    return df.groupBy(*group_cols, "value").agg(F.count("*").alias("accounts"))


def with_cohorts(features: DataFrame) -> DataFrame:
    """Emit each row twice: with its ``cohort_month``, and with null for the overall rollup."""
    return features.withColumn(
        "cohort_month", explode(array(cohort_month(), lit(None)))
    )


def deciles_below(count: str) -> Column:
    """Count the decile cut points (0 to 9) strictly below a value, using its running count.

    The k-th decile is the value at position ``ceil(k * n / 10)``. Values with the same result
    fall in the same bin; when deciles are tied, some bin indices never occur.
    """
    bin_index = expr(f"({count}_through - {count}) * {DECILES} DIV {count}_total")
    return least(bin_index, lit(DECILES - 1))


def account_ranks(features: DataFrame, rank_expr: Column) -> DataFrame:
    """Return one row per account, with each feature value replaced by its rank.

    ``rank_expr`` may reference ``accounts`` (the count with an equal value), ``accounts_through``
    (the count at or below that value) and ``accounts_total`` (the overall count).
    """
    values = feature_values(materialize(features), "account_id")
    counts = running_totals(
        value_counts(values, ["feature"]), ["feature"], ["value"], ["accounts"]
    )
    ranks = materialize(counts.select("feature", "value", rank_expr.alias("rank")))
    pivot_cols = {
        name: when(F.col("feature") == name, F.col("rank")) for name in MODEL_INPUTS
    }
    return (
        skew_safe_join(values, ranks, ["feature", "value"])
        .groupBy("account_id")
        .agg(*(F.max(col).alias(name) for name, col in pivot_cols.items()))
    )
