"""Scorecard reports for lending decisions: reason codes, cut-offs and training-serving skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    exp,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from weekone.models.scorecard import Scorecard
from weekone.schemas import MODEL_INPUTS, MONEY
from weekone.sources.columns import create_single_column_df


def reasons(features: DataFrame, card: Scorecard, count: int) -> DataFrame:
    """Return one row per account and feature, with the feature's odds multiplier.

    An account's ``count`` largest factors above 1 get a ``reason_rank``, with ties broken by
    feature order. Ranks are computed within each account's row to avoid a shuffle.
    """
    scored = features.select(
        "*", card.p_bad(), array(*card.odds_factors()).alias("factors")
    )

    def build_reason(index: int, name: str) -> Column:
        factor = col("factors")[index]
        higher_ranked = F.filter(
            "factors",
            lambda other, i: (other > factor) | (other == factor) & (i < index),
        )
        return struct(
            lit(name).alias("feature"),
            col(name).cast(MONEY).alias("feature_value"),
            "p_bad",
            factor.alias("odds_factor"),
            when(
                (factor > 1) & (size(higher_ranked) < count), size(higher_ranked) + 1
            ).alias("reason_rank"),
        )

    reason_structs = array(
        *(build_reason(index, name) for index, name in enumerate(MODEL_INPUTS))
    )
    return scored.select("account_id", inline(reason_structs))


def serving_skew(historical: DataFrame, daily: DataFrame, card: Scorecard) -> DataFrame:
    """Compare each daily row's score with the same account's historical score."""
    score_struct = struct(
        struct(*MODEL_INPUTS).alias("inputs"),
        card.p_bad(),
        card.log_odds().alias("log_odds"),
    )
    return (
        daily.select("account_id", "seventh_tran_date", score_struct.alias("served"))
        .join(
            historical.select("account_id", score_struct.alias("trained")), "account_id"
        )
        .select(
            "account_id",
            "seventh_tran_date",
            (col("served.inputs") != col("trained.inputs")).alias("features_differ"),
            col("trained.p_bad").alias("historical_p_bad"),
            col("served.p_bad").alias("daily_p_bad"),
            exp(col("served.log_odds") - col("trained.log_odds")).alias("odds_ratio"),
        )
    )


def cutoffs(scored: DataFrame, lowest_percent: int, highest_percent: int) -> DataFrame:
    """For each whole-percent cut-off, count the accounts declined for a ``p_bad`` at or above it.

    Accounts are first aggregated by the highest cut-off they reach, so the window functions run
    over only one row per percent.
    """
    p_bad = col("p_bad")
    nearest_percent = F.round(col("p_bad") * 100).cast("int")
    floor_percent = when(p_bad >= nearest_percent / 100, nearest_percent).otherwise(
        nearest_percent - 1
    )
    percents = range(lowest_percent, highest_percent + 1)
    counts = (
        scored.select(floor_percent.alias("cutoff_percent"), "p_bad", "went_bad")
        .unionByName(
            create_single_column_df(scored.sparkSession, "cutoff_percent", percents),
            True,
        )
        .groupBy("cutoff_percent")
        .agg(
            F.count("p_bad").alias("accounts"),
            count_if("went_bad").alias("bad"),
            count_if(~col("went_bad")).alias("good"),
        )
    )
    global_window = Window.partitionBy(lit(0))
    cumulative_window = global_window.orderBy(desc("cutoff_percent"))
    approved_bad = col("bad_accounts") - col("declined_bad")
    approved_good = col("good_accounts") - col("declined_good")
    return (
        counts.select(
            "cutoff_percent",
            F.sum("accounts").over(global_window).alias("accounts"),
            *(
                F.sum(name).over(global_window).alias(f"{name}_accounts")
                for name in ("bad", "good")
            ),
            *(
                F.sum(name).over(cumulative_window).alias(f"declined_{name}")
                for name in ("accounts", "bad", "good")
            ),
        )
        .where(col("cutoff_percent").between(lowest_percent, highest_percent))
        .withColumn(
            "kept_bad_rate", try_divide(approved_bad, approved_bad + approved_good)
        )
    )
