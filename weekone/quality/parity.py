"""Feature parity checks between the historical and daily jobs, which apply different rules."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from weekone.functions.labels import all_matching_labels, first_matching_label
from weekone.functions.measures import NET_MEASURES, net_measures
from weekone.functions.numbers import sum_money, total
from weekone.operators.accounts import within_age_limit
from weekone.operators.days import DAY_KEY, sums
from weekone.operators.lookup import qualifying_rows
from weekone.operators.weeks import anchor_date, feature_aggregates, totals_in_weeks
from weekone.plans import daily, historical
from weekone.portfolio import Portfolio
from weekone.rules import HISTORICAL, Rules
from weekone.schemas import FEATURES, MONEY

# The historical rules, with at most one of them swapped for the daily job's.
VARIANTS = {
    "baseline": HISTORICAL,
    "credits_subtracted": replace(HISTORICAL, subtract_credits=True),
    "fixed_anchor": replace(HISTORICAL, moving_anchor=False),
    "distinct_rows": replace(HISTORICAL, distinct_rows=True),
    "distinct_lookup": replace(HISTORICAL, distinct_lookup=True),
    "age_gate": replace(HISTORICAL, age_gate=True),
}

_VALUE_COLUMNS = FEATURES.names[1:]


def compare_jobs(historical_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compare each historical feature row with the earliest daily row for the same account."""
    earliest_daily = daily.earliest_rows(daily_df).select(
        "account_id", "daily_rows", struct(*_VALUE_COLUMNS).alias("daily")
    )
    has_daily = isnotnull("daily")
    diff_cols = all_matching_labels(
        {name: col(name) != col(f"daily.{name}") for name in _VALUE_COLUMNS}
    )
    status = first_matching_label(
        {"historical_only": ~has_daily, "same": diff_cols == ""}, "different"
    )
    return historical_df.join(earliest_daily, "account_id", "left").select(
        "account_id",
        coalesce("daily_rows", lit(0)).alias("daily_rows"),
        status.alias("status"),
        when(has_daily, diff_cols).alias("differing_columns"),
        (col("daily.fwamtprch") - col("fwamtprch")).cast(MONEY).alias("amount_gap"),
        (col("daily.fwnumthigh") - col("fwnumthigh")).alias("count_gap"),
    )


def compute_variant_features(portfolio: Portfolio) -> DataFrame:
    """Return one row per account, with a struct column of features for each variant.

    The struct is null if the variant excludes the account. No variant's week ends after the
    baseline's, so all variants can reuse the baseline week's daily totals.
    """
    transactions = qualifying_rows(portfolio.ledger, portfolio.lookup, HISTORICAL)
    daily_totals = totals_in_weeks(
        transactions,
        _aggregate_days_by_variant,
        historical.get_first_weeks(portfolio),
        HISTORICAL,
    )
    return daily_totals.groupBy("account_id").agg(
        *(_build_variant_struct(name) for name in VARIANTS)
    )


def summarize_variant_impact(portfolio: Portfolio) -> DataFrame:
    """Return each variant's feature totals and count of accounts that differ from the baseline."""

    def build_impact_struct(variant: str) -> Column:
        features = col(variant)
        return struct(
            lit(variant).alias("variant"),
            count(features).alias("accounts"),
            count_if(~features.eqNullSafe(col("baseline"))).alias("changed_accounts"),
            sum_money(features["fwamtprch"]).alias("total_fwamtprch"),
            total(features["fwnumthigh"]).alias("total_fwnumthigh"),
        )

    impacts = compute_variant_features(portfolio).agg(
        array(*map(build_impact_struct, VARIANTS)).alias("impacts")
    )
    return impacts.select(inline("impacts"))


def _aggregate_days_by_variant(rows: DataFrame) -> DataFrame:
    """Aggregate by account and day, with a struct column of net measures for each variant."""

    def sum_measures(rules: Rules) -> Column:
        measures = net_measures(rules)
        if not rules.distinct_rows:
            measures = {name: value * col("copies") for name, value in measures.items()}
        return struct(*sums(measures))

    deduplicated = rows.groupBy(rows.columns).agg(count("*").alias("copies"))
    variant_aggs = (
        sum_measures(rules).alias(variant) for variant, rules in VARIANTS.items()
    )
    return deduplicated.groupBy(*DAY_KEY).agg(*variant_aggs)


def _build_variant_struct(variant: str) -> Column:
    rules = VARIANTS[variant]
    anchor = anchor_date(rules)
    is_in_week = datediff("transaction_date", anchor) < rules.week_days
    measures = {
        name: when(is_in_week, col(f"{variant}.{name}")) for name in NET_MEASURES
    }
    factor = coalesce("versions", lit(1)) if rules.distinct_rows else col("factor")
    features = struct(*feature_aggregates(measures, anchor, factor))
    if rules.age_gate:
        features = when(bool_or(within_age_limit(rules)), features)
    return features.alias(variant)
