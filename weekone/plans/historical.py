"""First-week features for every account, computed from its full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, when

from weekone.functions.measures import net_measures
from weekone.operators.accounts import is_early, with_account_terms
from weekone.operators.days import DAY_KEY, active_days, day_totals, sums
from weekone.operators.lookup import qualifying_rows
from weekone.operators.weeks import (
    anchor_date,
    day_offset,
    in_week,
    landmarks,
    week_features,
    with_anchors,
)
from weekone.portfolio import Portfolio
from weekone.rules import HISTORICAL, Rules
from weekone.schemas import WEEK_FEATURES

HORIZONS = (7, 14, 30, 60, 90)


def join_account_anchors(
    days: DataFrame, accounts: DataFrame, rules: Rules = HISTORICAL
) -> DataFrame:
    """Add the account's terms and anchor date to each daily row."""
    return with_anchors(with_account_terms(days, accounts, rules), rules)


def features(portfolio: Portfolio, rules: Rules = HISTORICAL) -> DataFrame:
    """Compute one feature row per account with any activity, even if its week is incomplete."""
    days = join_account_anchors(day_totals(portfolio, rules), portfolio.accounts, rules)
    return week_features(days.where(in_week(rules)), rules)


def get_first_weeks(portfolio: Portfolio) -> DataFrame:
    """Return one row of first-week dates and account terms per account with any activity."""
    days = with_account_terms(
        active_days(portfolio, HISTORICAL), portfolio.accounts, HISTORICAL
    )
    first_weeks = days.groupBy("account_id").agg(
        *(F.min(day).alias(name) for name, day in landmarks().items()),
        *(
            F.max(name).alias(name)
            for name in ("factor", "versions", "max_limit", "last_open")
        ),
    )
    return first_weeks.withColumn("anchor_date", anchor_date(HISTORICAL))


def compute_extract_features(extract: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute the features from a denormalized extract with an opening date and limit per row."""
    opened = col("date_open")
    days = (
        qualifying_rows(extract, lookup, HISTORICAL)
        .groupBy(*DAY_KEY)
        .agg(
            *sums(net_measures(HISTORICAL)),
            F.min(when(is_early(opened, HISTORICAL), opened)).alias("early_open"),
            F.max("original_credit_limit").alias("max_limit"),
            lit(1).alias("factor"),
        )
    )
    return week_features(
        with_anchors(days, HISTORICAL).where(in_week(HISTORICAL)), HISTORICAL
    )


def compute_features_by_horizon(
    portfolio: Portfolio, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the week features for each observation horizon in a single pass."""
    if min(horizons, default=0) < 1:
        raise ValueError("horizons must be positive numbers of days")
    horizon = col("horizon_days")
    days = (
        join_account_anchors(day_totals(portfolio, HISTORICAL), portfolio.accounts)
        .withColumn("horizon_days", explode(lit(sorted(set(horizons)))))
        .where(day_offset() < horizon)
        .withColumn("end_date", date_add("anchor_date", horizon - 1))
    )
    keys = ("horizon_days", "end_date")
    return week_features(days, HISTORICAL, keys).select(
        "account_id", *keys, *WEEK_FEATURES
    )
