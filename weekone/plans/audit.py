"""Audit trail for the historical features: source transactions and intermediate values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when

from weekone.functions.measures import (
    gross_measures,
    has_account_and_date,
    is_credit,
    is_debit,
    is_watchlist_debit,
)
from weekone.functions.numbers import total
from weekone.operators.days import DAY_KEY, counted_rows, sums
from weekone.operators.joins import skew_safe_join
from weekone.operators.lookup import with_groups
from weekone.operators.weeks import day_offset, in_week
from weekone.plans import historical
from weekone.plans.ledger import ACCOUNT_DAYS
from weekone.portfolio import Portfolio
from weekone.rules import CASH_ADVANCES, HISTORICAL, PURCHASES
from weekone.schemas import MONEY
from weekone.scratch import materialize


def week_transactions(portfolio: Portfolio) -> DataFrame:
    """Return one row each time a transaction counts in a week, with its feature contributions."""
    group = col("tran_group")
    sign = when(is_debit(), 1).when(is_credit(), -1)
    purchase = when((group == PURCHASES) & sign.isNotNull(), col("transaction_amount"))
    classified = with_groups(portfolio.ledger, portfolio.lookup)
    activity = classified.where(
        has_account_and_date() & group.isin(*HISTORICAL.qualifying_groups)
    )
    weeks = historical.get_first_weeks(portfolio).select(
        "account_id", "anchor_date", "factor"
    )
    return (
        skew_safe_join(activity, materialize(weeks), ["account_id"])
        .where(in_week(HISTORICAL))
        .withColumn("account_row", explode(sequence(lit(1), "factor")))
        .select(
            "account_id",
            "transaction_id",
            "transaction_date",
            "tran_group",
            "merchant_category_code",
            "debit_credit_indicator",
            "anchor_date",
            day_offset().alias("day_offset"),
            coalesce(purchase, lit(0)).cast(MONEY).alias("purchase_amount"),
            coalesce(when(group == CASH_ADVANCES, sign), lit(0)).alias("cash_count"),
            when(is_watchlist_debit(HISTORICAL), 1).otherwise(0).alias("watch_count"),
        )
    )


def week_breakdown(portfolio: Portfolio) -> DataFrame:
    """Return one row per account with the dates, limit and gross totals used for its features."""
    measures = gross_measures(HISTORICAL)
    days = counted_rows(portfolio, HISTORICAL).groupBy(*DAY_KEY).agg(*sums(measures))
    factor = F.max("factor")
    rows_before_anchor = when(day_offset() < 0, col("qualifying_rows"))
    return (
        historical.join_account_anchors(days, portfolio.accounts)
        .where(in_week(HISTORICAL))
        .groupBy("account_id", "first_date", "anchor_date")
        .agg(
            F.min("early_open").alias("date_open"),
            F.max("max_limit").alias("credit_limit"),
            (total(rows_before_anchor) * factor).alias("rows_before_anchor"),
            *(
                (total(n) * factor).cast(ACCOUNT_DAYS[n].dataType).alias(n)
                for n in measures
            ),
        )
    )
