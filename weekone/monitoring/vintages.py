"""Vintage analysis: cumulative outcomes by monthly cohort and age."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    explode,
    last_day,
    lit,
    sequence,
    when,
)

from weekone.functions.dates import cohort_month, truncate_to_month
from weekone.functions.numbers import total
from weekone.operators.lookup import filter_card_activity
from weekone.portfolio import Portfolio
from weekone.rules import HISTORICAL


def compute_vintage_curves(
    portfolio: Portfolio, outcomes: DataFrame, max_age_months: int, observed_until: date
) -> DataFrame:
    """Count each cohort's bad, good and undecided accounts as of each month end.

    A cohort contains the accounts whose first week ended in the same month, with or without an
    outcome. Months ending after ``observed_until`` are excluded. Accounts are pre-aggregated by
    cohort and decision month, so only those few rows are exploded by age.
    """
    if max_age_months < 0:
        raise ValueError("the greatest age cannot be negative")
    seventh_day = date_add(F.min("transaction_date"), HISTORICAL.week_days - 1)
    outcome_counts = (
        filter_card_activity(portfolio.ledger, portfolio.lookup, HISTORICAL)
        .groupBy("account_id")
        .agg(seventh_day.alias("seventh_tran_date"))
        .join(outcomes, "account_id", "left")
        .groupBy(
            cohort_month(),
            truncate_to_month("decided_on").alias("decided_in"),
            "went_bad",
        )
        .count()
    )
    decided_count = when(col("decided_in") <= col("month_end"), col("count"))
    accounts = col("accounts")
    bad = col("bad_accounts")
    good = col("good_accounts")
    return (
        outcome_counts.withColumn(
            "age_months", explode(sequence(lit(0), lit(max_age_months)))
        )
        .withColumn("month_end", last_day(add_months("cohort_month", "age_months")))
        .where(col("month_end") <= observed_until)
        .groupBy("cohort_month", "age_months", "month_end")
        .agg(
            F.sum("count").alias("accounts"),
            total(when(col("went_bad"), decided_count)).alias("bad_accounts"),
            total(when(~col("went_bad"), decided_count)).alias("good_accounts"),
        )
        .select(
            "*",
            (accounts - bad - good).alias("undecided_accounts"),
            (bad / accounts).alias("bad_share"),
            ((bad + good) / accounts).alias("decided_share"),
        )
    )
