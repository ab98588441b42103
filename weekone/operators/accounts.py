"""Account profiles, aggregated to one row per account to avoid join fan-out.

The account table has no primary key, and the features count a transaction once per matching
account row. A profile stores that row count as a multiplier, along with every other value that
depends on those rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_set,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lit,
    struct,
)

from weekone.rules import Rules


def account_profiles(accounts: DataFrame) -> DataFrame:
    """Aggregate to one row per account ID. Spark prunes any columns not used downstream."""
    return (
        accounts.where(isnotnull("account_id"))
        .groupBy("account_id")
        .agg(
            count("*").alias("account_rows"),
            count_distinct(struct("date_open", "original_credit_limit")).alias(
                "versions"
            ),
            F.min("date_open").alias("first_open"),
            F.max("date_open").alias("last_open"),
            F.max("original_credit_limit").alias("max_limit"),
            # Dates have low cardinality, so the set is bounded however many rows an account has.
            collect_set("date_open").alias("open_dates"),
        )
    )


def with_profiles(df: DataFrame, accounts: DataFrame, rules: Rules) -> DataFrame:
    """Add the account's profile and ``factor``, the multiplier for each of its transactions.

    ``df`` must already be aggregated to a few rows per account, for example by day or week.
    """
    profiles = account_profiles(
        accounts.distinct() if rules.distinct_rows else accounts
    )
    joined_df = df.join(profiles, "account_id", "left")
    return joined_df.withColumn("factor", coalesce("account_rows", lit(1)))


def with_account_terms(
    daily_df: DataFrame, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Add the profile and ``early_open``, the earliest open date that satisfies ``is_early``."""
    early_open = earliest_open_date(lambda open_date: is_early(open_date, rules))
    enriched_df = with_profiles(daily_df, accounts, rules)
    return enriched_df.withColumn("early_open", early_open).drop("open_dates")


def earliest_open_date(predicate: Callable[[Column], Column]) -> Column:
    """Return a profile's earliest open date that satisfies ``predicate``, or null if none does."""
    return array_min(F.filter("open_dates", predicate))


def is_early(open_date: Column, rules: Rules) -> Column:
    """Check whether the transaction date is on or after ``open_date`` and within the age limit."""
    return datediff("transaction_date", open_date).between(0, rules.age_limit_days)


def within_age_limit(rules: Rules, open_date: Column | str = "last_open") -> Column:
    """Check whether ``first_date`` is at most the age limit after ``open_date``."""
    return datediff("first_date", open_date) <= rules.age_limit_days
