"""Account activity episodes and time from account opening to activation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    least,
    lit,
    sequence,
    when,
)

from weekone.functions.dates import truncate_to_month
from weekone.functions.numbers import total
from weekone.operators.accounts import account_profiles, within_age_limit
from weekone.operators.days import active_days
from weekone.operators.weeks import starts_episode
from weekone.portfolio import Portfolio
from weekone.rules import DAILY, Rules


def episodes(portfolio: Portfolio, rules: Rules = DAILY) -> DataFrame:
    """Sessionize each account's activity into episodes, split at gaps longer than the age limit."""
    by_date = Window.partitionBy("account_id").orderBy("transaction_date")
    sessionized = (
        active_days(portfolio, rules)
        .withColumn(
            "idle", datediff("transaction_date", lag("transaction_date").over(by_date))
        )
        .withColumn("starts", starts_episode(col("idle"), rules))
        .withColumn("episode_number", count_if("starts").over(by_date).cast("int"))
    )
    episode_stats = sessionized.groupBy("account_id", "episode_number").agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        count("*").alias("active_days"),
        F.max(when(col("starts"), col("idle"))).alias("gap_days"),
    )
    age_eligible = coalesce(within_age_limit(rules), lit(False)).alias(
        "within_age_limit"
    )
    enriched = episode_stats.join(
        account_profiles(portfolio.accounts), "account_id", "left"
    )
    return enriched.select(*episode_stats.columns, age_eligible)


def activation_curve(
    portfolio: Portfolio, observed_until: date, rules: Rules = DAILY
) -> DataFrame:
    """Compute activation rates by opening month and age, among accounts observed to that age."""
    accounts = (
        account_profiles(portfolio.accounts)
        .select("account_id", "first_open")
        .where(col("first_open") <= observed_until)
    )
    activity = active_days(
        portfolio.where(col("transaction_date") <= observed_until), rules
    )
    age = datediff("transaction_date", "first_open")
    activation_delays = (
        accounts.join(activity, "account_id", "left")
        .groupBy("account_id", "first_open")
        .agg(F.min(when(age.between(0, rules.age_limit_days), age)).alias("wait"))
    )
    # Count accounts by opening date and activation delay before exploding to one row per age.
    cohorts = activation_delays.groupBy("first_open", "wait").agg(
        count("*").alias("accounts")
    )
    max_age = least(
        datediff(lit(observed_until), "first_open"), lit(rules.age_limit_days)
    )
    return (
        cohorts.withColumn("age_days", explode(sequence(lit(0), max_age)))
        .groupBy(truncate_to_month("first_open").alias("open_month"), "age_days")
        .agg(
            F.sum("accounts").alias("observed"),
            total(when(col("wait") <= col("age_days"), col("accounts"))).alias(
                "activated"
            ),
        )
        .withColumn("activated_share", col("activated") / col("observed"))
    )
