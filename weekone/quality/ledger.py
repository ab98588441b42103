"""Data quality checks and profiling for the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from weekone.functions.dates import truncate_to_month, posting_delay_days
from weekone.functions.labels import all_matching_labels, first_matching_label
from weekone.functions.measures import has_account_and_date, is_credit, is_debit
from weekone.functions.numbers import sum_money, multiply_amount, total
from weekone.operators.accounts import account_profiles, with_account_terms
from weekone.operators.days import DAY_KEY
from weekone.operators.joins import null_safe_join, skew_safe_join
from weekone.operators.lookup import with_groups
from weekone.operators.weeks import in_week, with_anchors
from weekone.portfolio import Portfolio
from weekone.rules import HISTORICAL
from weekone.schemas import CODE_COLUMNS
from weekone.scratch import materialize

PASSED = "ok"


def validate_rows(portfolio: Portfolio) -> DataFrame:
    """Return each ledger row once, with the names of the checks it fails in ``failed_checks``."""
    profiles = account_profiles(portfolio.accounts)
    open_dates = materialize(
        profiles.select("account_id", "account_rows", "first_open")
    )
    known_codes = portfolio.lookup.select(
        *CODE_COLUMNS, lit(True).alias("listed")
    ).distinct()
    with_open_dates = skew_safe_join(
        portfolio.ledger, open_dates, ["account_id"], "left"
    )
    enriched = null_safe_join(with_open_dates, known_codes, CODE_COLUMNS, "left")
    failed_checks = all_matching_labels(
        {
            "no_account_id": isnull("account_id"),
            "no_date": isnull("transaction_date"),
            "no_amount": isnull("transaction_amount"),
            "bad_indicator": ~coalesce(is_debit() | is_credit(), lit(False)),
            "unknown_account": isnotnull("account_id") & isnull("account_rows"),
            "unknown_codes": isnull("listed"),
            "before_opening": col("transaction_date") < col("first_open"),
        }
    )
    check_result = when(failed_checks == "", PASSED).otherwise(failed_checks)
    return enriched.select(
        *portfolio.ledger.columns, check_result.alias("failed_checks")
    )


def summarize_checks(validated: DataFrame) -> DataFrame:
    """Return the row count and total amount for each combination of failed checks."""
    return validated.groupBy("failed_checks").agg(
        count("*").alias("ledger_rows"),
        sum_money("transaction_amount").alias("total_amount"),
    )


def find_duplicate_transaction_ids(ledger: DataFrame) -> DataFrame:
    """Find duplicate transaction IDs and classify them as exact copies, reposts or conflicts.

    IDs are counted first so that only the few duplicated rows need a full comparison.
    """
    id_counts = (
        ledger.where(isnotnull("transaction_id")).groupBy("transaction_id").count()
    )
    duplicate_ids = materialize(id_counts.where("count > 1").select("transaction_id"))
    duplicates = skew_safe_join(ledger, duplicate_ids, ["transaction_id"], "left_semi")
    payload_stats = duplicates.groupBy(*ledger.drop("time_post").columns).agg(
        count("*").alias("ledger_rows"),
        count_distinct(struct("time_post")).alias("versions"),
        F.min("time_post").alias("first_post"),
        F.max("time_post").alias("last_post"),
    )
    kind_conditions = {"copy": F.sum("versions") == 1, "repost": count("*") == 1}
    return payload_stats.groupBy("transaction_id").agg(
        F.sum("ledger_rows").alias("ledger_rows"),
        F.sum("versions").alias("versions"),
        first_matching_label(kind_conditions, otherwise="conflict").alias("kind"),
        F.min("first_post").alias("first_post"),
        F.max("last_post").alias("last_post"),
    )


def profile_amount_signs(ledger: DataFrame, lookup: DataFrame) -> DataFrame:
    """Profile the signs of debit and credit amounts by month and transaction group."""
    amount = col("transaction_amount")
    month = truncate_to_month("transaction_date").alias("month")
    return (
        with_groups(ledger.where(is_debit() | is_credit()), lookup.distinct())
        .groupBy(month, "tran_group", "debit_credit_indicator")
        .agg(
            count_if(amount > 0).alias("positive_rows"),
            count_if(amount < 0).alias("negative_rows"),
            count_if(amount == 0).alias("zero_rows"),
            count_if(amount.isNull()).alias("null_rows"),
            sum_money(amount).alias("signed_amount"),
            sum_money(F.abs(amount)).alias("absolute_amount"),
        )
    )


def profile_posting_delays(ledger: DataFrame) -> DataFrame:
    """Count rows and accounts by month and posting delay, with the cumulative share of rows."""
    counts = (
        ledger.where(isnotnull("transaction_date") & isnotnull("time_post"))
        .groupBy(
            truncate_to_month("transaction_date").alias("month"),
            posting_delay_days().alias("delay_days"),
        )
        .agg(
            count("*").alias("ledger_rows"),
            count_distinct("account_id").alias("accounts"),
        )
    )
    month_window = Window.partitionBy("month")
    row_count = F.sum("ledger_rows")
    share = row_count.over(month_window.orderBy("delay_days")) / row_count.over(
        month_window
    )
    return counts.withColumn("cumulative_share", share)


def compute_stage_totals(portfolio: Portfolio) -> DataFrame:
    """Compute monthly row, account and amount totals at each stage of the historical job.

    Each stage has a known fan-out per ledger row, so one weighted pass covers all five stages.
    """
    is_qualifying = col("tran_group").isin(*HISTORICAL.qualifying_groups)
    lookup_counts = portfolio.lookup.groupBy(*CODE_COLUMNS).agg(
        count("*").alias("lookup_rows"), count_if(is_qualifying).alias("matches")
    )
    weights = {
        "plain": lit(1),
        "grouped": coalesce("lookup_rows", lit(1)),
        "qualifying": when(has_account_and_date(), col("matches")),
    }
    amount = col("transaction_amount")
    daily_totals = (
        null_safe_join(portfolio.ledger, lookup_counts, CODE_COLUMNS, "left")
        .groupBy(*DAY_KEY)
        .agg(
            *(total(weight).alias(f"{name}_rows") for name, weight in weights.items()),
            *(
                F.sum(multiply_amount(amount, w)).alias(f"{name}_amount")
                for name, w in weights.items()
            ),
        )
    )
    with_terms = with_account_terms(daily_totals, portfolio.accounts, HISTORICAL)
    anchored = with_anchors(with_terms, HISTORICAL, only=col("qualifying_rows") > 0)
    factor = col("factor")
    stages = {
        "ledger": ("plain", lit(1)),
        "with_accounts": ("plain", factor),
        "with_groups": ("grouped", factor),
        "qualifying": ("qualifying", factor),
        "first_week": ("qualifying", when(in_week(HISTORICAL), factor)),
    }
    stage_metrics = (
        struct(
            lit(stage).alias("stage"),
            F.sum(col(f"{weight}_rows") * multiplier).alias("rows"),
            sum_money(multiply_amount(col(f"{weight}_amount"), multiplier)).alias(
                "amount"
            ),
        )
        for stage, (weight, multiplier) in stages.items()
    )
    return (
        anchored.groupBy(
            "account_id", truncate_to_month("transaction_date").alias("month")
        )
        .agg(array(*stage_metrics).alias("stages"))
        .select("account_id", "month", inline("stages"))
        .where("rows > 0")
        .groupBy("stage", "month")
        .agg(
            F.sum("rows").alias("row_count"),
            count("account_id").alias("accounts"),
            sum_money("amount").alias("total_amount"),
        )
    )
