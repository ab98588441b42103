"""Data quality checks for the account table and code lookup, with affected ledger row counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from weekone.functions.labels import first_matching_label
from weekone.functions.numbers import sum_money, total
from weekone.operators.accounts import account_profiles
from weekone.schemas import CODE_COLUMNS


def find_account_issues(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return accounts with missing, duplicate or invalid data, each with its most severe issue."""
    ledger_counts = (
        ledger.where(isnotnull("account_id"))
        .groupBy("account_id")
        .agg(count("*").alias("ledger_rows"))
    )
    issue = first_matching_label(
        {
            "missing": col("account_rows") == 0,
            "conflicting": col("versions") > 1,
            "repeated": col("account_rows") > 1,
            "no_open_date": isnull("first_open"),
            "no_positive_limit": isnull("max_limit") | (col("max_limit") <= 0),
        }
    )
    count_cols = ["account_rows", "ledger_rows"]
    return (
        account_profiles(accounts)
        .join(ledger_counts, "account_id", "full")
        .fillna(0, count_cols)
        .select(
            "account_id",
            issue.alias("issue"),
            *count_cols,
            "first_open",
            "last_open",
            "max_limit"
        )
        .where(isnotnull("issue"))
    )


def compute_code_coverage(ledger: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the lookup status and ledger totals for each code combination in either table."""
    ledger_totals = ledger.groupBy(*CODE_COLUMNS).agg(
        count("*").alias("ledger_rows"),
        F.sum("transaction_amount").alias("total_amount"),
    )
    lookup_counts = lookup.groupBy(*CODE_COLUMNS, "tran_group").agg(
        count("*").alias("lookup_rows")
    )
    status = first_matching_label(
        {
            "unmatched": col("lookup_rows") == 0,
            "ambiguous": col("group_count") > 1,
            "repeated": col("lookup_rows") > 1,
            "unused": col("ledger_rows") == 0,
        },
        otherwise="ok",
    )
    return (
        ledger_totals.unionByName(lookup_counts, allowMissingColumns=True)
        .groupBy(*CODE_COLUMNS)
        .agg(
            total("ledger_rows").alias("ledger_rows"),
            sum_money("total_amount").alias("total_amount"),
            total("lookup_rows").alias("lookup_rows"),
            count("lookup_rows").alias("group_count"),
        )
        .withColumn("status", status)
    )
