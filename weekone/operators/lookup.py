"""Classify ledger rows by their three transaction codes, using null-safe lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_distinct, count_if

from weekone.functions.measures import has_account_and_date
from weekone.operators.joins import fits_broadcast, null_safe_join
from weekone.rules import CASH_ADVANCES, PURCHASES, Rules
from weekone.schemas import CODE_COLUMNS, LOOKUP


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Mark the lookup for broadcast if it fits, checking its size once for all downstream joins.

    A broadcast lookup is coalesced to one partition so that grouping it needs no shuffle.
    A larger one is shuffled, and adaptive query execution handles skewed codes.
    """
    return broadcast(lookup.coalesce(1)) if fits_broadcast(lookup) else lookup


def with_groups(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join ``tran_group``, giving one row per lookup match or a null group if unmatched."""
    return null_safe_join(df, lookup.select(LOOKUP.names), CODE_COLUMNS, "left")


def filter_by_groups(
    df: DataFrame, lookup: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Filter to rows whose codes map to any of ``groups``. The semi join avoids fan-out."""
    filtered_lookup = lookup.where(col("tran_group").isin(*groups))
    return null_safe_join(df, filtered_lookup, CODE_COLUMNS, "left_semi")


def code_matches(lookup: DataFrame, rules: Rules) -> DataFrame:
    """Count the lookup rows and distinct groups for each qualifying code triple."""
    group = col("tran_group")
    return (
        lookup.where(group.isin(*rules.qualifying_groups))
        .groupBy(*CODE_COLUMNS)
        .agg(
            count("*").alias("matches"),
            count_distinct(group).alias("matched_groups"),
            count_if(group == PURCHASES).alias("purchase_matches"),
            count_if(group == CASH_ADVANCES).alias("cash_matches"),
        )
    )


def filter_card_activity(
    ledger: DataFrame, lookup: DataFrame, rules: Rules
) -> DataFrame:
    """Filter to card activity: rows with an account, a date and a qualifying group."""
    return filter_by_groups(
        ledger.where(has_account_and_date()), lookup, rules.qualifying_groups
    )


def qualifying_rows(ledger: DataFrame, lookup: DataFrame, rules: Rules) -> DataFrame:
    """Return the :func:`filter_card_activity` rows with the counts from :func:`code_matches`."""
    valid_rows = ledger.where(has_account_and_date())
    return null_safe_join(
        valid_rows, code_matches(lookup, rules), CODE_COLUMNS, "inner"
    )
