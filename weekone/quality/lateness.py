"""Measure the impact of late postings on daily features and the benefit of delaying runs.

A row is *served* if it was computed from the postings available at run time, and *final*
if it was computed from the complete ledger.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from weekone.functions.labels import first_matching_label
from weekone.operators.weeks import week_features
from weekone.plans import daily
from weekone.portfolio import Portfolio
from weekone.rules import DAILY
from weekone.schemas import MODEL_INPUTS
from weekone.sources.columns import create_single_column_df

RUN_DELAY_DAYS = (0, 1, 2, 3, 7, 14, 30)
STATUSES = ("correct", "changed", "missed", "withdrawn")


def find_late_posting_errors(
    portfolio: Portfolio, first_run: date, last_run: date
) -> DataFrame:
    """Return daily feature rows whose served values differ from their final values."""
    comparison = _compare_served_to_final(portfolio, first_run, last_run, [0])
    return comparison.where("status != 'correct'").select(
        "account_id",
        "seventh_tran_date",
        "status",
        col("served.fwamtprch").alias("served_fwamtprch"),
        col("final.fwamtprch").alias("final_fwamtprch"),
        col("served.fwnumthigh").alias("served_fwnumthigh"),
        col("final.fwnumthigh").alias("final_fwnumthigh"),
    )


def summarize_errors_by_delay(
    portfolio: Portfolio,
    first_run: date,
    last_run: date,
    waits: Sequence[int] = RUN_DELAY_DAYS,
) -> DataFrame:
    """Return row counts by status and the share of correct rows for each run delay, in days."""
    if min(waits, default=-1) < 0:
        raise ValueError("waits must be zero or more days")
    waits = sorted(set(waits))
    waits_df = create_single_column_df(
        portfolio.ledger.sparkSession, "wait_days", waits
    )
    counts = {name: count_if(col("status") == name) for name in STATUSES}
    return (
        _compare_served_to_final(portfolio, first_run, last_run, waits)
        .unionByName(waits_df, allowMissingColumns=True)
        .groupBy("wait_days")
        .agg(
            *(count.alias(f"{name}_rows") for name, count in counts.items()),
            try_divide(counts["correct"], F.count("status")).alias("correct_share"),
        )
        .orderBy("wait_days")
    )


def _compare_served_to_final(
    portfolio: Portfolio, first_run: date, last_run: date, waits: Sequence[int]
) -> DataFrame:
    """Return ``served`` and ``final`` structs and their ``status`` per account, week and delay.

    The status is null when the week is missing from both sides.
    """
    run_args = first_run, last_run, DAILY
    week_starts = daily.find_point_in_time_week_starts(
        portfolio, *run_args, waits
    ).unionByName(
        daily.find_week_starts(portfolio, *run_args), allowMissingColumns=True
    )
    is_final = isnull("wait_days")
    daily_totals = daily.get_week_daily_totals(
        portfolio, week_starts, *run_args, longest_wait=max(waits)
    )
    features = week_features(
        daily_totals.where(is_final | daily.is_posted_before_run(DAILY)),
        DAILY,
        ["wait_days"],
    )

    def get_features_where(condition: Column) -> Column:
        return F.max(when(condition, struct(*MODEL_INPUTS)))

    def build_served_struct(wait_days: int) -> Column:
        values = get_features_where(col("wait_days") == wait_days)
        return struct(lit(wait_days).alias("wait_days"), values.alias("served"))

    served, final = col("served"), col("final")
    conditions = served == final, served != final, final.isNotNull(), served.isNotNull()
    return (
        features.groupBy("account_id", "seventh_tran_date")
        .agg(
            get_features_where(is_final).alias("final"),
            array(*map(build_served_struct, waits)).alias("all"),
        )
        .select("account_id", "seventh_tran_date", "final", inline("all"))
        .withColumn("status", first_matching_label(dict(zip(STATUSES, conditions))))
    )
