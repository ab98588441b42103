"""Backfill after outages. Each daily run that never succeeded leaves a day's accounts missing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from weekone.functions.dates import date_range
from weekone.plans import daily
from weekone.rules import DAILY
from weekone.schemas import FEATURES, RUN_LOG
from weekone.sources.columns import create_literal_df
from weekone.sources.inputs import Inputs, read_table
from weekone.sources.tables import Table


def catch_up(
    spark: SparkSession,
    inputs: Inputs,
    run_log: str,
    own_log: str,
    target: str,
    first_run: date,
    last_run: date,
) -> DataFrame:
    """Backfill every date without a successful run, and log those dates as succeeded.

    The scheduler's log is read-only; ``own_log`` is this job's copy of it. Backfilled dates are
    also committed to the table metadata atomically with their rows, so a restart between the table
    write and the log write only updates the log. Returns the appended rows with their run dates.
    """
    target_table = Table(spark, target, FEATURES)
    log_table = Table(spark, own_log, RUN_LOG)
    scheduler_log_df = read_table(spark, run_log, RUN_LOG)
    attempts_df = scheduler_log_df.unionByName(
        log_table.read().join(scheduler_log_df, "run_id", "left_anti")
    )

    missed_dates = find_missed_dates(attempts_df, first_run, last_run)
    backfilled_dates = target_table.noted("caught_up", [])
    pending_dates = [day for day in missed_dates if str(day) not in backfilled_dates]
    appended_df = create_literal_df(spark, [], FEATURES)
    if pending_dates:
        features_df = daily.replay_dates(
            inputs.read(spark, DAILY.lookback(pending_dates[0], pending_dates[-1])),
            pending_dates,
        )
        appended_df = target_table.append(
            features_df, {"caught_up": [*backfilled_dates, *map(str, pending_dates)]}
        )
    if missed_dates:
        log_table.replace(
            attempts_df.unionByName(_build_success_log_rows(attempts_df, missed_dates))
        )
    return appended_df.select(daily.run_date_column(), *FEATURES.names)


def find_missed_dates(
    attempts_df: DataFrame, first_run: date, last_run: date
) -> list[date]:
    """Return the dates in the range that have no successful attempt."""
    successes_df = attempts_df.where(
        col("succeeded") & col("run_date").between(first_run, last_run)
    )
    successful_dates = {
        row.run_date for row in successes_df.select("run_date").distinct().collect()
    }
    return [
        day for day in date_range(first_run, last_run) if day not in successful_dates
    ]


def _build_success_log_rows(attempts_df: DataFrame, run_dates: list[date]) -> DataFrame:
    """Build success log rows, using descending negative IDs to avoid scheduler ID collisions."""
    min_run_id = min(attempts_df.agg(F.min("run_id")).first()[0] or 0, 0)
    rows = [(min_run_id - offset, day, True) for offset, day in enumerate(run_dates, 1)]
    return create_literal_df(attempts_df.sparkSession, rows, RUN_LOG)
