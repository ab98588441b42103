"""Upsert daily runs into a feature table with one current row per account.

Each row records the date of the run that produced it and the latest date takes precedence, so
daily runs are idempotent and can be merged in any order.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, StringType

from weekone.jobs.features import runs_as_posted
from weekone.plans import historical
from weekone.rules import DAILY
from weekone.schemas import FEATURES, build_schema
from weekone.sources.inputs import Inputs
from weekone.sources.tables import KeyedTable

CURRENT_FEATURES_SCHEMA = build_schema(
    *FEATURES, source=StringType(), run_date=DateType()
)


def get_current_features_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table written by :func:`backfill` and :func:`merge_daily`."""
    return KeyedTable(spark, location, CURRENT_FEATURES_SCHEMA, precedence="run_date")


def backfill(spark: SparkSession, inputs: Inputs, target: str, run_date: date) -> None:
    """Backfill the current features table from the history posted before the run date."""
    features_df = historical.features(inputs.read(spark).known_before(run_date))
    get_current_features_table(spark, target).merge(
        _add_run_metadata(features_df, "historical", run_date)
    )


def merge_daily(
    spark: SparkSession, inputs: Inputs, target: str, run_dates: Sequence[date]
) -> None:
    """Upsert daily runs into the current features table, one at a time."""
    portfolio = inputs.read(spark, DAILY.lookback(min(run_dates), max(run_dates)))
    table = get_current_features_table(spark, target)
    for run_date, features_df in runs_as_posted(portfolio, run_dates):
        table.merge(_add_run_metadata(features_df, "daily", run_date))


def _add_run_metadata(df: DataFrame, source: str, run_date: date) -> DataFrame:
    return df.withColumns({"source": lit(source), "run_date": lit(run_date)})
