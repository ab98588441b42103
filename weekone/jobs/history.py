"""Version history of the historical features (SCD Type 2) for point-in-time queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from weekone.plans.versions import FEATURE_VERSIONS, build_feature_versions
from weekone.schemas import FEATURES
from weekone.sources.inputs import Inputs
from weekone.sources.tables import DatedTable

_RUN_DATES_KEY = "run_dates"


def store_history(
    spark: SparkSession, inputs: Inputs, target: str, first_run: date, last_run: date
) -> DataFrame:
    """Store every version of the historical features over a range of run dates."""
    versions_df = build_feature_versions(inputs.read(spark), first_run, last_run)
    rebalanced_df = versions_df.hint("rebalance", "valid_from")
    return _get_history_table(spark, target).replace(
        rebalanced_df, {_RUN_DATES_KEY: [str(first_run), str(last_run)]}
    )


def features_as_of(spark: SparkSession, table: str, run_date: date) -> DataFrame:
    """Read the historical features as of a run date from a history table."""
    history_table = _get_history_table(spark, table)
    run_range = [
        date.fromisoformat(day) for day in history_table.noted(_RUN_DATES_KEY, ())
    ]
    if not run_range or not run_range[0] <= run_date <= run_range[1]:
        raise ValueError(f"no history at {table} covers {run_date}")
    versions_df = history_table.read((run_range[0], run_date))
    return versions_df.where(isnull("valid_to") | (col("valid_to") > run_date)).select(
        FEATURES.names
    )


def _get_history_table(spark: SparkSession, location: str) -> DatedTable:
    return DatedTable(spark, location, FEATURE_VERSIONS, "valid_from")
