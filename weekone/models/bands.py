"""Monotonic binning of feature values by bad rate."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from weekone.models.evidence import outcome_counts
from weekone.operators.distributions import feature_values

# This is the only code that runs in Python workers. Pickle it by value so that the package
# does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Risk decreases with the time to first transaction and increases with every other feature.
DECREASING_RISK_FEATURES = ("days_to_ftran",)


def fit_monotone_bands(labelled: DataFrame) -> DataFrame:
    """Fit an isotonic regression of the bad rate on each feature and return its bands of values.

    Adjacent violators can be pooled in any order with the same result, so each range partition
    is pooled independently and a second pass merges the few remaining bands.
    """
    blocks = outcome_counts(feature_values(labelled, "went_bad"), ["feature"]).select(
        "feature",
        col("value").alias("low_value"),
        col("value").alias("high_value"),
        "accounts",
        col("bad").alias("bad_accounts"),
    )
    sort_cols = ["feature", "low_value"]

    def pool_partitions(partitioned: DataFrame) -> DataFrame:
        return partitioned.sortWithinPartitions(sort_cols).mapInArrow(
            _pool_adjacent_violators, blocks.schema
        )

    bands = pool_partitions(
        pool_partitions(blocks.repartitionByRange(*sort_cols)).repartition("feature")
    )
    band_number = row_number().over(Window.partitionBy("feature").orderBy("low_value"))
    bad_rate = col("bad_accounts") / col("accounts")
    return bands.select(
        "feature",
        band_number.alias("band_number"),
        *blocks.columns[1:],
        bad_rate.alias("bad_rate")
    )


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted blocks until each feature's bad rate is strictly monotonic in its expected direction."""
    bands, schema = [], None
    for batch in batches:
        schema = batch.schema
        for feature, low, high, accounts, bad in zip(*batch.to_pydict().values()):
            while bands and _must_pool(bands[-1], feature, accounts, bad):
                _, low, _, prev_accounts, prev_bad = bands.pop()
                accounts = accounts + prev_accounts
                bad = bad + prev_bad
            bands.append((feature, low, high, accounts, bad))
    if bands:
        yield pa.record_batch([list(column) for column in zip(*bands)], schema=schema)


def _must_pool(prev_band: tuple, feature: str, accounts: int, bad: int) -> bool:
    """Check for a monotonicity violation, cross-multiplying integer counts to detect ties exactly."""
    prev_feature, _, _, prev_accounts, prev_bad = prev_band
    cross_diff = bad * prev_accounts - prev_bad * accounts
    return feature == prev_feature and (
        cross_diff >= 0 if feature in DECREASING_RISK_FEATURES else cross_diff <= 0
    )
