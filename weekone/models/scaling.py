"""Signed-log transformation and standardization of the six features, shared by the models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when

from weekone.functions.numbers import signed_log
from weekone.schemas import MODEL_INPUTS


def signed_log_features() -> list[Column]:
    """Apply a signed log to the six features, so that pooled accounts do not dominate a fit."""
    return [signed_log(col(name)) for name in MODEL_INPUTS]


@dataclass(frozen=True)
class Scaling:
    """Mean and population standard deviation of each feature's signed logarithm.

    A deviation of 0 marks a constant feature, whose standardized value is 0 for every account.
    """

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, features: DataFrame) -> "Scaling | None":
        """Fit the scaling to ``features``, or return None if there are no rows."""
        return cls.of(*features.agg(*cls.aggregates()).first())

    @staticmethod
    def aggregates() -> tuple[Column, Column]:
        """Return the mean and standard deviation aggregates, for combining with others in one pass."""
        log_features = signed_log_features()
        # Comparing min and max detects a constant exactly; its computed stddev might not be exactly 0.
        stddevs = (
            when(F.min(x) < F.max(x), stddev_pop(x)).otherwise(0.0)
            for x in log_features
        )
        return array(*map(avg, log_features)), array(*stddevs)

    @classmethod
    def of(
        cls, means: Sequence[float | None], deviations: Sequence[float]
    ) -> "Scaling | None":
        """Build a scaling from the results of :meth:`aggregates`, or return None for empty input."""
        return None if means[0] is None else cls(tuple(means), tuple(deviations))

    def coordinates(self) -> list[Column]:
        """Return the six standardized feature columns."""
        return [
            (value - mean) / deviation if deviation else lit(0.0)
            for value, mean, deviation in zip(
                signed_log_features(), self.means, self.deviations
            )
        ]

    def vector(self) -> Column:
        """Assemble the standardized values into the ``features`` vector for Spark ML estimators."""
        return array_to_vector(array(*self.coordinates())).alias("features")
