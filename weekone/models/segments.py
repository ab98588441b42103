"""Account segmentation using k-means on scaled first-week features."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    element_at,
    expr,
    greatest,
    lit,
    max_by,
    sqrt,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType

from weekone.models.scaling import Scaling
from weekone.models.scorecard import ConvergenceError
from weekone.parallel import fit_in_parallel
from weekone.plans import daily, historical
from weekone.rules import DAILY
from weekone.schemas import HISTORY_LEDGER, MODEL_INPUTS, build_schema
from weekone.scratch import materialize
from weekone.sources.columns import create_literal_df
from weekone.sources.inputs import Inputs
from weekone.sources.tables import Table

Centres = Sequence[Sequence[float]]

RESTARTS = 4
MAX_STEPS = 100

# Clustering has converged when at most this fraction of accounts would change segment.
REASSIGNMENT_TOLERANCE = 0.01

SEGMENTS_SCHEMA = build_schema(
    segment=IntegerType(),
    accounts=LongType(),
    centre=ArrayType(DoubleType()),
    feature_means=ArrayType(DoubleType()),
    feature_deviations=ArrayType(DoubleType()),
)


@dataclass(frozen=True)
class Segments:
    """A fitted segmentation model: the feature scaling and each segment's centre and size."""

    scaling: Scaling
    centres: Centres
    sizes: Sequence[int]

    def assign(self, features: DataFrame) -> DataFrame:
        """Return each account's nearest segment and its distance from that segment's centre."""
        return _assign_segments(
            _scale_features(features, self.scaling), self.centres, self.centres
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Write one row per segment to ``location``, overwriting any existing model."""
        rows = [
            (segment_id, size, centre, self.scaling.means, self.scaling.deviations)
            for segment_id, (size, centre) in enumerate(
                zip(self.sizes, self.centres), 1
            )
        ]
        Table(spark, location, SEGMENTS_SCHEMA).replace(
            create_literal_df(spark, rows, SEGMENTS_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Segments":
        """Load the model most recently saved to ``location``."""
        rows = sorted(Table(spark, location, SEGMENTS_SCHEMA).read().collect())
        if not rows:
            raise FileNotFoundError(f"there are no segments at {location}")
        scaling = Scaling(
            tuple(rows[0].feature_means), tuple(rows[0].feature_deviations)
        )
        return cls(
            scaling, [row.centre for row in rows], [row.accounts for row in rows]
        )


def fit_segments(
    spark: SparkSession, inputs: Inputs, model: str, count: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster all accounts on their historical features and save the model."""
    features = historical.features(inputs.read(spark, columns=HISTORY_LEDGER))
    return segment_accounts(features, model, count, seed)


def assign_daily(
    spark: SparkSession, inputs: Inputs, model: str, run_date: date
) -> DataFrame:
    """Assign a daily run's accounts to the saved segments."""
    features = daily.features(inputs.read(spark, DAILY.lookback(run_date)), run_date)
    return Segments.load(spark, model).assign(features)


def segment_accounts(
    features: DataFrame, model: str, count: int = 5, seed: int = 0
) -> DataFrame:
    """Fit ``count`` segments, save them to ``model`` and return each account's assignment."""
    features = materialize(features)
    spark = features.sparkSession
    scaling = Scaling.fit(features)
    if scaling is None:
        return features.selectExpr("account_id", "1 AS segment", "0D AS distance")
    points = _scale_features(features, scaling)
    centres, clusters = _refine_centres(
        points, _init_centres(features, scaling, count, seed), count
    )
    segments = Segments(
        scaling, [c.mean for c in clusters], [c.accounts for c in clusters]
    )
    segments.save(spark, model)
    return _assign_segments(points, centres, segments.centres)


def _init_centres(
    features: DataFrame, scaling: Scaling, count: int, seed: int
) -> Centres:
    """Return the lowest-cost centres of several k-means restarts, to avoid poor local optima."""
    distinct_count = features.select(*MODEL_INPUTS).distinct().limit(count).count()
    # With one segment, or fewer distinct points than segments, refinement alone finds the centres.
    if count == 1 or distinct_count < count:
        return [[0.0] * len(MODEL_INPUTS)]
    vectors = features.select(scaling.vector())

    def fit_kmeans(restart: int) -> tuple[float, Centres]:
        model = KMeans(k=count, seed=seed + restart, initSteps=4, tol=1e-3).fit(vectors)
        return model.summary.trainingCost, sorted(
            c.tolist() for c in model.clusterCenters()
        )

    return min(fit_in_parallel(features.sparkSession, fit_kmeans, range(RESTARTS)))[1]


def _refine_centres(
    points: DataFrame, centres: Centres, count: int
) -> tuple[Centres, list[Row]]:
    """Run Lloyd iterations until convergence, reseeding empty clusters with the farthest point.

    Returns the centres used for assignment, and the size and exact mean of each cluster.
    """
    for _ in range(MAX_STEPS):
        clusters = _summarize_segments(points, centres)
        means = [cluster.mean for cluster in clusters]
        if len(clusters) < count and any(cluster.varied for cluster in clusters):
            farthest_point = max_by(
                array(*MODEL_INPUTS), _nearest_centre(means)["squared"]
            )
            means.append(points.agg(farthest_point).first()[0])
        elif len(clusters) == len(centres):
            is_reassigned = (
                _nearest_centre(centres)["segment"] != _nearest_centre(means)["segment"]
            )
            if (
                points.agg(avg(is_reassigned.cast("double"))).first()[0]
                <= REASSIGNMENT_TOLERANCE
            ):
                return centres, clusters
        centres = means
    raise ConvergenceError(f"the segments have not settled after {MAX_STEPS} steps")


def _summarize_segments(points: DataFrame, centres: Centres) -> list[Row]:
    cluster_stats = points.groupBy(
        _nearest_centre(centres)["segment"].alias("segment")
    ).agg(
        F.count("*").alias("accounts"),
        array(*map(avg, MODEL_INPUTS)).alias("mean"),
        greatest(*(F.min(name) < F.max(name) for name in MODEL_INPUTS)).alias("varied"),
    )
    return sorted(cluster_stats.collect())


def _scale_features(features: DataFrame, scaling: Scaling) -> DataFrame:
    return features.select("account_id", *scaling.coordinates()).toDF(
        "account_id", *MODEL_INPUTS
    )


def _squared_distance(centre: Sequence[float]) -> Column:
    return expr(
        " + ".join(f"pow({name} - {x!r}D, 2)" for name, x in zip(MODEL_INPUTS, centre))
    )


def _nearest_centre(centres: Centres) -> Column:
    candidates = (
        struct(
            _squared_distance(centre).alias("squared"), lit(segment_id).alias("segment")
        )
        for segment_id, centre in enumerate(centres, 1)
    )
    return array_min(array(*candidates))


def _assign_segments(points: DataFrame, centres: Centres, means: Centres) -> DataFrame:
    squared_distance = element_at(array(*map(_squared_distance, means)), col("segment"))
    return points.withColumn("segment", _nearest_centre(centres)["segment"]).select(
        "account_id", "segment", sqrt(squared_distance).alias("distance")
    )
