"""Unsupervised multivariate outlier detection on the six account features."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, greatest, lit, sqrt, struct

from weekone.models.scaling import Scaling
from weekone.operators.ranks import with_row_numbers
from weekone.schemas import FEATURES, MODEL_INPUTS
from weekone.scratch import materialize

# Added to the covariance diagonal to keep the matrix invertible when features are nearly collinear.
RIDGE = 0.01


def rank_outliers(features: DataFrame) -> DataFrame:
    """Rank feature rows by their Mahalanobis distance from the mean.

    The distance accounts for correlation, so it also detects unusual combinations of values,
    such as a small purchase that uses up a whole limit. ``unusual_rank`` is 1 for the farthest
    account, ``unusual_score`` is the distance, and ``main_feature`` is its largest contributor.
    """
    features = materialize(features)
    zeros = (0.0,) * len(MODEL_INPUTS)
    scaling = Scaling.fit(features) or Scaling(zeros, zeros)
    scaled_names = [f"{name}_scaled" for name in MODEL_INPUTS]
    scaled = features.withColumns(dict(zip(scaled_names, scaling.coordinates())))

    mean_products = scaled.selectExpr(
        *(f"coalesce(avg({a} * {b}), 0)" for a in scaled_names for b in scaled_names)
    )
    covariance = np.reshape(
        mean_products.first(), (len(scaled_names), len(scaled_names))
    )
    precision = np.linalg.inv(covariance + RIDGE * np.eye(len(scaled_names))).tolist()
    scaled_cols = [col(name) for name in scaled_names]
    contributions = [
        value * sum(other * weight for other, weight in zip(scaled_cols, weights))
        for value, weights in zip(scaled_cols, precision)
    ]
    top_contributor = greatest(
        *(
            struct(c.alias("part"), lit(name).alias("name"))
            for c, name in zip(contributions, MODEL_INPUTS)
        )
    )
    scored = scaled.select(
        *FEATURES.names,
        sqrt(greatest(sum(contributions), lit(0.0))).alias("unusual_score"),
        top_contributor["name"].alias("main_feature"),
    )
    return with_row_numbers(scored, [desc("unusual_score"), "account_id"]).select(
        "account_id",
        col("position").alias("unusual_rank"),
        "unusual_score",
        "main_feature",
        *FEATURES.names[1:],
    )
