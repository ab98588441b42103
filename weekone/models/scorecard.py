"""A logistic scorecard on the six features: fitting, persistence and scoring."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from weekone.models.scaling import Scaling, signed_log_features
from weekone.parallel import fit_in_parallel
from weekone.schemas import MODEL_INPUTS, build_schema
from weekone.sources.columns import create_literal_df
from weekone.sources.tables import Table

log = logging.getLogger(__name__)

PENALTY = 0.005
CANDIDATE_PENALTIES = (0.0005, 0.005, 0.05)
MAX_STEPS = 200

# A fit has converged when no gradient component exceeds this in absolute value.
GRADIENT_TOLERANCE = 1e-6

SCORECARD_TERMS_SCHEMA = build_schema(
    term=StringType(),
    weight=DoubleType(),
    mean=DoubleType(),
    deviation=DoubleType(),
    penalty=DoubleType(),
    training_accounts=LongType(),
    training_bad=LongType(),
)


class ConvergenceError(RuntimeError):
    """Raised when a model fit fails to converge."""


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression of ``went_bad`` on the scaled features."""

    scaling: Scaling
    weights: tuple[float, ...]
    intercept: float
    penalty: float
    training_accounts: int = 0
    training_bad: int = 0

    def log_coefficients(self) -> list[float]:
        """Return the intercept and slopes on the unscaled signed-log features, for :func:`bad_probability`."""
        slopes = [
            w / d if d else 0.0 for w, d in zip(self.weights, self.scaling.deviations)
        ]
        return [
            self.intercept - sum(s * m for s, m in zip(slopes, self.scaling.means)),
            *slopes,
        ]

    def p_bad(self) -> Column:
        """Return the predicted probability of going bad."""
        return bad_probability(self.log_coefficients())

    def log_odds(self) -> Column:
        """Return the predicted log-odds of going bad."""
        return _log_odds(self.log_coefficients())

    def odds_factors(self) -> list[Column]:
        """Return each feature's odds multiplier, relative to the training mean."""
        return [
            exp(w * value) for w, value in zip(self.weights, self.scaling.coordinates())
        ]

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the scorecard as a table of seven terms, overwriting any existing one."""
        terms = [
            ("intercept", self.intercept, None, None),
            *zip(
                MODEL_INPUTS, self.weights, self.scaling.means, self.scaling.deviations
            ),
        ]
        rows = [
            (*term, self.penalty, self.training_accounts, self.training_bad)
            for term in terms
        ]
        Table(spark, location, SCORECARD_TERMS_SCHEMA).replace(
            create_literal_df(spark, rows, SCORECARD_TERMS_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Scorecard":
        """Load the scorecard last saved at ``location``; it reproduces the original scores exactly."""
        terms_df = Table(spark, location, SCORECARD_TERMS_SCHEMA).read()
        terms = {row.term: row for row in terms_df.take(len(MODEL_INPUTS) + 1)}
        if not terms:
            raise FileNotFoundError(f"there is no scorecard at {location}")
        feature_terms = [terms[name] for name in MODEL_INPUTS]
        intercept_term = terms["intercept"]
        scaling = Scaling(
            tuple(t.mean for t in feature_terms),
            tuple(t.deviation for t in feature_terms),
        )
        weights = tuple(term.weight for term in feature_terms)
        training_counts = intercept_term.training_accounts, intercept_term.training_bad
        return cls(
            scaling,
            weights,
            intercept_term.weight,
            intercept_term.penalty,
            *training_counts,
        )


# A placeholder scorecard that predicts a probability of 0.5 for every account.
EMPTY_SCORECARD = Scorecard(
    Scaling(*[(0.0,) * len(MODEL_INPUTS)] * 2), (0.0,) * len(MODEL_INPUTS), 0.0, 0.0
)


def bad_probability(coefficients: Sequence[float] | Column) -> Column:
    """Compute the probability of going bad from an intercept and one slope per signed-log feature."""
    return (1 / (1 + exp(-_log_odds(coefficients)))).alias("p_bad")


def _log_odds(coefficients: Sequence[float] | Column) -> Column:
    terms = (
        value * coefficients[i] for i, value in enumerate(signed_log_features(), 1)
    )
    return sum(terms, coefficients[0])


def fit(
    training: DataFrame, penalty: float = PENALTY, max_steps: int = MAX_STEPS
) -> Scorecard | None:
    """Minimize the mean log loss plus ``penalty`` times the sum of the squared weights.

    ``training`` holds labelled feature rows. Returns None unless it contains both classes.
    """
    return _fit_best(training, [penalty], max_steps)


def fit_tuned(training: DataFrame) -> Scorecard | None:
    """Like :func:`fit`, but select the penalty with the lowest estimated out-of-sample loss.

    The estimate uses the Akaike information criterion, which needs no holdout and suits any data size.
    """
    return _fit_best(training, CANDIDATE_PENALTIES, MAX_STEPS)


def log_loss(p_bad: Column) -> Column:
    """Return the per-row negative log-likelihood of ``went_bad`` given ``p_bad``."""
    likelihood = when(col("went_bad"), p_bad).otherwise(1 - p_bad)
    return -F.log(greatest(likelihood, lit(1e-15)))


def _fit_best(
    training: DataFrame, penalties: Sequence[float], max_steps: int
) -> Scorecard | None:
    account_count, bad_count, *scaling_stats = training.agg(
        count("*"), count_if("went_bad"), *Scaling.aggregates()
    ).first()
    if bad_count in (0, account_count):
        log.warning(
            "no model: %d of the %d training accounts went bad",
            bad_count,
            account_count,
        )
        return None
    fit_with_penalty = partial(_solve, training, Scaling.of(*scaling_stats), max_steps)
    card, *other_cards = fit_in_parallel(
        training.sparkSession, fit_with_penalty, penalties
    )
    if other_cards:
        card = min([card, *other_cards], key=partial(_expected_loss, training))
    _require_convergence(card, training)
    return replace(card, training_accounts=account_count, training_bad=bad_count)


def _expected_loss(training: DataFrame, card: Scorecard) -> float:
    """Estimate out-of-sample loss as the mean training loss plus effective degrees of freedom per row."""
    inputs = array(lit(1.0), *card.scaling.coordinates()).alias("x")
    term_count = len(MODEL_INPUTS) + 1
    index_pairs = map(sorted, np.ndindex(term_count, term_count))
    hessian_exprs = (
        f"avg(p_bad * (1 - p_bad) * x[{row}] * x[{column}])"
        for row, column in index_pairs
    )
    loss, row_count, hessian = (
        training.select("went_bad", inputs, card.p_bad())
        .agg(
            avg(log_loss(col("p_bad"))),
            count("*"),
            expr(f"array({', '.join(hessian_exprs)})"),
        )
        .first()
    )
    hessian = np.reshape(hessian, (term_count, term_count))
    ridge = np.diag([0, *[2 * card.penalty] * len(MODEL_INPUTS)])
    return loss + np.trace(np.linalg.solve(hessian + ridge, hessian)) / row_count


def _solve(
    training: DataFrame, scaling: Scaling, max_steps: int, penalty: float
) -> Scorecard:
    # Spark halves the L2 term, so double the penalty. Disable its standardization, which would rescale it.
    estimator = LogisticRegression(
        regParam=2 * penalty,
        standardization=False,
        tol=GRADIENT_TOLERANCE / 10,
        maxIter=max_steps,
    )
    model = estimator.fit(
        training.select(scaling.vector(), col("went_bad").cast("double").alias("label"))
    )
    weights = tuple(model.coefficients.toArray().tolist())
    return Scorecard(scaling, weights, model.intercept, penalty)


def _require_convergence(card: Scorecard, training: DataFrame) -> None:
    """Verify convergence from the gradient, since the optimizer also stops when it stalls."""
    residuals = training.withColumn(
        "error", card.p_bad() - col("went_bad").cast("double")
    )
    residual = col("error")
    intercept_grad, *weight_grads = residuals.agg(
        avg(residual), *(avg(residual * value) for value in card.scaling.coordinates())
    ).first()
    gradient = [
        intercept_grad,
        *(g + 2 * card.penalty * w for g, w in zip(weight_grads, card.weights)),
    ]
    if not all(abs(component) <= GRADIENT_TOLERANCE for component in gradient):
        raise ConvergenceError(f"the scorecard's gradient is still {gradient}")
