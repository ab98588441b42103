"""Feature ablation: cross-validate the scorecard with all features, and with each one left out.

This requires seven fits per fold. Their Newton iterations are batched, so the data is scanned about
six times in total, and each pass collects only the loss, gradient and Hessian of each fit.
"""

from dataclasses import dataclass, field
from math import inf, log

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_divide,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType

from weekone.models.scaling import Scaling, signed_log_features
from weekone.models.scorecard import PENALTY, ConvergenceError
from weekone.schemas import MODEL_INPUTS, build_schema
from weekone.scratch import materialize
from weekone.sources.columns import create_literal_df

ALL_FEATURES = "none"
MAX_STEPS = 50

# A fit has converged when no gradient component exceeds this in absolute value.
GRADIENT_TOLERANCE = 1e-10

ABLATION_SCHEMA = build_schema(
    fold=IntegerType(),
    left_out=StringType(),
    training_accounts=LongType(),
    test_accounts=LongType(),
    training_loss=DoubleType(),
    test_loss=DoubleType(),
    loss_ratio=DoubleType(),
)

_TERMS = ("intercept", *MODEL_INPUTS)
_TRIALS_SCHEMA = build_schema(
    fold=IntegerType(), left_out=StringType(), weights=ArrayType(DoubleType())
)
_UPPER_TRIANGLE = np.triu_indices(len(_TERMS))


@dataclass
class _NewtonSolver:
    """Damped Newton solver over the terms in the ``free`` mask; ``weights`` is the next trial point."""

    penalty: float
    free: np.ndarray
    weights: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(len(_TERMS)))
    objective: float = inf
    losses: tuple[float, float] | None = None

    def learn(self, training_metrics: Row, test_metrics: Row) -> None:
        """Take a Newton step, backtrack if the objective rose, or set ``losses`` on convergence."""
        ridge = np.array([0, *[2 * self.penalty] * len(MODEL_INPUTS)])
        objective = training_metrics.loss + ridge @ self.weights**2 / 2
        gradient = (training_metrics.gradient + ridge * self.weights)[self.free]
        if np.abs(gradient).max() <= GRADIENT_TOLERANCE:
            self.losses = training_metrics.loss, test_metrics.loss
        elif objective > self.objective + GRADIENT_TOLERANCE:
            self.step /= 2
            self.weights -= self.step
        else:
            hessian = np.zeros((len(_TERMS), len(_TERMS)))
            hessian[_UPPER_TRIANGLE] = hessian.T[_UPPER_TRIANGLE] = (
                training_metrics.curvature
            )
            free_hessian = (hessian + np.diag(ridge))[np.ix_(self.free, self.free)]
            self.objective, self.step[self.free] = objective, -np.linalg.solve(
                free_hessian, gradient
            )
            self.weights += self.step


def cross_validate(
    labelled: DataFrame,
    folds: int = 5,
    penalty: float = PENALTY,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return the mean training and test log loss for each fold and ``left_out`` feature.

    An account's fold is its id modulo ``folds``. Each fold's models and scaling are fitted only on
    the other folds. ``loss_ratio`` is the test loss relative to the model with all six features, so
    a value above 1 means the feature is useful. A fold is skipped if it is empty or its training set
    lacks either class. Raises ``ConvergenceError`` if any fit has not converged after ``max_steps``.
    """
    if folds < 2 or penalty <= 0:
        raise ValueError(
            "cross-validation needs two folds, and a unique fit a positive penalty"
        )
    fold_rows = (
        materialize(labelled.select("account_id", "went_bad", *MODEL_INPUTS))
        .withColumn("fold", explode(sequence(lit(0), lit(folds - 1))))
        .withColumn("is_test", pmod("account_id", lit(folds)) == col("fold"))
    )
    split_stats = materialize(
        fold_rows.groupBy("fold", "is_test")
        .agg(count("*"), count_if("went_bad"), *Scaling.aggregates())
        .toDF("fold", "is_test", "accounts", "bad", "means", "deviations")
    )
    splits = {(row.fold, row.is_test): row for row in split_stats.collect()}
    solvers = {
        (fold, left_out): _init_solver(stats, left_out, penalty)
        for (fold, is_test), stats in splits.items()
        if not is_test and (fold, True) in splits and 0 < stats.bad < stats.accounts
        for left_out in (ALL_FEATURES, *MODEL_INPUTS)
    }
    _solve(
        _scale_per_fold(fold_rows, split_stats.where("NOT is_test").drop("is_test")),
        solvers,
        max_steps,
    )

    def build_result_row(fold: int, left_out: str) -> tuple:
        sizes = splits[fold, False].accounts, splits[fold, True].accounts
        losses = solvers[fold, left_out].losses
        return (
            fold,
            left_out,
            *sizes,
            *losses,
            losses[1] / solvers[fold, ALL_FEATURES].losses[1],
        )

    return create_literal_df(
        labelled.sparkSession,
        [build_result_row(*key) for key in solvers],
        ABLATION_SCHEMA,
    )


def _init_solver(training_stats: Row, left_out: str, penalty: float) -> _NewtonSolver:
    weights = np.zeros(len(_TERMS))
    weights[0] = log(
        training_stats.bad / (training_stats.accounts - training_stats.bad)
    )
    return _NewtonSolver(penalty, np.array(_TERMS) != left_out, weights)


def _scale_per_fold(fold_rows: DataFrame, scalings: DataFrame) -> DataFrame:
    """Return a row per account and fold, with label ``y`` and terms ``x`` standardized for that fold."""
    scaled_features = (
        coalesce(try_divide(value - col("means")[i], col("deviations")[i]), lit(0.0))
        for i, value in enumerate(signed_log_features())
    )
    x = array(lit(1.0), *scaled_features)
    y = col("went_bad").cast("double")
    # Safe to broadcast: there is only one scaling per fold.
    joined = fold_rows.join(broadcast(scalings), "fold")
    return materialize(joined.select("fold", "is_test", x.alias("x"), y.alias("y")))


def _solve(
    df: DataFrame, solvers: dict[tuple[int, str], _NewtonSolver], max_steps: int
) -> None:
    term_indices = range(len(_TERMS))
    gradient_exprs = (f"avg((p - y) * x[{i}])" for i in term_indices)
    hessian_exprs = (
        f"avg(p * (1 - p) * x[{row}] * x[{column}])"
        for row, column in zip(*_UPPER_TRIANGLE)
    )
    aggregates = (
        expr("avg(greatest(z, 0) - y * z + log1p(exp(-abs(z)))) AS loss"),
        expr(f"array({', '.join(gradient_exprs)}) AS gradient"),
        expr(f"array({', '.join(hessian_exprs)}) AS curvature"),
    )
    steps = 0
    while unconverged := {
        key: solver for key, solver in solvers.items() if not solver.losses
    }:
        if (steps := steps + 1) > max_steps:
            raise ConvergenceError(
                f"these folds and left-out features have no fit: {list(unconverged)}"
            )
        trials = [
            (*key, solver.weights.tolist()) for key, solver in unconverged.items()
        ]
        metrics = (
            df.join(
                broadcast(create_literal_df(df.sparkSession, trials, _TRIALS_SCHEMA)),
                "fold",
            )
            .withColumn(
                "z", expr(" + ".join(f"weights[{i}] * x[{i}]" for i in term_indices))
            )
            .withColumn("p", 1 / (1 + exp(-col("z"))))
            .groupBy("fold", "left_out", "is_test")
            .agg(*aggregates)
        )
        metrics_by_split = {row[:3]: row for row in metrics.collect()}
        for key, solver in unconverged.items():
            solver.learn(metrics_by_split[*key, False], metrics_by_split[*key, True])
