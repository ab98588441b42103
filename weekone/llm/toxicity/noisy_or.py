"""A noisy-OR classifier, regularised to give counterfactual sentences similar scores.

Any single feature can make a text toxic. A text's *hazard* is the weighted sum of its features, and
its score is ``1 - exp(-hazard)``. Weights are non-negative, so padding cannot lower a text's score.
"""

from dataclasses import dataclass, replace

import numpy as np

MAX_STEPS = 100_000
TOLERANCE = 1e-4

# Weights at or below this value are set to zero, pruning their features from the optimisation.
EPSILON = 1e-12


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def only(self, column_mask: np.ndarray) -> "SparseMatrix":
        """Return a copy with all columns outside ``column_mask`` set to zero."""
        entry_mask = column_mask[self.columns]
        values = np.broadcast_to(self.values, entry_mask.shape)[entry_mask]
        return SparseMatrix(
            self.rows[entry_mask], self.columns[entry_mask], values, self.shape
        )

    def curvature_bound(self, row_weights: np.ndarray) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix ``A.T @ diag(row_weights) @ A``."""
        abs_matrix = replace(self, values=np.abs(self.values))
        return abs_matrix.transposed_times(
            row_weights * abs_matrix.times(np.ones(self.shape[1]))
        )


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def fit_noisy_or(
    toxic_features: SparseMatrix,
    num_examples: int,
    linear_costs: np.ndarray,
    deltas: SparseMatrix,
    delta_weights: np.ndarray,
    max_steps: int = MAX_STEPS,
) -> tuple[np.ndarray, float]:
    """Return the feature weights and the shared base hazard that minimise

        log loss + sum(delta_weights * (deltas @ weights) ** 2) / 2 + penalties @ weights.

    A clean text's log loss equals its hazard, so only aggregate counts are needed for clean texts:
    ``linear_costs`` holds each feature's count in clean texts plus its L1 penalty. Each row of
    ``deltas`` is a sentence's features minus those of its counterfactual, so its dot product with
    the weights is the change in hazard. Each step minimises an upper bound that is separable by
    feature (majorisation-minimisation), so the objective never increases.

    Raises ``RuntimeError`` if the weights have not converged after ``max_steps``.
    """
    exposure = linear_costs + toxic_features.transposed_times(
        np.ones(toxic_features.shape[0])
    )
    curvature = deltas.curvature_bound(delta_weights) + 1e-3
    weights = 1 / (1 + linear_costs)
    base_hazard = 0.01
    for step in range(max_steps):
        inverse_probs = 1 / hazard_to_probability(
            base_hazard + toxic_features.times(weights)
        )
        expected_counts = weights * toxic_features.transposed_times(inverse_probs)
        pairing_gradient = deltas.transposed_times(
            delta_weights * deltas.times(weights)
        )
        linear_term = exposure + pairing_gradient - curvature * weights
        new_weights = (
            np.sqrt(linear_term**2 + 4 * curvature * expected_counts) - linear_term
        ) / (2 * curvature)
        # A pseudocount of 0.5 keeps the base hazard above zero.
        base_hazard = (base_hazard * inverse_probs.sum() + 0.5) / (num_examples + 1)
        max_change = np.abs(new_weights - weights).max(initial=0)
        weights = np.where(new_weights > EPSILON, new_weights, 0)
        if max_change < TOLERANCE:
            return weights, float(base_hazard)
        if step % 20 == 0:
            toxic_features = toxic_features.only(weights > 0)
    raise RuntimeError(f"the toxicity fit has not converged after {max_steps} steps")
