"""Gradient-boosted trees for binary classification, small enough to serialize with every task."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from weekone.sources.folders import Folder

BINS = 32

_MODEL_FILE = "trees.json"


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per row.

    The root is node 1, and node ``n`` has children ``2 n`` and ``2 n + 1``. A sample goes to the
    right child if its feature value exceeds the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds of each sample in a matrix of shape (n_features, n_samples)."""
        n_samples = samples.shape[1]
        n_leaves = self.leaves.shape[1]
        values = samples.ravel()
        sample_indices = np.arange(n_samples)
        scores = np.zeros(n_samples)
        for offsets, thresholds, leaves in zip(
            self.features * n_samples, self.thresholds, self.leaves
        ):
            nodes = np.ones(n_samples, np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                feature_values = values.take(offsets.take(nodes) + sample_indices)
                nodes += nodes + (feature_values > thresholds.take(nodes))
            scores += leaves.take(nodes - n_leaves)
        return scores

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a folder, which must not already contain one."""
        params = {name: values.tolist() for name, values in vars(self).items()}
        Folder(spark, path).write_text(_MODEL_FILE, json.dumps(params))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        params = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        return cls(**{name: np.array(values) for name, values in params.items()})


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for Newton boosting on log loss, subsampling samples and features per tree."""

    trees: int = 150
    depth: int = 6
    learning_rate: float = 0.2
    ridge: float = 2.0
    case_share: float = 0.15
    feature_share: float = 0.4

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        rng = np.random.default_rng(0)
        edges = np.array([_compute_bin_edges(values) for values in samples], np.float32)
        bins = np.array(
            [np.searchsorted(*feature) for feature in zip(edges, samples)], np.uint8
        )
        log_odds, fitted_trees = np.zeros(len(labels)), []
        for _ in range(self.trees):
            probs = 0.5 + 0.5 * np.tanh(log_odds / 2)
            residuals = labels - probs
            # Importance-sample by residual size to favour hard examples, then reweight to avoid bias.
            importance = np.sqrt(np.abs(residuals)) + 1e-9
            sampling_probs = np.minimum(
                self.case_share * importance / importance.mean(), 1
            )
            sample_indices = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
            feature_subset = rng.permutation(len(samples))[
                : max(round(self.feature_share * len(samples)), 1)
            ]
            neg_gradients = (residuals / sampling_probs)[sample_indices]
            hessians = (probs * (1 - probs) / sampling_probs)[sample_indices]
            features, splits, leaves = self._grow(
                bins[feature_subset][:, sample_indices], neg_gradients, hessians
            )
            tree = (
                feature_subset[features],
                edges[feature_subset[features], splits],
                leaves,
            )
            log_odds += BoostedTrees(*(array[None] for array in tree)).log_odds(samples)
            fitted_trees.append(tree)
        return BoostedTrees(*map(np.array, zip(*fitted_trees)))

    def _grow(
        self, bins: np.ndarray, neg_gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple:
        """Grow one tree level by level.

        Return each node's split feature, the highest bin it sends left, and the leaf values.
        """
        n_leaves = 2**self.depth
        sample_indices = np.arange(bins.shape[1])
        features = np.zeros(n_leaves, np.intp)
        splits = np.zeros(n_leaves, np.intp)
        node_indices = np.zeros(len(sample_indices), np.intp)
        for n_nodes in (2**level for level in range(self.depth)):
            histogram_indices = node_indices * BINS + bins
            grad_sum, hess_sum = (
                np.array(
                    [
                        np.bincount(row, weights, n_nodes * BINS)
                        for row in histogram_indices
                    ]
                )
                .reshape(len(bins), n_nodes, BINS)
                .cumsum(axis=2)
                for weights in (neg_gradients, hessians)
            )
            gains = self._gain(grad_sum, hess_sum)
            gains += self._gain(
                grad_sum[..., -1:] - grad_sum, hess_sum[..., -1:] - hess_sum
            )
            feature, split = np.divmod(
                gains.swapaxes(0, 1).reshape(n_nodes, -1).argmax(axis=1), BINS
            )
            features[n_nodes : 2 * n_nodes], splits[n_nodes : 2 * n_nodes] = (
                feature,
                split,
            )
            node_indices += node_indices + (
                bins[feature[node_indices], sample_indices] > split[node_indices]
            )
        grad_sum, hess_sum = (
            np.bincount(node_indices, weights, n_leaves)
            for weights in (neg_gradients, hessians)
        )
        return features, splits, self.learning_rate * grad_sum / (hess_sum + self.ridge)

    def _gain(self, grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + self.ridge)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: half are quantiles of all values, half of the distinct values."""
    quantiles = np.linspace(0, 1, BINS // 2, endpoint=False)
    edges = [
        np.quantile(data, quantiles, method="lower")
        for data in (values, np.unique(values))
    ]
    return np.append(np.sort(np.concatenate(edges))[1:], np.inf)
