"""Shingle sets and their bottom-k sketches.

A single hash function maps each shingle to 64 bits, and a sketch retains a set's ``k`` smallest
values. The ``k`` smallest values across two sketches are a uniform sample of the union of the two
sets, so the fraction present in both sketches estimates the Jaccard similarity.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weekone.llm.common.shingles import (
    to_sorted_sets,
    compute_set_prefixes,
    hash_shingles,
)

# Pads the sketch of a set with fewer than ``k`` values.
PADDING_VALUE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate threshold and sketch accuracy settings.

    Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. The false negative probability for each pair is at most ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )
        if self.least_sketch_overlap < 1:
            raise ValueError(
                "the sketches are too small for this similarity and miss probability"
            )

    @cached_property
    def least_sketch_overlap(self) -> int:
        """Minimum overlap of a matching pair in a full union sketch, up to ``miss_probability``.

        The overlap is hypergeometric; the heavier binomial tail gives a conservative bound.
        """
        k, p = self.sketch_size, self.percent / 100
        cdf = accumulate(
            comb(k, hits) * p**hits * (1 - p) ** (k - hits) for hits in range(k)
        )
        return sum(probability <= self.miss_probability for probability in cdf)

    def sets_of(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        return to_sorted_sets(*hash_shingles(texts, self.shingle_words))


def compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the size, fingerprint and bottom-k ``values`` of each row's shingle set."""
    return compute_set_prefixes(
        texts, similarity.sets_of, lambda sizes: similarity.sketch_size
    )


def union_sketch_counts(
    sketch: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the union sketch's overlap and size for ``sketch`` paired with each row of ``others``.

    Their ratio estimates the Jaccard similarity, and is exact if the size is below ``k``.
    """
    merged = np.sort(np.hstack((np.broadcast_to(sketch, others.shape), others)), axis=1)
    is_duplicate = np.zeros(merged.shape, bool)
    is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_union_sketch = (np.cumsum(~is_duplicate, axis=1) <= len(sketch)) & (
        merged != PADDING_VALUE
    )
    return (in_union_sketch & is_duplicate).sum(axis=1), (
        in_union_sketch & ~is_duplicate
    ).sum(axis=1)
