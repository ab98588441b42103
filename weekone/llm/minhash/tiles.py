"""Cluster near duplicates within a tile, a bounded set of candidates processed by one task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weekone.llm.common.arrays import lengths_to_offsets, concat_ranges, segment_sums
from weekone.llm.common.tiling import build_root_edges, in_each_tile
from weekone.llm.minhash.sketches import PADDING_VALUE, Similarity, union_sketch_counts


def find_tile_edges(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (``node``, ``parent``) edges connecting the labels of matching texts in each tile.

    Input rows have a ``tile``, a ``text`` and a ``label``; texts with the same label are already
    connected. A tile emits fewer edges than it has rows, regardless of how many pairs match.
    """

    def cluster_tile(sets: list[np.ndarray], labels: np.ndarray) -> pa.Table:
        return build_root_edges(labels, _Tile(sets, similarity).connect(labels))

    return in_each_tile(
        tiles, similarity.sets_of, cluster_tile, "node long, parent long"
    )


class _Tile:
    """Shingle sets encoded as order-preserving dense ids, with sketches and an inverted index."""

    def __init__(self, sets: list[np.ndarray], similarity: Similarity):
        self._similarity = similarity
        self._sizes = np.array([len(values) for values in sets])
        self._bounds = lengths_to_offsets(self._sizes)
        distinct, self._shingles = np.unique(np.concatenate(sets), return_inverse=True)
        self._marks = np.zeros(len(distinct), bool)

        self._retained = np.minimum(self._sizes, similarity.sketch_size)
        values = self._shingles[concat_ranges(self._bounds[:-1], self._retained)]
        self._sketches = np.full((len(sets), similarity.sketch_size), PADDING_VALUE)
        self._sketches[np.arange(similarity.sketch_size) < self._retained[:, None]] = (
            values
        )
        self._listed = np.repeat(np.arange(len(sets)), self._retained)[
            np.argsort(values)
        ]
        self._list_sizes = np.bincount(values, minlength=len(distinct))
        self._list_starts = lengths_to_offsets(self._list_sizes)

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Return the smallest label in each set's connected component."""
        roots = labels.copy()
        for index in range(1, len(roots)):
            candidates = self._overlapping(index)
            candidates = self._likeliest_first(
                index, candidates[roots[candidates] != roots[index]]
            )
            # Verify the best candidate first: it usually connects a near duplicate to all the rest.
            for batch in (candidates[:1], candidates[1:]):
                matches = self._verified(index, batch[roots[batch] != roots[index]])
                if len(matches):
                    roots_to_merge = np.append(roots[matches], roots[index])
                    roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return roots

    def _overlapping(self, index: int) -> np.ndarray:
        """Look up earlier sets that share enough sketch values with set ``index``."""
        values = self._sketches[index, : self._retained[index]]
        postings = self._listed[
            concat_ranges(self._list_starts[values], self._list_sizes[values])
        ]
        overlaps = np.bincount(postings)[:index]
        return np.flatnonzero(
            (overlaps > 0) & self._is_enough(overlaps, self._sizes[index])
        )

    def _likeliest_first(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Filter ``candidates`` by estimated similarity and sort them with the highest first."""
        if not len(candidates):
            return candidates
        overlaps, union_sizes = union_sketch_counts(
            self._sketches[index], self._sketches[candidates]
        )
        order = np.argsort(-overlaps / union_sizes)
        return candidates[order][self._is_enough(overlaps, union_sizes)[order]]

    def _is_enough(self, overlaps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        config = self._similarity
        return (overlaps >= config.least_sketch_overlap) | (
            100 * overlaps >= config.percent * sizes
        )

    def _verified(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates whose exact Jaccard similarity to set ``index`` meets the threshold."""
        if not len(candidates):
            return candidates
        query = self._shingles[self._bounds[index] : self._bounds[index + 1]]
        sizes = self._sizes[candidates]
        self._marks[query] = True
        is_shared = self._marks[
            self._shingles[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._marks[query] = False
        overlaps = segment_sums(is_shared, lengths_to_offsets(sizes))
        return candidates[
            100 * overlaps >= self._similarity.percent * (len(query) + sizes - overlaps)
        ]
