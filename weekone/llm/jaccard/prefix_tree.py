"""Similarity self-join of a bounded number of sorted sets using a prefix tree.

Each set is a path from the root, and sets with a common prefix share that part of the path. All
sets traverse the tree together as *probes*. A probe's overlap with an edge is computed once for
the whole subtree. A probe is pruned from a subtree when it cannot reach the threshold even if all
its remaining shingles, or all those on the subtree's longest path, were to match.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from weekone.llm.common.arrays import lengths_to_offsets, run_start_mask

# Long edges are traversed in chunks of about this size (shingles x probes), pruning between chunks.
_STEP_CELLS = 2**16


@dataclass(slots=True)
class _Node:
    """Subtree of sets ``first`` to ``last`` in tree order, which share a prefix through ``edge``.

    ``longest`` is the maximum path length from the edge's start; ``smallest`` is the minimum set
    size.
    """

    edge: np.ndarray
    first: int
    last: int
    longest: int
    smallest: int
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """Path-compressed trie of sets sorted in the same ascending order.

    A shingle unique to one set cannot contribute to any overlap, so it is omitted from the path and
    only counts towards the set's size. This lets near duplicates share paths even when their rarest
    shingles differ. ``steps`` counts the probes processed across all edge chunks.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        values = np.concatenate(sets)
        _, inverse, doc_freqs = np.unique(
            values, return_inverse=True, return_counts=True
        )
        is_shared = (doc_freqs > 1)[inverse]
        dense_ids = (np.cumsum(doc_freqs > 1) - 1)[inverse[is_shared]]
        paths = np.split(
            dense_ids, lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)[1:-1]]
        )
        order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
        paths = [paths[i] for i in order]

        self.steps = 0
        self._order = np.array(order)
        self._sizes = sizes[order]
        self._lengths = np.array([len(path) for path in paths])
        self._root = self._grow(paths)
        set_ids = np.repeat(np.arange(len(sets)), self._lengths)
        shingles = np.concatenate(paths)
        self._entries, self._ends = set_ids << 32 | shingles, np.cumsum(self._lengths)
        self._bits = np.zeros(
            (dense_ids.max(initial=0) // 64 + 1, len(sets)), np.uint64
        )
        np.add.at(self._bits, (shingles // 64, set_ids), _bit_masks(shingles))

    def links(self, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, match indices, overlaps) for pairs at least ``percent`` similar.

        Each pair is reported once.
        """
        num_sets = len(self._sizes)
        # One column per probe: set id, accumulated overlap and remaining shingle count.
        stack = [
            (
                self._root,
                np.stack((np.arange(num_sets), np.zeros(num_sets, int), self._lengths)),
            )
        ]
        while stack:
            node, probes = stack.pop()
            probes = self._along(
                node, probes[:, : np.searchsorted(probes[0], node.last)], percent
            )
            if probes.size and node.children:
                stack += [(child, probes) for child in node.children]
            elif probes.size:
                yield self._order[node.first], self._order[probes[0]], probes[1]

    def _along(self, node: _Node, probes: np.ndarray, percent: int) -> np.ndarray:
        """Traverse the node's edge and return the probes that can still reach the threshold."""
        offset = 0
        while probes.size:
            set_ids, overlaps, remaining = probes
            max_overlap = overlaps + np.minimum(remaining, node.longest - offset)
            min_union = self._sizes[set_ids] + np.maximum(
                node.smallest - max_overlap, 0
            )
            probes = probes[:, 100 * max_overlap >= percent * min_union]
            if offset == len(node.edge) or not probes.size:
                break
            chunk = node.edge[offset : offset + _STEP_CELLS // probes.shape[1] + 1]
            probes = self._after(chunk, *probes[:2])
            offset = offset + len(chunk)
        return probes

    def _after(
        self, chunk: np.ndarray, set_ids: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        self.steps += len(set_ids)
        starts = np.flatnonzero(run_start_mask(chunk // 64))
        words = chunk[starts, None] // 64
        masks = np.add.reduceat(_bit_masks(chunk), starts)[:, None]
        chunk_overlaps = np.bitwise_count(self._bits[words, set_ids] & masks).sum(
            axis=0, dtype=int
        )
        next_positions = np.searchsorted(
            self._entries, set_ids << 32 | chunk[-1], "right"
        )
        return np.stack(
            (set_ids, overlaps + chunk_overlaps, self._ends[set_ids] - next_positions)
        )

    def _grow(self, paths: list[np.ndarray]) -> _Node:
        """Build the tree from sorted paths. Each set gets a leaf, whose edge may be empty."""
        lcp_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(paths)], int
        )
        roots: list[_Node] = []
        stack = [(roots, 0, len(paths) - 1, 0)]
        while stack:
            siblings, first, last, parent_depth = stack.pop()
            depth = lcp_lengths[first:last].min(initial=len(paths[first]))
            lengths = self._lengths[first : last + 1]
            sizes = self._sizes[first : last + 1]
            edge = paths[first][parent_depth:depth]
            siblings.append(
                node := _Node(
                    edge, first, last, lengths.max() - parent_depth, sizes.min()
                )
            )
            if first < last:
                splits = (
                    first + 1 + np.flatnonzero(lcp_lengths[first:last] == depth)
                ).tolist()
                branches = pairwise([first, *splits, last + 1])
                stack += [
                    (node.children, start, end - 1, depth) for start, end in branches
                ]
        return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    mismatches = left[: len(right)] != right[: len(left)]
    return mismatches.argmax() if mismatches.any() else len(mismatches)


def _bit_masks(shingles: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (shingles % 64).astype(np.uint64)
