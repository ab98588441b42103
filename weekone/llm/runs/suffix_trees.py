"""Suffix trees for constant-time longest common extension (LCE) queries.

The LCE of two positions is the length of their suffixes' common prefix, which equals the string
depth of their leaves' lowest common ancestor. That ancestor is the minimum-depth node that an Euler
tour visits between the two leaves.
"""

import numpy as np

from weekone.llm.common.arrays import run_start_mask

# Sentinel that ends every text and sorts before all other symbols.
TERMINATOR = 0

_BLOCK_SIZE = 16


class SuffixTrees:
    """One suffix tree per text concatenated in ``symbols``. Each text ends with ``TERMINATOR``.

    ``visits`` holds the Euler tour index of each position's leaf. Children are visited in order of
    their first symbol, so within a text this is the lexicographic order of the suffixes.
    """

    def __init__(self, symbols: np.ndarray):
        parent, depth, start = (
            np.array(column) for column in _ukkonen(symbols.tolist())
        )
        visit_times, nodes = _euler_tour(
            parent, symbols[start + depth[parent]], len(symbols)
        )
        tour_depths = np.empty(len(visit_times), np.int32)
        tour_depths[visit_times] = depth[nodes]
        self.visits = visit_times[: len(symbols)]
        self._shallowest = RangeMinimumQuery(tour_depths)

    def common_lengths(
        self, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        """Return the LCE of each pair of positions, which must be distinct and in the same text."""
        times = self.visits[positions]
        other_times = self.visits[other_positions]
        return self._shallowest.between(
            np.minimum(times, other_times), np.maximum(times, other_times)
        )


class RangeMinimumQuery:
    """Constant-time range minimum queries over ``values``, in roughly linear space.

    One sparse table covers the two ends of a range, and another the full blocks between them.
    """

    def __init__(self, values: np.ndarray):
        block_minima = np.minimum.reduceat(
            values, np.arange(0, len(values), _BLOCK_SIZE)
        )
        self._near = _build_sparse_table(values, _BLOCK_SIZE)
        self._far = _build_sparse_table(block_minima, len(block_minima))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each ``values[start:end]``. Ranges must not be empty."""
        minima = _query_sparse_table(self._near, starts, ends)
        long_ranges = np.flatnonzero(ends - starts > 2 * _BLOCK_SIZE)
        inner_minima = _query_sparse_table(
            self._far,
            starts[long_ranges] // _BLOCK_SIZE + 1,
            ends[long_ranges] // _BLOCK_SIZE,
        )
        minima[long_ranges] = np.minimum(minima[long_ranges], inner_minima)
        return minima


def _build_sparse_table(values: np.ndarray, max_width: int) -> np.ndarray:
    """Build a table whose entry ``[k, i]`` is the minimum of ``values[i : i + 2 ** k]``."""
    table = np.tile(values, (max_width.bit_length(), 1))
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table


def _query_sparse_table(
    table: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    levels = np.minimum(np.frexp(ends - starts)[1], len(table)) - 1
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])


def _ukkonen(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Build the suffix trees with Ukkonen's algorithm.

    Returns each node's parent, its string depth, and the start of a suffix that passes through it.
    Node ``i`` is the leaf of the suffix at ``i``. Internal nodes follow tree by tree, starting with
    each root, which is its own parent. Every step appends one symbol to all suffixes of a text:
    leaves extend automatically, and suffixes from ``suffix`` on are still implicit, below ``node``.
    """
    n_leaves = len(symbols)
    parent = [0] * n_leaves
    depth = [n_leaves] * n_leaves
    start = list(range(n_leaves))
    children = {}
    suffix_link = {}
    suffix = 0
    prev_symbol = TERMINATOR
    for position, symbol in enumerate(symbols):
        if prev_symbol == TERMINATOR:
            node = len(parent)
            parent.append(node)
            depth.append(0)
            start.append(position)
            children, suffix_link = {node: {}}, {node: node}
        prev_symbol, unlinked_node = symbol, None
        while suffix <= position:
            edges = children[node]
            edge_symbol = symbols[suffix + depth[node]]
            if edge_symbol in edges:
                child = edges[edge_symbol]
                match_length = position - suffix
                if depth[child] <= match_length:
                    node = child
                    continue
                expected = symbols[start[child] + match_length]
                if expected == symbol:
                    if unlinked_node:
                        suffix_link[unlinked_node] = node
                    break
                edges[edge_symbol] = parent[child] = parent[suffix] = split_node = len(
                    parent
                )
                parent.append(node)
                depth.append(match_length)
                start.append(suffix)
                children[split_node] = {expected: child, symbol: suffix}
                if unlinked_node:
                    suffix_link[unlinked_node] = split_node
                unlinked_node = split_node
            else:
                edges[edge_symbol], parent[suffix] = suffix, node
                if unlinked_node:
                    suffix_link[unlinked_node], unlinked_node = node, None
            suffix += 1
            node = suffix_link[node]
    return parent, depth, start


def _euler_tour(
    parent: np.ndarray, edge_symbols: np.ndarray, n_leaves: int
) -> tuple[np.ndarray, ...]:
    """Return the visit time and destination node of each step in an Euler tour of all trees.

    Step ``v`` descends to node ``v``, and returns immediately if it is a leaf. Step
    ``v + n_internal`` exits the subtree of internal node ``v``. The steps form a linked list per
    tree, which is ranked by pointer jumping.
    """
    nodes = np.arange(len(parent))
    n_internal = len(parent) - n_leaves
    roots = np.flatnonzero(parent == nodes)
    children = np.flatnonzero(parent != nodes)
    children = children[np.argsort(parent[children] << 32 | edge_symbols[children])]
    is_first_child = run_start_mask(parent[children])
    is_last_child = np.roll(is_first_child, -1)

    successor = np.arange(len(parent) + n_internal)
    successor[parent[children[is_first_child]]] = children[is_first_child]
    exit_steps = np.where(children < n_leaves, children, children + n_internal)
    successor[exit_steps] = np.where(
        is_last_child, parent[children] + n_internal, np.roll(children, -1)
    )

    steps_left = np.ones(len(successor), np.int64)
    steps_left[roots + n_internal] = 0
    while (successor[roots] != roots + n_internal).any():
        steps_left += steps_left[successor]
        successor = successor[successor]
    finish_times = np.zeros(len(successor), np.int64)
    finish_times[roots + n_internal] = np.cumsum(steps_left[roots] + 1) - 1
    destinations = np.concatenate(
        (parent[:n_leaves], nodes[n_leaves:], parent[n_leaves:])
    )
    return finish_times[successor] - steps_left, destinations
