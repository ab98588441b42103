"""Aggregate counts across shards and resample the parent restaurant from the totals.

Each shard reports partial counts by key, and reducers (*groups*) sum them and reply with the
totals. Each group also resamples the parent table counts for its word keys. Only a shard's first
report includes the keys, and later reports cover only the *dynamic* keys, whose counts change
during sampling. Groups have negative addresses.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekone.llm.common.arrays import lengths_to_offsets
from weekone.llm.pitman_yor.packets import PacketCodec, concat_received
from weekone.llm.pitman_yor.seating import Model, ParentCounts
from weekone.llm.pitman_yor.sorting import factorize_hashes, sort_with_indices

# The lowest two bits of a key encode what it counts: the tables that serve a word (its customers
# in the parent), a context's customers, a context's tables, or all tokens.
SERVING, CUSTOMERS, TABLES, TOKENS = range(4)


def make_keys(kind: int, hashes: np.ndarray) -> np.ndarray:
    return hashes & ~np.uint64(3) | np.uint64(kind)


@dataclass(frozen=True)
class Totals:
    """Aggregates after a sweep: parent totals, per-key sums and per-word parent table counts."""

    parent: ParentCounts
    sums: np.ndarray
    parent_tables: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Totals":
        return Totals(self.parent, self.sums[index], self.parent_tables[index])


class KeyPartitions:
    """Keys from one shard, hash-partitioned across the ``groups`` that aggregate them."""

    def __init__(self, keys: np.ndarray, groups: int):
        group_ids = (keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
        self._order = sort_with_indices(group_ids << 32)[1]
        self._addresses = range(-groups, 0)
        self._cuts = np.searchsorted(
            group_ids[self._order], np.arange(1, groups, dtype=np.uint64)
        )

    def dealt(self, *columns: np.ndarray) -> dict[int, tuple[np.ndarray, ...]]:
        """Partition the columns and map each group's address to its slice of each column."""
        partitions = (np.split(column[self._order], self._cuts) for column in columns)
        return dict(zip(self._addresses, zip(*partitions)))

    def totals(
        self, group_counts: np.ndarray, sums: np.ndarray, parent_tables: np.ndarray
    ) -> Totals:
        """Build the totals for one sweep from the concatenated replies of all groups."""
        columns = np.empty((2, len(self._order)), np.int64)
        columns[:, self._order] = sums, parent_tables
        return Totals(
            ParentCounts(*group_counts.reshape(-1, 3).sum(axis=0).tolist()), *columns
        )


def reply(
    post: PacketCodec,
    group: int,
    first_reports: pa.Table,
    reports: pa.Table | None,
    model: Model,
    sweeps: Sequence[int],
) -> pa.Table:
    """Aggregate a group's reports and reply to each shard with three arrays per sweep.

    The shard passes the arrays to ``KeyPartitions.totals``. They cover only the dynamic keys for
    the first of the ``sweeps``, and all keys for the rest.
    """
    initial_by_shard = post.receive(first_reports)
    keys, static_counts, is_dynamic, dynamic_counts = concat_received(initial_by_shard)
    first_indices, codes = factorize_hashes(keys)
    distinct_keys = keys[first_indices]
    shard_offsets = lengths_to_offsets(
        [len(arrays[0]) for arrays in initial_by_shard.values()]
    )[1:-1]
    static_sums = np.bincount(codes, static_counts)
    parent = None
    columns = []
    for sweep in sweeps:
        if sweep:
            received = post.receive(reports.filter(pc.field("sweep") == sweep))
            dynamic_counts, parent_counts = concat_received(received)
            parent = ParentCounts(*parent_counts[:3].tolist())
        sums = (
            static_sums
            + np.bincount(codes[is_dynamic], dynamic_counts, len(distinct_keys))
        ).astype(np.int64)
        customers = sums * (distinct_keys & np.uint64(3) == SERVING)
        tables = model.seat_parent(parent, customers, distinct_keys, sweep)
        group_counts = np.array(
            [np.count_nonzero(customers), customers.sum(), tables.sum()]
        )
        reply_mask = is_dynamic | (sweep != sweeps[0])
        partitions = (
            np.split(
                column[codes[reply_mask]], lengths_to_offsets(reply_mask)[shard_offsets]
            )
            for column in (sums, tables)
        )
        columns += [[group_counts] * len(initial_by_shard), *partitions]
    return post.send(group, zip(initial_by_shard, zip(*columns)))
