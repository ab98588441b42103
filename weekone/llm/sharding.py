"""Sharding by consistent hashing with bounded loads.

Each shard places virtual nodes on a 64-bit hash ring, and a document maps to the first node at or
after the hash of its id. If that node's shard is at capacity, the document overflows clockwise to
the next node whose shard has room. This guarantees balanced shards, and adding a shard moves few
documents other than those assigned to it.

All documents in an *arc*, the hash range between two adjacent nodes, share one probe sequence.
Overflow is therefore computed from a single row count per arc, regardless of dataset size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from weekone.llm.common.arrays import lengths_to_offsets
from weekone.llm.common.tasks import share_library
from weekone.operators.ranks import with_row_numbers


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with bounded shard sizes.

    A shard may exceed the mean size by the fraction ``slack``. With no slack, shard sizes differ by
    at most one row.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and a slack of at least 0"
            )

    @cached_property
    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted virtual node hashes and their shard ids. Adding shards never moves a node."""
        shard_ids, replicas = np.divmod(
            np.arange(self.shards * self.virtual_nodes), self.virtual_nodes
        )
        digests = (
            xxhash.xxh64_digest(f"{shard}/{replica}")
            for shard, replica in zip(shard_ids, replicas)
        )
        node_hashes = np.frombuffer(b"".join(digests), ">i8").astype(np.int64)
        order = np.argsort(node_hashes, kind="stable")
        return node_hashes[order], shard_ids[order]

    def capacities(self, num_rows: int) -> list[int]:
        if self.slack:
            return [ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        return [
            num_rows // self.shards + (shard < num_rows % self.shards)
            for shard in range(self.shards)
        ]

    def stretches(self, arc_counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Assign row ranges to shards, yielding (start row in ring order, shard, start slot).

        All rows probe their primary node before any probes the next, so overflow never displaces a
        row from its primary shard. The arc after the last node wraps around to the first node.
        """
        node_shards = self.nodes[1].tolist()
        offsets = lengths_to_offsets(arc_counts).tolist()
        capacities = self.capacities(offsets[-1])
        loads = [0] * self.shards
        pending = list(zip(range(len(arc_counts)), offsets, offsets[1:]))
        while pending:
            overflow = []
            for node, start, end in pending:
                shard = node_shards[node % len(node_shards)]
                num_assigned = min(end - start, capacities[shard] - loads[shard])
                if num_assigned:
                    yield start, shard, loads[shard]
                    loads[shard] += num_assigned
                if start + num_assigned < end:
                    overflow.append((node + 1, start + num_assigned, end))
            pending = overflow


def assign_shards(
    documents: DataFrame, ring: HashRing, key: str = "doc_id"
) -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column, the row's zero-based index within its shard.

    All columns are shuffled, so select only those you need first. Values pass through unchanged,
    including null, empty and large ones, but existing ``shard`` and ``slot`` columns are replaced.
    Null keys are hashed like any other key. Rows with duplicate keys share a ring position but get
    separate slots, and may overflow into different shards. Empty input returns no rows.
    """
    share_library(documents.sparkSession)
    hashed_df = documents.select(xxhash64(key).alias("point"), struct("*").alias("row"))
    node_hashes, _ = ring.nodes

    arc_counts = np.zeros(len(node_hashes) + 1, np.int64)
    arc = _step_function(node_hashes, np.arange(len(arc_counts)), col("point"))
    # Safe to collect: there is one count per virtual node, regardless of the number of rows.
    for arc_index, count in (
        hashed_df.select(arc.alias("arc")).groupBy("arc").count().collect()
    ):
        arc_counts[arc_index] = count
    starts, shards, slots = np.array(
        sorted(ring.stretches(arc_counts)) or [(0, 0, 0)]
    ).T

    # Breaking ties by content hash makes the result deterministic and spreads out hot keys.
    # Identical rows are interchangeable, so they can be split further by input partition.
    tiebreakers = {"content": xxhash64(to_json("row")), "origin": spark_partition_id()}
    numbered_df = with_row_numbers(
        hashed_df.withColumns(tiebreakers), ["point", *tiebreakers]
    )
    position = col("position")
    shard = _step_function(starts[1:], shards, position).cast("int")
    slot = position - 1 + _step_function(starts[1:], slots - starts, position)
    sharded_row = col("row").withField("shard", shard).withField("slot", slot)
    return numbered_df.select(sharded_row.alias("row")).select("row.*")


def write_shards(
    documents: DataFrame, ring: HashRing, folder: str, key: str = "doc_id"
) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned by shard.

    Shards are not coalesced into one task, so each can span several files, each sorted by slot.
    Empty shards have no partition.
    """
    sharded_df = assign_shards(documents, ring, key)
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard"
    )


def _step_function(
    upper_bounds: np.ndarray, values: np.ndarray, column: Column
) -> Column:
    """Map each input to ``values[i]``, where ``i`` indexes the first upper bound >= the input.

    Inputs above every bound map to the last value.
    """

    @arrow_udf("long")
    def look_up(inputs: pa.Array) -> pa.Array:
        return pa.array(
            values[np.searchsorted(upper_bounds, inputs.to_numpy())], pa.int64()
        )

    return look_up(column)
