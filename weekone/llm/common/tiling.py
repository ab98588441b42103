"""Splitting neighbourhoods of any size into *tiles*: bounded sets of texts compared in one task.

A large neighbourhood is first connected by comparing one anchor block with all the others, which
clusters near-duplicates in linear time. Unresolved documents are regrouped by their full shingle
sets, which prunes templated texts and pairs just below the threshold. Only candidates that remain
after both passes are compared with the rest of their neighbourhood, tile by tile, so that no match
is missed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from weekone.llm.common.components import connected_components
from weekone.llm.common.neighbourhoods import find_candidates_by_position
from weekone.llm.common.shingles import (
    TEXT_KEY_COLUMNS,
    SetBuilder,
    compute_set_prefixes,
)
from weekone.llm.common.tasks import split_batches
from weekone.operators.bloom import might_contain
from weekone.operators.joins import skew_safe_join
from weekone.scratch import materialize
from weekone.session import get_shuffle_partitions

# Approximate maximum number of shingles per block. A tile consists of two blocks.
SHINGLES_PER_BLOCK = 500_000

# Each document counts as at least this many shingles, which also caps the documents per block.
MIN_DOCUMENT_WEIGHT = 1000

# With many tasks, first-pass tiles shrink towards the average load per task, by at most this factor.
MAX_SHRINK_FACTOR = 8


def join_candidate_texts(
    members: DataFrame, canonical_docs: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join neighbourhood ``members`` to their texts.

    A Bloom filter keeps almost all other texts out of the shuffle.
    """
    members = materialize(
        members.join(canonical_docs.select(*TEXT_KEY_COLUMNS, "n_shingles"), "doc_id")
    )
    filtered_texts = texts.where(might_contain(members.select("doc_id"), col("doc_id")))
    return materialize(
        members.join(filtered_texts.dropDuplicates(TEXT_KEY_COLUMNS), TEXT_KEY_COLUMNS)
    )


def cluster_candidates(
    candidates: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    sets_of: SetBuilder,
    percent: int,
    block_shingles: int,
) -> DataFrame:
    """Return the connected components formed by all matches within neighbourhoods.

    ``candidates`` is the output of ``join_candidate_texts``. ``find_edges`` returns edges that
    connect the labels of matching texts within each tile. Matching texts have sets with a Jaccard
    similarity of at least ``percent``.
    """
    num_partitions = get_shuffle_partitions(candidates.sparkSession)
    weight_per_partition = (
        candidates.agg(_total_weight()).first()[0] or 0
    ) / num_partitions
    initial_block_size = min(
        max(weight_per_partition, block_shingles / MAX_SHRINK_FACTOR), block_shingles
    )
    sizes = candidates.groupBy("head").agg(
        count("*").alias("size"),
        ceil(_total_weight() / initial_block_size).alias("blocks"),
    )
    sizes = materialize(sizes.where(col("size") > 1))
    components = connected_components(
        find_edges(_build_anchor_tiles(_join_on_head(candidates, sizes)))
    )

    # Block 0 has been compared with every other block; pairs of the other blocks remain.
    large_neighbourhoods = sizes.where(col("blocks") > 2)
    if large_neighbourhoods.isEmpty():
        return components
    labelled = materialize(
        _join_on_head(candidates, large_neighbourhoods)
        .where(_assign_block(col("blocks"), 0) > 0)
        .join(components, col("doc_id") == col("node"), "left")
        .select(*candidates.columns, coalesce("parent", "doc_id").alias("label"))
    )
    has_multiple_labels = (F.min("label") < F.max("label")).alias("is_divided")
    unresolved_heads = materialize(
        labelled.groupBy("head").agg(has_multiple_labels).where("is_divided")
    )
    if unresolved_heads.isEmpty():
        return components
    unresolved_docs = materialize(
        _join_on_head(labelled, unresolved_heads).drop("head").distinct()
    )
    heads = find_candidates_by_position(
        compute_set_prefixes(unresolved_docs, sets_of, lambda n: n), percent
    )
    regrouped = materialize(heads.join(unresolved_docs, "doc_id"))
    new_edges = materialize(
        find_edges(build_all_pairs_tiles(regrouped, block_shingles))
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def build_all_pairs_tiles(labelled: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that cover every pair of neighbourhood members that differ in ``label``.

    Members with the same label, or the same earlier neighbourhood, need no comparison. The largest
    such group fills the ``settled`` blocks. All other members fill the leading ``loose`` blocks,
    each of which forms a tile with every other block.
    """
    first_head = F.min("head").over(Window.partitionBy("doc_id"))
    label_key = array("label")
    head_key = array(first_head, first_head)
    group_keys = array_compact(
        array(label_key, when(first_head < col("head"), head_key))
    )
    members = materialize(labelled.withColumn("parties", group_keys))
    group_weights = (
        members.select("head", "n_shingles", explode("parties").alias("party"))
        .groupBy("head", "party")
        .agg(_total_weight().alias("weight"))
    )
    total_weight = F.sum(when(size("party") == 1, col("weight")))
    max_weight = F.max("weight")
    block_plans = group_weights.groupBy("head").agg(
        F.max(struct("weight", "party"))["party"].alias("largest"),
        ceil((total_weight - max_weight) / block_shingles).alias("loose"),
        ceil(max_weight / block_shingles).alias("settled"),
    )
    num_unresolved = col("loose")
    num_resolved = col("settled")
    block = col("block")
    is_unresolved = ~array_contains("parties", col("largest"))
    assigned_block = when(is_unresolved, _assign_block(num_unresolved, 1)).otherwise(
        num_unresolved + _assign_block(num_resolved, 1)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_unresolved, num_unresolved + num_resolved).otherwise(num_unresolved)
        - 1,
    )
    tile_number = greatest(block, "partner") * num_unresolved + least(block, "partner")
    return (
        _join_on_head(members, materialize(block_plans.where(num_unresolved > 0)))
        .select(
            "*", assigned_block.alias("block"), explode(partner_blocks).alias("partner")
        )
        .where(block != col("partner"))
        .select(
            struct("head", tile_number.alias("number")).alias("tile"), "label", "text"
        )
    )


def in_each_tile(
    tiles: DataFrame,
    sets_of: SetBuilder,
    compare: Callable[[list[np.ndarray], np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to the sets and labels of each tile and return the resulting rows.

    The tiles of a neighbourhood are distributed round-robin across partitions.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        sets = [
            values
            for chunk in split_batches(tile.to_batches())
            for values in sets_of(chunk["text"])
        ]
        return compare(sets, tile["label"].to_numpy())

    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    partition_id = pmod(
        F.hash("tile.head") + col("tile.number"), lit(num_partitions)
    ).cast("int")
    partitioned = tiles.select(
        partition_id.alias("task"), "tile", "label", "text"
    ).repartitionById(num_partitions, "task")
    return partitioned.groupBy("task", "tile").applyInArrow(compare_tile, schema)


def build_root_edges(labels: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Build a (``node``, ``parent``) edge from each non-root label to the smallest in its component."""
    is_non_root = roots != labels
    return pa.table({"node": labels[is_non_root], "parent": roots[is_non_root]})


def _build_anchor_tiles(members: DataFrame) -> DataFrame:
    """Build a tile pairing each block with block 0, which connects near-duplicates across blocks."""
    block = _assign_block(col("blocks"), 0)
    all_tile_numbers = sequence(lit(1), greatest(col("blocks") - 1, lit(1)))
    tile_numbers = when(block == 0, all_tile_numbers).otherwise(array(block))
    return members.withColumn("number", explode(tile_numbers)).select(
        struct("head", "number").alias("tile"), col("doc_id").alias("label"), "text"
    )


def _join_on_head(members: DataFrame, heads: DataFrame) -> DataFrame:
    return skew_safe_join(members, heads, ["head"], spread_by="doc_id")


def _total_weight() -> Column:
    return F.sum(greatest("n_shingles", lit(MIN_DOCUMENT_WEIGHT)))


def _assign_block(num_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), num_blocks)
