"""Spark plan for the Jaccard self-join, which partitions shingle sets across prefix trees.

1. Count all shingles and sort each set by ascending shingle frequency.
2. Deduplicate identical sets, using the document with the smallest id as the canonical one.
3. Apply *prefix filtering*: similar sets must share several shingles in their prefixes. An inverted
   index on the prefixes groups candidates into neighbourhoods; all other sets are pruned.
4. Split neighbourhoods into tiles of bounded size and self-join each tile with a prefix tree.

Every filter is exact, so there are no false negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from weekone.llm.common import shingles, tiling
from weekone.llm.common.components import connected_components
from weekone.llm.common.neighbourhoods import (
    find_candidates_by_prefix,
    min_required_overlap,
)
from weekone.llm.common.shingles import SetBuilder
from weekone.llm.jaccard.order import build_rare_first_encoder
from weekone.llm.jaccard.prefix_tree import PrefixTree
from weekone.operators.joins import salted_join
from weekone.scratch import materialize

# Prefixes are sized so that similar sets share MIN_PREFIX_OVERLAP prefix shingles, plus one per
# SHINGLES_PER_PREFIX_MATCH shingles in their intersection. Unrelated texts often share a single
# shingle by chance, but rarely this many.
MIN_PREFIX_OVERLAP = 2
SHINGLES_PER_PREFIX_MATCH = 25


@dataclass(frozen=True)
class Threshold:
    """Shingle width (``shingle_words``) and minimum Jaccard similarity (``percent``) to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's prefix length: allowed missing shingles plus required overlap."""
        max_missing = sizes * (100 - self.percent) // 100
        return max_missing + MIN_PREFIX_OVERLAP + sizes // SHINGLES_PER_PREFIX_MATCH


@dataclass(frozen=True)
class SimilarPairs:
    """Full join result, with identical sets deduplicated to avoid redundant pairs.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and ``original_id``, the smallest id with
    the same set. ``pairs`` has one row per matching pair of canonical documents: ``doc_id``, the
    larger ``other_id``, and the sizes of their ``intersection`` and ``union``.
    """

    members: DataFrame
    pairs: DataFrame

    def by_document(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (matches) per row."""
        valid_members = self.members.where(
            isnotnull("doc_id") & (col("n_shingles") > 0)
        )
        copy_counts = valid_members.groupBy("original_id").agg(
            count("*").alias("links")
        )
        edges = self.pairs.select("doc_id", "other_id")
        symmetric_edges = edges.union(edges.select("other_id", "doc_id")).toDF(
            "node", "original_id"
        )
        near_matches = salted_join(
            symmetric_edges, copy_counts, ["original_id"], spread_by="node"
        )
        exact_matches = copy_counts.select(
            col("original_id").alias("node"), (col("links") - 1).alias("links")
        )
        canonical = (
            exact_matches.unionByName(near_matches.drop("original_id"))
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(connected_components(edges.toDF("parent", "node")), "node", "left")
            .withColumnRenamed("node", "original_id")
        )
        joined = salted_join(
            self.members, canonical, ["original_id"], "left", spread_by="doc_id"
        )
        match_info = when(col("n_shingles") > 0, struct("parent", "links"))
        return joined.select(
            "doc_id",
            "n_shingles",
            coalesce(match_info["parent"], "original_id").alias("component_id"),
            coalesce(match_info["links"], lit(0)).alias("n_links"),
        )


def jaccard_groups(
    documents: DataFrame,
    threshold: Threshold = Threshold(),
    block_shingles: int = tiling.SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the smallest id in the row's connected component. Pairs are never emitted,
    so cost is linear in the number of near duplicates. Text is split on ASCII whitespace with A-Z
    lowercased, and a text shorter than the shingle width becomes a single shingle. The similarity
    threshold is inclusive.

    Only ``doc_id`` and ``text`` are read, and texts are never truncated. Rows with no words or a
    null id match nothing. Duplicate rows are all returned, and different texts with the same
    smallest id are treated as connected. Empty input produces empty output.
    """
    build_sets, prefixes, canonical, candidates = _find_candidates(documents, threshold)

    def cluster_tile(sets: list[np.ndarray], labels: np.ndarray) -> pa.Table:
        roots = labels.copy()
        for index, matches, _ in PrefixTree(sets).links(threshold.percent):
            roots_to_merge = np.append(roots[matches], roots[index])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return tiling.build_root_edges(labels, roots)

    def find_edges(tiles: DataFrame) -> DataFrame:
        return tiling.in_each_tile(
            tiles, build_sets, cluster_tile, "node long, parent long"
        )

    components = tiling.cluster_candidates(
        candidates, find_edges, build_sets, threshold.percent, block_shingles
    )
    return shingles.assign_component_ids(prefixes, canonical, components)


def similar_pairs(
    documents: DataFrame,
    threshold: Threshold = Threshold(),
    block_shingles: int = tiling.SHINGLES_PER_BLOCK,
) -> SimilarPairs:
    """Return all matching pairs, with the same criteria and edge cases as ``jaccard_groups``.

    The pair count is quadratic in the number of near duplicates, so prefer groups where possible.
    """
    build_sets, prefixes, canonical, candidates = _find_candidates(documents, threshold)
    columns = ["doc_id", "other_id", "intersection", "union"]

    def find_pairs(sets: list[np.ndarray], ids: np.ndarray) -> pa.Table:
        sizes = np.array([len(values) for values in sets])
        results = [np.empty((4, 0), np.int64)]
        for index, matches, overlaps in PrefixTree(sets).links(threshold.percent):
            pair_ids = np.minimum(ids[index], ids[matches]), np.maximum(
                ids[index], ids[matches]
            )
            results.append(
                np.stack(
                    (*pair_ids, overlaps, sizes[index] + sizes[matches] - overlaps)
                )
            )
        return pa.table(list(np.hstack(results)), columns)

    tiles = tiling.build_all_pairs_tiles(
        candidates.withColumn("label", col("doc_id")), block_shingles
    )
    pairs = tiling.in_each_tile(
        tiles, build_sets, find_pairs, ", ".join(f"`{name}` long" for name in columns)
    )
    renamed = canonical.withColumnRenamed("doc_id", "original_id")
    members = materialize(
        shingles.propagate_to_duplicates(prefixes, renamed, "original_id")
    )
    return SimilarPairs(
        members, materialize(pairs.where("doc_id < other_id").distinct())
    )


def _find_candidates(
    documents: DataFrame, threshold: Threshold
) -> tuple[SetBuilder, DataFrame, DataFrame, DataFrame]:
    """Return the set builder, per-row prefixes, canonical documents and match candidates."""
    texts = shingles.select_keyed_texts(documents)
    build_sets = build_rare_first_encoder(texts, threshold.shingle_words)
    prefixes = shingles.compute_set_prefixes(
        texts, build_sets, threshold.prefix_lengths
    )
    canonical = shingles.select_canonical_documents(prefixes)
    overlap = min_required_overlap(threshold.percent)
    prefix_overlap = least(
        overlap, MIN_PREFIX_OVERLAP + floor(overlap / SHINGLES_PER_PREFIX_MATCH)
    )
    candidates = find_candidates_by_prefix(canonical, prefix_overlap)
    return (
        build_sets,
        prefixes,
        canonical,
        tiling.join_candidate_texts(candidates, canonical, texts),
    )
