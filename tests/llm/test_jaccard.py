"""Tests for the prefix-tree similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    form,
    create_indexed_df,
    prose,
    assign_random_ids,
    run_reference_sql,
    table,
    add_extra_columns,
    generate_words,
)
from tests.support.compare import assert_same_rows
from weekone.llm import queries
from weekone.llm.common import tiling
from weekone.llm.jaccard import Threshold, jaccard_groups, similar_pairs
from weekone.llm.jaccard.order import build_rare_first_encoder
from weekone.llm.jaccard.prefix_tree import PrefixTree

STRICT_THRESHOLD = Threshold(shingle_words=3, percent=90)


def get_tree_edges(tree: PrefixTree, percent: int) -> list[tuple]:
    return sorted(
        (*sorted((probe_id, match_id)), overlap)
        for probe_id, match_ids, overlaps in tree.links(percent)
        for match_id, overlap in zip(match_ids, overlaps)
    )


def compute_reference_groups(texts: dict) -> list[tuple]:
    return [row[:3] for row in plain.near_duplicate_groups(texts, 3, 90)]


@given(
    st.lists(st.sets(st.integers(-4, 6), min_size=1), min_size=1, max_size=25),
    st.sampled_from([1, 50, 75, 90, 100]),
    st.sampled_from([1, 30]),
)
def test_prefix_tree_returns_each_similar_pair_once_with_overlap(
    base_sets, percent, scale
):
    sets = [
        {value * scale + n for value in values for n in range(scale)}
        for values in base_sets
    ]

    edges = get_tree_edges(
        PrefixTree([np.array(sorted(values)) for values in sets]), percent
    )

    assert edges == [
        (a, b, len(left & right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if 100 * len(left & right) >= percent * len(left | right)
    ]


def test_probe_prunes_dissimilar_clusters_at_their_shared_prefix():
    n_clusters, cluster_size = 10, 40
    sets = [
        np.delete(np.arange(100), 50 + member) + 100 * cluster
        for cluster in range(n_clusters)
        for member in range(cluster_size)
    ]
    tree = PrefixTree(sets)

    edges = get_tree_edges(tree, 90)

    assert len(edges) == n_clusters * cluster_size * (cluster_size - 1) // 2
    assert tree.steps < len(sets) * (len(sets) - 1) // 2 / 3


def test_encoder_sorts_shingles_by_ascending_frequency(spark):
    texts = [f"common {'usual ' * (i % 2)}rare{i}" for i in range(50)]

    encode = build_rare_first_encoder(create_indexed_df(spark, texts).repartition(3), 1)

    encoded_text, *encoded_words = encode(
        pa.array([texts[1], "rare1", "usual", "common"])
    )
    assert encoded_text.tolist() == np.concatenate(encoded_words).tolist()


def test_query_matches_reference_sql(spark, sample_dir):
    groups_df = queries.jaccard_components(spark, sample_dir)

    assert_same_rows(groups_df, run_reference_sql("jaccard_components", sample_dir))


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundaries(
    shuffling_spark,
):
    long_words = generate_words(1002, 2)
    chain_words = generate_words(400, 3)
    passage = prose(120, 4)
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS[:5],
            "two  words",
            "ä b",
            "Ä b",
            replace_random_words(EDGE_CASE_TEXTS[-1], 1000, 5),
            # Sharing 900 of 1000 shingles (or 9 of 10) meets the threshold; one fewer does not.
            *(
                " ".join(words)
                for words in (long_words, long_words[:902], long_words[-901:])
            ),
            *(
                " ".join(words)
                for words in (chain_words[:12], chain_words[:11], chain_words[2:12])
            ),
            *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 5)),
            *(f"{prose(seed % 20, seed)} {passage}" for seed in range(100, 160)),
        ]
    )

    groups_df = jaccard_groups(table(shuffling_spark, texts.items()), STRICT_THRESHOLD)

    assert_same_rows(groups_df, compute_reference_groups(texts))


@pytest.fixture(scope="module")
def crowd() -> dict:
    original = prose(200, 6)
    near_duplicates = [
        replace_random_words(original, seed % 6, seed) for seed in range(60)
    ]
    return assign_random_ids(
        [*near_duplicates, *(form(seed, 8) for seed in range(150)), None, "", "a", "A"]
    )


def test_groups_similar_documents_across_blocks(spark, crowd):
    groups_df = jaccard_groups(
        table(spark, crowd.items()), STRICT_THRESHOLD, block_shingles=12_000
    )

    assert_same_rows(groups_df, compute_reference_groups(crowd))


def test_pairs_and_edge_counts_match_brute_force(spark, crowd):
    join = similar_pairs(
        table(spark, crowd.items()), STRICT_THRESHOLD, block_shingles=12_000
    )

    pairs = plain.similar_pairs(crowd, 3, 90)
    duplicate_ids = {
        right_id for _, right_id, intersection, union in pairs if intersection == union
    }
    edge_counts = Counter(doc_id for pair in pairs for doc_id in pair[:2])
    assert_same_rows(
        join.pairs, [pair for pair in pairs if duplicate_ids.isdisjoint(pair[:2])]
    )
    assert_same_rows(
        join.by_document(),
        [(*row, edge_counts[row[0]]) for row in compute_reference_groups(crowd)],
    )


def test_near_duplicates_produce_small_tiles_with_linear_total_size(spark, monkeypatch):
    tile_sizes = []
    in_each_tile = tiling.in_each_tile
    original = prose(300, 8)

    def record_tile_sizes(tiles_df, *args):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("tile").count().collect()
        )
        return in_each_tile(tiles_df, *args)

    monkeypatch.setattr(tiling, "in_each_tile", record_tile_sizes)
    near_duplicates_df = table(
        spark,
        (
            (seed, replace_random_words(original, 1, seed % 1000))
            for seed in range(3000)
        ),
    )

    groups_df = jaccard_groups(
        near_duplicates_df, STRICT_THRESHOLD, block_shingles=20_000
    )

    assert groups_df.agg(count("*"), F.max("component_id")).first() == (3000, 0)
    assert max(tile_sizes) < 80
    assert sum(tile_sizes) < 6000


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    text, other_text = prose(50, 9), prose(50, 10)
    rows = [
        (None, text),
        (2, text),
        (2, text),
        (3, text),
        (3, other_text),
        (5, None),
        (5, None),
    ]
    documents_df = add_extra_columns(
        table(spark, rows), "values", "head", "text_hash", "n_shingles"
    )

    assert_same_rows(
        jaccard_groups(documents_df),
        [(None, 46, None), (3, 46, 2), (3, 46, 3)] + 2 * [(2, 46, 2), (5, 0, 5)],
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(table(spark, [])).count() == 0


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="percentage"):
        Threshold(percent=0)
