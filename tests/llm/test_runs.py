"""Tests for suffix trees and runs (maximal repetitions) against brute-force word comparison."""

from itertools import combinations, product
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_indexed_df,
    prose,
    table,
    add_extra_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan_text
from weekone.llm import queries
from weekone.llm.inputs import read_corpus_table
from weekone.llm.runs import RunRules, collapse_runs, find_runs, strongest_run
from weekone.llm.runs.detection import find_maximal_repetitions
from weekone.llm.runs.suffix_trees import TERMINATOR, RangeMinimumQuery, SuffixTrees

TEXTS = st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=4)


def concatenate_texts(texts) -> np.ndarray:
    return np.array([symbol for text in texts for symbol in (*text, TERMINATOR)])


def fibonacci_word(length: int) -> list[int]:
    previous, current = [1], [1, 2]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def assert_runs_match_reference(texts, rules: RunRules) -> None:
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    expected = [
        [offset + start, length, period]
        for text, offset in zip(texts, offsets)
        for start, length, period in plain.runs(
            text, rules.min_words, rules.min_repeats
        )
    ]
    assert (
        find_maximal_repetitions(concatenate_texts(texts), rules).T.tolist() == expected
    )


def assert_matches_brute_force(runs_df) -> None:
    for row in runs_df.collect():
        words = plain.words(row.text)
        expected = plain.runs(words)
        assert (row.n_words, row.runs) == (len(words), expected)
        assert row.collapsed == plain.collapsed(words, expected)


def test_range_minimum_query_matches_brute_force_for_all_ranges():
    values = np.random.default_rng(0).integers(0, 1000, 150)
    starts, ends = np.array(list(combinations(range(151), 2))).T

    minima = RangeMinimumQuery(values).between(starts, ends)

    assert minima.tolist() == [
        values[start:end].min() for start, end in zip(starts, ends)
    ]


@given(TEXTS)
def test_suffix_trees_sort_suffixes_and_compute_longest_common_prefixes(texts):
    trees, offset = SuffixTrees(concatenate_texts(texts)), 0
    for text in texts:
        positions = range(len(text) + 1)
        pairs = np.array(list(combinations(positions, 2)), int).reshape(-1, 2)

        traversal_order = sorted(positions, key=lambda pos: trees.visits[offset + pos])
        lcp_lengths = trees.common_lengths(*(offset + pairs.T))

        assert traversal_order == sorted(positions, key=lambda pos: text[pos:])
        assert lcp_lengths.tolist() == [
            len(commonprefix([text[a:], text[b:]])) for a, b in pairs
        ]
        offset += len(positions)


@pytest.mark.parametrize("rules", [RunRules(2, 2), RunRules(7, 3), RunRules()])
def test_runs_match_reference_on_short_and_highly_repetitive_texts(rules):
    rng = Random(0)
    short_texts = [
        text for length in range(12) for text in product((1, 2), repeat=length)
    ]
    nested_texts = [([1] * 7 + [2, 3] * 5) * 5 + [3], fibonacci_word(700)]
    random_texts = [
        sum(
            (rng.choices((1, 2, 3), k=rng.randint(1, 5)) * n for n in (4, 1, 6, 3, 5)),
            [],
        )
        for _ in range(300)
    ]

    assert_runs_match_reference([*short_texts, *nested_texts, *random_texts], rules)


def test_finds_all_runs_in_sample_documents_without_shuffle(spark, sample_dir):
    runs_df = find_runs(read_corpus_table(spark, sample_dir, "documents"))

    assert_matches_brute_force(runs_df)
    assert "Exchange" not in get_plan_text(runs_df)


def test_query_returns_runs_and_collapsed_text_per_document(spark, tmp_path):
    rows = [(1, "so " + "on and " * 4 + "done"), (2, None)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    actual = queries.repeating_runs(spark, str(tmp_path)).orderBy("doc_id").collect()

    assert actual == [(1, 10, [(1, 8, 2)], "so on and done"), (2, 0, [], "")]


def test_handles_edge_case_rows_and_words_differing_by_case_or_accent(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "a " * 5,
        "a\t\n" * 6,
        "a A " * 3,
        "é e " * 4,
        "x y z " * 3 + "x y",
    ]
    rows = [*enumerate(texts), (None, "b " * 9), (None, "b " * 9)]

    runs_df = find_runs(add_extra_columns(table(spark, rows), "runs", "kept", "a.b"))

    assert runs_df.columns == [
        "doc_id",
        "text",
        "kept",
        "a.b",
        "n_words",
        "runs",
        "collapsed",
    ]
    assert runs_df.count() == len(rows)
    assert_matches_brute_force(runs_df)
    assert find_runs(table(spark, [])).count() == 0


def test_handles_very_long_texts_and_periods(spark):
    repeated_passage = prose(30_000, 2)
    texts = [
        "la " * 200_000,
        f"{EDGE_CASE_TEXTS[-1]} {'1 2 ' * 4}",
        f"0 {f'{repeated_passage} ' * 4} 0",
    ]

    actual = find_runs(create_indexed_df(spark, texts)).orderBy("doc_id").collect()

    expected_runs = [(0, 200_000, 1), (200_000, 8, 2), (1, 120_000, 30_000)]
    assert [row.runs for row in actual] == [[run] for run in expected_runs]
    assert [row.collapsed for row in actual] == [
        "la",
        f"{EDGE_CASE_TEXTS[-1]} 1 2",
        f"0 {repeated_passage} 0",
    ]


def test_strongest_run_picks_most_repeats_and_breaks_ties_by_earliest_start(spark):
    texts = ["a b " * 6 + "c " * 6, "c " * 6 + "a b " * 6 + "a", "no run"]

    runs_df = find_runs(create_indexed_df(spark, texts)).orderBy("doc_id")

    actual = runs_df.select(strongest_run(col("runs"))).collect()
    assert [row[0] for row in actual] == [(0, 12, 2), (6, 13, 2), None]


def test_collapse_runs_changes_only_texts_with_runs(spark):
    unchanged_rows = [(1, "two\n lines"), (2, None), (None, ""), (None, "")]
    extra_columns = ("row", "runs", "collapsed")
    documents_df = add_extra_columns(
        table(spark, [*unchanged_rows, (3, "buy " + "it now\n" * 5)]), *extra_columns
    )

    expected = [(*row, *extra_columns) for row in [*unchanged_rows, (3, "buy it now")]]
    assert_same_rows(collapse_runs(documents_df), expected)


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="twice"):
        RunRules(min_repeats=1)
