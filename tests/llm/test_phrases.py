"""Tests for phrase counts and collocations against brute-force n-gram counting."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    run_reference_sql,
    table,
    add_extra_columns,
)
from tests.support.compare import assert_same_rows
from weekone.llm import queries
from weekone.llm.phrases import (
    CollocationRules,
    Parsing,
    chunk_dictionary,
    collocations,
    find_collocations,
    frequent_phrases,
)

LANG_TEXTS_SCHEMA = "lang string, text string"


def generate_repetitive_text(seed: int) -> str:
    """Generate text with mixed separators and few distinct words, so phrases repeat, overlap and tie."""
    rng = Random(seed)
    words = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "￮",
        "🙂",
        "x\x85y",
        "new york",
        "sine qua non est",
    ]
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "\r", "\v", "?!"]
    return "".join(rng.choice(words) + rng.choice(separators) for _ in range(150))


REPETITIVE_ROWS = [
    (lang, generate_repetitive_text(seed))
    for seed, lang in enumerate(["en", None, "und", "", "a b"] * 4)
]


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.phrase_collocations(spark, sample_dir).toArrow()

    expected = run_reference_sql("phrase_collocations", sample_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("parsing", [Parsing(2, 2), Parsing(4, 1), Parsing(5, 3)])
def test_overlapping_chunks_do_not_double_count_phrases(spark, parsing):
    phrases_df = frequent_phrases(
        table(spark, REPETITIVE_ROWS * 2, LANG_TEXTS_SCHEMA), 4, parsing
    )

    counts = plain.phrase_counts(REPETITIVE_ROWS * 2, parsing.max_words)
    expected = [
        (lang, " ".join(words), len(words), n) for (lang, words), n in counts.items()
    ]
    assert_same_rows(phrases_df, [row for row in expected if row[-1] >= 4])


def test_chunk_dictionary_deduplicates_passage_at_any_offset(spark):
    passage = prose(3000, 1)
    rows = [("en", f"{prose(seed, seed)} {passage}") for seed in range(2, 52)]

    dictionary_df = chunk_dictionary(table(spark, rows, LANG_TEXTS_SCHEMA))

    total_chars, max_frequency = dictionary_df.agg(
        F.sum(length("chunk")), F.max("frequency")
    ).first()
    assert total_chars < 3 * len(passage)
    assert max_frequency == len(rows)


def test_handles_edge_case_rows_ties_and_subphrases(shuffling_spark):
    edge_case_rows = [("en", text) for text in [*EDGE_CASE_TEXTS, "la " * 50_000]]
    # The longer phrase has exactly 80% of the shorter one's count in "x", and just under in "y".
    boundary_rows = [
        ("x", "p q r. " * 8 + "p q. " * 2),
        ("y", "p q r. " * 8 + "p q. " * 3),
    ]
    rows = [
        *REPETITIVE_ROWS,
        *REPETITIVE_ROWS[:3],
        *edge_case_rows,
        *boundary_rows,
        (None, None),
    ]
    documents_df = add_extra_columns(
        table(shuffling_spark, rows, LANG_TEXTS_SCHEMA),
        "chunk",
        "count",
        "phrase",
        "rank",
    )

    collocations_df = find_collocations(
        documents_df, CollocationRules(min_count=5, top=40)
    )

    assert_same_rows(collocations_df, plain.collocations(rows, 5, 40))


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    count = 10**15
    count_rows = [
        ("", 0, 4 * count),
        ("p", 1, count),
        ("q", 1, count + 1),
        ("p q", 2, count),
    ]
    schema = "lang string, phrase string, n_words int, count long"
    counts_df = table(spark, [("en", *row) for row in count_rows], schema)
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *args: counts_df)

    collocations_df = find_collocations(
        table(spark, [], LANG_TEXTS_SCHEMA), CollocationRules(top=None)
    )

    assert_same_rows(
        collocations_df, [("en", 1, "p q", count, count, count + 1, 4 * count, 999_999)]
    )


def test_empty_input_returns_no_collocations(spark):
    assert find_collocations(table(spark, [], LANG_TEXTS_SCHEMA)).count() == 0
