"""Tests for base quality metrics against brute force, and compression bands on known text types."""

from base64 import b64encode
from random import Random

import zstandard

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_indexed_df,
    prose,
    table,
    add_extra_columns,
    generate_words,
)
from tests.support.compare import assert_same_rows
from weekone.llm import queries
from weekone.llm.inputs import read_corpus_table
from weekone.llm.quality import (
    QualityRules,
    calibrate_rules,
    drop_low_quality,
    evaluate_quality,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_noise(n_words: int) -> str:
    rng = Random(n_words)
    return " ".join(b64encode(rng.randbytes(30)).decode() for _ in range(n_words))


def generate_log_lines(count: int) -> str:
    """Generate near-identical log lines with no repeated word 8-gram."""
    return "\n".join(
        f"connection-established-with-server number {n}" for n in range(count)
    )


def test_query_matches_brute_force_counts_and_keeps_high_quality_documents(
    spark, sample_dir
):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    documents = read_corpus_table(spark, sample_dir, "documents").collect()
    high_quality_df = read_corpus_table(spark, sample_dir, "labels").where(
        "quality = 1"
    )

    expected = [
        (row.doc_id, *plain.compute_base_metrics(row.text)) for row in documents
    ]
    assert_same_rows(verdicts_df.select("doc_id", *BASE_COLUMNS), expected)
    assert (
        verdicts_df.join(high_quality_df, "doc_id")
        .where("NOT kept AND NOT base_failed")
        .count()
        == 0
    )


def test_edge_case_counts_match_brute_force(spark):
    repeated_words = generate_words(9, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "# * $ % & | < > @",
        "a " * 9,
        "a " * 8,
        prose(19, 2),
        prose(20, 2),
        # The 18 repeated words are exactly 30% of the first text and just over 30% of the second.
        " ".join([*repeated_words, *generate_words(42, 3), *repeated_words]),
        " ".join([*repeated_words, *generate_words(41, 3), *repeated_words]),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (None, texts[-2])]

    verdicts_df = evaluate_quality(
        add_extra_columns(table(spark, rows), "kept", "n_words")
    )

    expected = [(doc_id, *plain.compute_base_metrics(text)) for doc_id, text in rows]
    assert_same_rows(verdicts_df.select("doc_id", *BASE_COLUMNS), expected)
    assert verdicts_df.where("kept = base_failed").count() == 0
    assert verdicts_df.where("doc_id < 2 AND ratio IS NULL").count() == 2


def test_bands_reject_repetition_and_noise_and_keep_prose_of_any_length(spark):
    cases = [
        *((prose(n_words, n_words), None) for n_words in (20, 60, 300, 5000, 50_000)),
        (generate_log_lines(30), "repetitive"),
        (generate_log_lines(5000), "repetitive"),
        (generate_noise(30), "incompressible"),
        (generate_noise(3000), "incompressible"),
        (f"{generate_noise(300)}\n{generate_log_lines(300)}", "bad_chunks"),
        (f"{prose(5000, 4)}\n{generate_log_lines(50)}", None),
    ]

    verdicts_df = evaluate_quality(
        create_indexed_df(spark, [text for text, _ in cases])
    )

    expected = [
        (
            doc_id,
            len(zstandard.compress(text.encode(), 3)) / len(text),
            reason,
            reason is None,
        )
        for doc_id, (text, reason) in enumerate(cases)
    ]
    assert_same_rows(verdicts_df.select("doc_id", "ratio", "reason", "kept"), expected)


def test_chunk_counts_and_verdicts_match_reference(spark, sample_dir):
    sample_df = read_corpus_table(spark, sample_dir, "documents")
    synthetic_texts = [
        generate_log_lines(30),
        generate_noise(300),
        f"{generate_noise(60)}\n{generate_log_lines(60)}",
        "é" * 1024,
        "é" * 1025,
    ]
    texts = [
        *(row.text for row in sample_df.collect()),
        *synthetic_texts,
        *EDGE_CASE_TEXTS[:-1],
    ]
    rules = calibrate_rules(sample_df)

    verdicts_df = evaluate_quality(create_indexed_df(spark, texts), rules)

    assert_same_rows(
        verdicts_df.select(
            "doc_id", "n_chunks", "repetitive_chunks", "incompressible_chunks", "kept"
        ),
        [
            (doc_id, *plain.evaluate_compression_bands(text, rules.bands))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_calibrated_bands_reject_padded_prose_that_default_bands_keep(spark):
    texts = [prose(400, seed) for seed in range(400)]
    documents_df = create_indexed_df(
        spark, [*texts, prose(250, 0).replace(" ", "#### "), None, ""]
    )

    passed_df = evaluate_quality(documents_df, calibrate_rules(documents_df)).where(
        "kept"
    )

    assert_same_rows(
        passed_df.select("doc_id"), [(doc_id,) for doc_id in range(len(texts))]
    )
    assert drop_low_quality(documents_df).count() == len(texts) + 1
    assert calibrate_rules(create_indexed_df(spark, [None, ""])) == QualityRules()


def test_drop_low_quality_preserves_passing_rows_and_all_columns(spark):
    passing_rows = [(1, prose(60, 5)), (None, prose(60, 6)), (None, prose(60, 6))]
    failing_rows = [
        (1, generate_noise(30)),
        (2, generate_log_lines(30)),
        (3, None),
        (None, ""),
    ]
    extra_columns = ("row", "kept", "ratio", "a.b")

    filtered_df = drop_low_quality(
        add_extra_columns(table(spark, passing_rows + failing_rows), *extra_columns)
    )

    assert_same_rows(filtered_df, [(*row, *extra_columns) for row in passing_rows])


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(table(spark, [])).count() == 0
