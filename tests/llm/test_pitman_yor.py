"""Tests for the Pitman-Yor language model.

The sampler is checked against enumerated Chinese restaurant process seating arrangements.
Scores are checked against brute-force counts and evaluated on held-out text.
"""

from collections import Counter
from math import prod
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_indexed_df,
    table,
    add_extra_columns,
    generate_words,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan_text
from weekone.llm import queries
from weekone.llm.common.arrays import mix64
from weekone.llm.inputs import read_corpus_table
from weekone.llm.pitman_yor import Model, Process, score_documents
from weekone.llm.pitman_yor.packets import PacketCodec
from weekone.llm.pitman_yor.seating import KeyedRandom, ParentCounts
from weekone.llm.pitman_yor.sorting import factorize_hashes, sort_with_indices
from weekone.llm.pitman_yor.stirling import log_stirling_by_integral, log_stirling

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
KEYS = np.arange(20_000, dtype=np.uint64)


def compute_table_count_distribution(
    customers: int, discount: float, rate: float
) -> np.ndarray:
    """Return the probabilities of 0, 1, 2, ... tables, computed by seating customers sequentially."""
    log_weights = np.array([-np.inf, 0.0])
    for n_seated in range(1, customers):
        log_existing_table = log_weights + np.log(
            n_seated - discount * np.arange(len(log_weights))
        )
        log_weights = np.logaddexp(
            np.append(log_existing_table, -np.inf),
            np.append(-np.inf, log_weights + np.log(rate)),
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


def test_query_matches_brute_force_counts_and_beats_unigrams_on_held_out_text(
    spark, sample_dir
):
    scores_df = queries.language_model_scores(spark, sample_dir)
    rows = scores_df.collect()
    documents_df = read_corpus_table(spark, sample_dir, "documents")
    texts = dict(documents_df.select("doc_id", "text").collect())
    train_texts = [texts[row.doc_id] for row in rows if not row.held_out]
    expected = zip(
        texts, *zip(*plain.unigram_scores(list(texts.values()), train_texts))
    )
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)

    assert_same_rows([[row[name] for name in BASE_COLUMNS] for row in rows], expected)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2
    assert (
        get_plan_text(scores_df).partition("== Initial Plan ==")[0].count("MapInArrow")
        == 1
    )


@pytest.mark.parametrize("common", [0, 1, 5000])
def test_packet_codec_round_trips_arrays_for_any_dictionary_size(common):
    hashes = mix64(KEYS + 1)
    boundary_values = np.array([0, 1, 3, 4, 2**64 - 1], np.uint64)
    arrays = [hashes, hashes ^ KEYS % 8, hashes[::-3], boundary_values, hashes[:0]]
    arrays += [
        np.arange(0),
        np.arange(300) ** 7,
        KEYS % 3 == 0,
        np.float32([-0.25, 1e-30, 7]),
    ]
    codec = PacketCodec(hashes[:common])

    unpacked = codec.unpack(codec.pack(arrays))

    for actual, expected in zip(unpacked, arrays, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_common_words_fit_in_two_bytes_even_without_repeats_in_packet():
    hashes = mix64(KEYS[1:2001])
    shuffled = np.random.default_rng(0).permutation(hashes)

    assert len(PacketCodec(hashes).pack([shuffled])) < 2 * len(hashes)
    assert len(PacketCodec(hashes[:0]).pack([shuffled])) > 8 * len(hashes)


@pytest.mark.parametrize(
    "keys", [mix64(KEYS % 700), mix64(KEYS % 50) ^ KEYS % 3, ~KEYS, KEYS[:0]]
)
def test_sort_and_factorize_are_exact_even_if_only_low_bits_differ(keys):
    sorted_keys, sort_indices = sort_with_indices(keys)
    first_indices, codes = factorize_hashes(keys)

    np.testing.assert_array_equal(sort_indices, np.argsort(keys, kind="stable"))
    np.testing.assert_array_equal(sorted_keys, np.sort(keys))
    np.testing.assert_array_equal(keys[first_indices][codes], keys)
    assert sorted(first_indices) == sorted(np.unique(keys, return_index=True)[1])


@pytest.mark.parametrize(
    ("discount", "digits"), [(0.1, 8), (0.5, 8), (0.85, 8), (0.95, 5)]
)
def test_stirling_integral_matches_recurrence(discount, digits):
    tables = np.arange(1, 501)
    customers = np.full(len(tables), 500)

    expected = log_stirling(discount, customers, tables)
    assert log_stirling_by_integral(discount, customers, tables) == pytest.approx(
        expected, abs=10**-digits
    )

    large_n = 10**7
    tables = np.array(
        [2, 50, 10**3, 10**5, 10**6, 5 * 10**6, large_n - 1000, large_n - 1, large_n]
    )
    log_new_table, log_existing_table, actual = (
        log_stirling(
            discount,
            np.full(len(tables), large_n + customer_offset),
            tables - table_offset,
        )
        for customer_offset, table_offset in [(0, 1), (0, 0), (1, 0)]
    )
    expected = np.logaddexp(
        log_new_table, log_existing_table + np.log(large_n - discount * tables)
    ) - np.log(large_n)
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("customers", [2, 3, 7, 128, 900, 5000])
@pytest.mark.parametrize("rate", [1e-4, 0.5, 30.0, 400.0, 9e3, 1e7])
def test_sampled_table_counts_match_exact_distribution(customers, rate):
    n_samples = 4000
    counts = np.full(n_samples, customers)
    rates = np.full(n_samples, rate)

    samples = Process(0.8, 1.0).draw_tables(counts, rates, KEYS[:n_samples], seed=1)

    frequencies = np.bincount(samples, minlength=customers + 1) / n_samples
    # Kolmogorov-Smirnov test with a false positive rate of 1 in 10,000.
    assert (
        abs(
            np.cumsum(
                frequencies - compute_table_count_distribution(customers, 0.8, rate)
            )
        ).max()
        < 2.23 / n_samples**0.5
    )


@pytest.mark.parametrize("shape", [0.3, 2.0, 500.0])
def test_keyed_gamma_samples_have_expected_mean_and_variance(shape):
    samples = KeyedRandom(KEYS, 0).gamma(np.full(len(KEYS), shape))

    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.08)


def test_parent_weights_match_expectation_over_all_seatings():
    model = Model(parent=Process(0.5, 2.0), samples=1500)
    customers = np.array([0, 3, 9])
    probs_a = compute_table_count_distribution(3, 0.5, 1 / 3)
    probs_b = compute_table_count_distribution(9, 0.5, 1 / 3)
    seatings = [(a, b) for a in range(1, 4) for b in range(1, 10)]
    seating_weights = [
        probs_a[a] * probs_b[b] * prod(2 + 0.5 * n for n in range(a + b))
        for a, b in seatings
    ]
    mean_tables_a, mean_tables_b = np.average(seatings, axis=0, weights=seating_weights)
    base_weight = (2 + 0.5 * (mean_tables_a + mean_tables_b)) / 3

    parent, weights = None, np.zeros(3)
    for sweep in range(model.samples):
        tables = model.seat_parent(parent, customers, mix64(KEYS[:3]), sweep)
        parent = ParentCounts(2, 12, tables.sum())
        weights += model.parent_weights(parent, customers, tables) / model.samples

    assert weights == pytest.approx(
        [
            base_weight,
            base_weight + 3 - mean_tables_a / 2,
            base_weight + 9 - mean_tables_b / 2,
        ],
        rel=0.03,
    )


def test_scores_match_sequential_gibbs_sampler(spark):
    rng = Random(2)
    words = generate_words(120, 3)
    model = Model(burn_in=3, samples=4)
    zipf_weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [
        " ".join(rng.choices(words, zipf_weights, k=25) + ["so", "on"] * 10)
        for _ in range(70)
    ]

    scores = score_documents(
        create_indexed_df(spark, texts), col("doc_id") < 60, model
    ).toArrow()

    expected = plain.pitman_yor_scores(texts, texts[:60], model, sweeps=80)
    actual = scores.sort_by("doc_id")["score"].to_pylist()
    assert actual == pytest.approx(expected, rel=0.02)
    assert sum(actual) == pytest.approx(sum(expected), rel=0.005)


def test_probabilities_of_all_texts_sum_to_one(spark):
    rng = Random(0)
    train_texts = [" ".join(["a"] * rng.choice([0, 0, 1, 1, 2, 3])) for _ in range(400)]
    eval_texts = ["", "a", "?", "a a", "a ?", "? a", "? ?", "a ? a"]

    scores_df = score_documents(
        create_indexed_df(spark, eval_texts + train_texts),
        col("doc_id") >= 8,
        shard_tokens=256,
    )

    probs = {
        eval_texts[row.doc_id]: 10**row.score
        for row in scores_df.where("doc_id < 8").collect()
    }
    # A bigram model is a Markov chain, so texts of up to two words determine the sum over all texts.
    transitions = np.array([[probs[f"{x} {y}"] / probs[y] for y in "a?"] for x in "a?"])
    nonempty_probs = np.linalg.solve(np.eye(2) - transitions, [probs["a"], probs["?"]])
    markov_ratio = probs["a ? a"] * probs["?"] / (probs["a ?"] * probs["? a"])
    assert probs[""] + nonempty_probs.sum() == pytest.approx(1, abs=1e-5)
    assert markov_ratio == pytest.approx(1, abs=1e-5)


def test_scores_are_independent_of_partitioning_and_held_out_texts(
    spark, shuffling_spark
):
    rng, words = Random(1), generate_words(300, 2)
    texts = [
        " ".join(f"the {word}" for word in rng.choices(words, k=50)) for _ in range(300)
    ]
    is_train = col("doc_id") < 300

    baseline_scores_df = score_documents(create_indexed_df(spark, texts).coalesce(1))
    extended_df = create_indexed_df(
        shuffling_spark, [*texts, "the the unseen words"]
    ).repartition(5)
    sharded_scores_df = score_documents(extended_df, is_train, shard_tokens=4000).where(
        is_train
    )

    assert Counter(" ".join(texts).split())["the"] > 10_000
    assert_same_rows(baseline_scores_df, sharded_scores_df)


def test_edge_case_counts_match_brute_force(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "one NEW"),
        (None, "one NEW"),
    ]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id != 5]
    documents_df = add_extra_columns(table(spark, rows), "score", "trained_on", "to")

    scores = score_documents(documents_df, col("doc_id") != 5).toArrow()

    expected = plain.unigram_scores([text for _, text in rows], train_texts)
    assert_same_rows(
        scores.select(BASE_COLUMNS),
        [(row[0], *metrics) for row, metrics in zip(rows, expected)],
    )
    assert all(-np.inf < score < 0 for score in scores["score"].to_pylist())


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores_df = score_documents(
        create_indexed_df(spark, ["a b", None]), lit(False)
    )

    assert_same_rows(
        untrained_scores_df.select(*BASE_COLUMNS, "score"),
        [(0, 3, 0, 0, 0.0, 0.0), (1, 1, 0, 0, 0.0, 0.0)],
    )
    assert score_documents(table(spark, [])).count() == 0
