"""Train the toxicity classifier on labelled texts and use it to score a corpus."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count_if,
    isnotnull,
    log,
    when,
    xxhash64,
)

from weekone.llm.common.arrays import to_list_array, run_offsets, segment_sums
from weekone.llm.common.tasks import (
    annotate,
    split_batches,
    map_batches,
    share_library,
    sanitize_utf8,
)
from weekone.llm.common.words import hash_words
from weekone.llm.toxicity.features import (
    extract_features,
    extract_known_features,
    distinct_words,
)
from weekone.llm.toxicity.identities import IDENTITY_TERMS, IdentityTermSwapper
from weekone.llm.toxicity.noisy_or import (
    SparseMatrix,
    fit_noisy_or,
    hazard_to_probability,
)
from weekone.scratch import materialize

THRESHOLD = 0.3

_SPARSE_ROW_SCHEMA = "places array<long>, values array<double>"


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    At most ``max_rows`` labelled documents are sampled by id hash; this is the only size limit.
    Feature selection keeps every feature positively associated with toxicity whose G statistic is
    at least ``min_evidence``. With millions of features, some reach ``chance_evidence`` by chance,
    so the penalty on a weight grows as its G statistic falls relative to that level. ``pairing``
    is the counterfactual regularisation strength: it scales the squared change in a sentence's
    hazard when its ``identity_terms`` are swapped.
    """

    max_rows: int = 30_000
    min_evidence: float = 10.0
    chance_evidence: float = 30.0
    pairing: float = 20.0
    identity_terms: tuple[str, ...] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: one weight per feature hash in the sorted ``vocabulary``, plus a base hazard."""

    vocabulary: np.ndarray
    weights: np.ndarray
    base: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text_indices, feature_indices, values = extract_known_features(
            distinct_words(texts), self.vocabulary
        )
        hazards = np.bincount(
            text_indices, values * self.weights[feature_indices], len(texts)
        )
        return hazard_to_probability(self.base + hazards)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, training: Training = Training()
) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic`` (0 or 1) from ``text``, joining on ``doc_id``.

    Null labels and null ids are dropped, and null text is treated as empty. An id with conflicting
    labels is toxic, and duplicate rows count once. With no toxic examples, every text scores 0.
    """
    examples = materialize(
        _select_training_examples(documents, labels, training.max_rows)
    )
    num_examples, num_toxic = examples.agg(F.count("*"), count_if("toxic")).first()
    if not num_toxic:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    features = _select_toxic_features(examples, num_toxic / num_examples, training)
    vocabulary, clean_counts, evidence = (
        column.to_numpy() for column in features.columns
    )
    linear_costs = clean_counts + 1 + (training.chance_evidence / evidence) ** 4
    toxic_features = _build_feature_matrix(examples.where("toxic"), vocabulary)
    deltas, delta_counts = _build_counterfactual_matrix(examples, vocabulary, training)
    weights, base_hazard = fit_noisy_or(
        toxic_features,
        num_examples,
        linear_costs,
        deltas,
        training.pairing * delta_counts,
    )
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], base_hazard)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label: 1 if score >= threshold, else 0.

    The score depends only on the full ``text``, so duplicate rows get the same score. Null or empty
    text gets the minimum score. ``keep`` lists the input columns to retain, by default all except
    any existing ``score`` or ``predicted``. Empty input returns no rows.
    """

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = model.scores(texts)
        return scores, (scores >= threshold).astype(np.int32)

    return annotate(documents, predict, "score double, predicted int", keep)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    share_library(documents.sparkSession)

    @arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([model.scores(chunk["text"]) for chunk in chunks])
            < threshold
        )

    return documents.where(is_clean(sanitize_utf8("text")))


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.where(isnotnull("doc_id") & isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    # Safe to broadcast: the sample is capped at max_rows.
    labelled_texts = documents.select("doc_id", sanitize_utf8("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_texts.distinct().drop("doc_id")


def _select_toxic_features(
    examples: DataFrame, toxic_rate: float, training: Training
) -> pa.Table:
    """Select features overrepresented in toxic texts, with their clean counts and G statistics."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            text_indices, hashes, values = extract_features(
                distinct_words(chunk["text"])
            )
            offsets = run_offsets(hashes)
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_indices]
            sums = [
                segment_sums(values * mask, offsets, float)
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [hashes[offsets[:-1]], *sums], ["feature", "toxic", "clean"]
            )

    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")

    def g_test_term(observed: Column, prior: float) -> Column:
        return when(
            observed > 0,
            2 * observed * log(observed / (toxic_count + clean_count) / prior),
        ).otherwise(0)

    g_statistic = g_test_term(toxic_count, toxic_rate) + g_test_term(
        clean_count, 1 - toxic_rate
    )
    evidence = when(toxic_count > toxic_rate * (toxic_count + clean_count), g_statistic)
    selected_features = (
        map_batches(
            examples, count_features, "feature long, toxic double, clean double"
        )
        .groupBy("feature")
        .agg(clean_count.alias("clean_counts"), evidence.alias("evidence"))
        .where(col("evidence") >= training.min_evidence)
    )
    return selected_features.toArrow().sort_by("feature")


def _build_feature_matrix(examples: DataFrame, vocabulary: np.ndarray) -> SparseMatrix:
    """Build a sparse matrix of feature values with one row per sampled example."""

    def vectorize(texts: pa.Array) -> list[pa.ListArray]:
        return _to_sparse_rows(
            len(texts), *extract_known_features(distinct_words(texts), vocabulary)
        )

    return _to_sparse_matrix(
        annotate(examples, vectorize, _SPARSE_ROW_SCHEMA, keep=["toxic"]).toArrow(),
        vocabulary,
    )


def _build_counterfactual_matrix(
    examples: DataFrame, vocabulary: np.ndarray, training: Training
) -> tuple[SparseMatrix, np.ndarray]:
    """Return the distinct per-sentence feature deltas from identity term swaps, and their counts."""
    swapper = IdentityTermSwapper(training.identity_terms)
    term_hashes = hash_words(swapper.terms)

    def generate_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = distinct_words(chunk["text"])
            identity_texts = chunk["text"].take(
                np.unique(words.owners[np.isin(words.hashes(), term_hashes)])
            )
            pairs = [
                pair
                for text in identity_texts.to_pylist()
                for pair in swapper.pairs(text)
            ]
            if pairs:
                yield pa.record_batch(
                    _compute_feature_deltas(pairs, vocabulary), ["places", "values"]
                )

    deltas = (
        map_batches(examples, generate_deltas, _SPARSE_ROW_SCHEMA)
        .groupBy("places", "values")
        .count()
        .toArrow()
    )
    return _to_sparse_matrix(deltas, vocabulary), deltas["count"].to_numpy()


def _compute_feature_deltas(
    pairs: list[tuple[str, str]], vocabulary: np.ndarray
) -> list[pa.ListArray]:
    """Subtract each counterfactual's feature vector from that of its original sentence."""
    sentences = pa.array([sentence for pair in pairs for sentence in pair])
    text_indices, feature_indices, values = extract_known_features(
        distinct_words(sentences), vocabulary
    )
    packed_keys, inverse = np.unique(
        text_indices // 2 << 32 | feature_indices, return_inverse=True
    )
    deltas = np.bincount(inverse, np.where(text_indices % 2, -values, values)).astype(
        float
    )
    packed_keys = packed_keys[deltas != 0]
    return _to_sparse_rows(
        len(pairs), packed_keys >> 32, packed_keys & 0xFFFFFFFF, deltas[deltas != 0]
    )


def _to_sparse_rows(
    count: int, row_indices: np.ndarray, *columns: np.ndarray
) -> list[pa.ListArray]:
    return [
        to_list_array(column, np.searchsorted(row_indices, np.arange(count + 1)))
        for column in columns
    ]


def _to_sparse_matrix(table: pa.Table, vocabulary: np.ndarray) -> SparseMatrix:
    row_indices = pc.list_parent_indices(table["places"]).to_numpy()
    feature_indices, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("places", "values")
    )
    return SparseMatrix(
        row_indices, feature_indices, values, (len(table), len(vocabulary))
    )
