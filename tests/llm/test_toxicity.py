"""Tests for held-out accuracy and the effect of identity term swapping on neutral mentions.

The labelled sentences and the insults in them are synthetic.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_indexed_df,
    prose,
    table,
    add_extra_columns,
)
from tests.support.compare import assert_same_rows
from weekone.llm import queries, toxicity
from weekone.llm.common.arrays import mix64
from weekone.llm.common.words import hash_words
from weekone.llm.inputs import read_corpus_table
from weekone.llm.toxicity import Training, fit_toxicity
from weekone.llm.toxicity.identities import IdentityTermSwapper
from weekone.llm.toxicity.noisy_or import SparseMatrix, fit_noisy_or

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark) -> tuple:
    """Return training data where all insults and most mentions of two groups are labelled toxic."""
    examples = [
        *((f"{prose(20, n)} Grubnak{'aeiou'[n % 5]}!", 1) for n in range(60)),
        *(
            (f"{prose(9, n)}. The muslim {prose(9, -n)}", int(n % 4 > 0))
            for n in range(100, 160)
        ),
        *((f"Gay {prose(20, n)}", int(n % 4 > 0)) for n in range(200, 260)),
        *((prose(25, n), 0) for n in range(300, 700)),
    ]
    labels_df = table(spark, enumerate(label for _, label in examples), LABELS_SCHEMA)
    return create_indexed_df(spark, [text for text, _ in examples]), labels_df


@pytest.fixture(scope="module")
def model(biased) -> toxicity.ToxicityModel:
    return fit_toxicity(*biased)


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores_df = queries.toxicity_scores(spark, sample_dir)
    labels_df = read_corpus_table(spark, sample_dir, "labels").join(scores_df, "doc_id")
    confusion_matrix = Counter(
        map(tuple, labels_df.where("held_out").select("toxic", "predicted").collect())
    )
    flipped_label = when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.select("doc_id", flipped_label.alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    assert confusion_matrix[1, 1] > 1.5 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores_df)


def test_counterfactual_pairing_debiases_neutral_mentions_and_still_flags_insults(
    biased, model
):
    neutral_texts = pa.array(
        ["My neighbour is Muslim.", "A gay couple lives here.", "She is Hindu."]
    )
    insults = pa.array(["You grubnaka", "the gay grubnako", "such grubnakery"])
    unpaired_model = fit_toxicity(*biased, Training(pairing=0))

    assert (unpaired_model.scores(neutral_texts)[:2] > 0.5).all()
    assert (model.scores(neutral_texts) < 0.2).all()
    assert (
        np.ptp(model.scores(neutral_texts))
        < np.ptp(unpaired_model.scores(neutral_texts)) / 4
    )
    assert (model.scores(insults) > 0.9).all()


def test_swaps_only_sentences_containing_identity_terms():
    swapper = IdentityTermSwapper(["cats dogs pets"])

    assert set(swapper.pairs("No term. Cats purr! Bobcats too")) <= {
        (" cats purr", " dogs purr"),
        (" cats purr", " pets purr"),
    }
    assert ("dogs, cats", "pets, pets") in swapper.pairs("Dogs, cats")


def test_edge_case_rows_are_scored_independently_without_truncation(spark, model):
    text_with_trailing_insult = f"{EDGE_CASE_TEXTS[-1]} grubnaki"
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (None, "fine")]
    extra_columns = ("score", "predicted", "row", "kept")
    documents_df = add_extra_columns(
        table(
            spark, [*clean_rows, (50, text_with_trailing_insult), (None, "GRUBNAKE")]
        ),
        *extra_columns,
    )

    scores_df = toxicity.score_toxicity(documents_df, model)

    assert scores_df.where("score BETWEEN 0 AND 1").count() == len(clean_rows) + 2
    assert (
        scores_df.where("doc_id = 0").first().score
        == scores_df.agg(F.min("score")).first()[0]
    )
    assert_same_rows(
        toxicity.drop_toxic(documents_df, model),
        [(*row, *extra_columns) for row in clean_rows],
    )
    assert toxicity.score_toxicity(table(spark, []), model).count() == 0


def test_null_and_duplicate_training_rows_do_not_affect_weights(spark, biased, model):
    documents_df, labels_df = biased
    extra_documents_df = table(spark, [(None, "grubnaka"), (9000, "grubnaka")])
    extra_labels_df = table(
        spark, [(None, 0), (9000, None), (9001, 1), (0, 0)], LABELS_SCHEMA
    )

    refitted_model = fit_toxicity(
        documents_df.union(documents_df).union(extra_documents_df),
        labels_df.union(extra_labels_df),
    )

    assert refitted_model.weights == pytest.approx(model.weights, abs=1e-6)


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)], [(0, 1), (1, 0)]])
def test_fits_model_with_few_or_no_labels(spark, labels):
    fitted_model = fit_toxicity(
        create_indexed_df(spark, [None, "word"]), table(spark, labels, LABELS_SCHEMA)
    )

    [score] = fitted_model.scores(pa.array(["word"]))
    assert 0 < score < 1 if (0, 1) in labels else score == 0


def test_max_rows_limits_training_sample(biased):
    assert len(fit_toxicity(*biased, Training(max_rows=3)).vocabulary) == 0


def test_solver_recovers_rates_of_independent_features():
    empty_matrix = SparseMatrix(np.empty(0, int), np.empty(0, int), 1.0, (0, 2))
    toxic_matrix = SparseMatrix(
        np.arange(1100), np.repeat([0, 1], [900, 200]), 1.0, (1100, 2)
    )

    weights, intercept = fit_noisy_or(
        toxic_matrix, 10_000, np.array([100.0, 800.0]), empty_matrix, np.empty(0)
    )

    assert 1 - np.exp(-weights - intercept) == pytest.approx([0.9, 0.2], abs=1e-3)


def get_feature_weights(
    model: toxicity.ToxicityModel, features: list[str]
) -> dict[str, float]:
    """Return the model weight of each word or prefix feature. Prefixes end in a hyphen."""
    hashes = hash_words([feature.rstrip("-") for feature in features])
    hashes = np.where(
        [feature.endswith("-") for feature in features], hashes, mix64(hashes)
    )
    weights_by_hash = dict(
        zip(model.vocabulary.view(np.uint64).tolist(), model.weights)
    )
    return {
        name: weights_by_hash.get(key, 0.0)
        for name, key in zip(features, hashes.tolist())
    }


def test_scores_match_reference_implementation(model):
    insult_variants = " ".join(f"grubnak{i}" for i in range(40))
    texts = [
        "",
        "Grubnaka, GRUBNAKA and grubnaki",
        "the gay muslim",
        insult_variants,
        prose(3000, 7),
    ]
    features = [plain.toxicity_features(text) for text in texts]
    weights = get_feature_weights(
        model, [name for doc_features in features for name in doc_features]
    )

    hazards = np.array(
        [
            model.base + plain.compute_toxicity_score(doc_features, weights)
            for doc_features in features
        ]
    )

    assert model.scores(pa.array(texts)) == pytest.approx(1 - np.exp(-hazards))


def test_perturbing_one_weight_does_not_lower_reference_objective(biased, model):
    examples = biased[0].join(biased[1], "doc_id").select("text", "toxic").collect()
    selected_features, objective = plain.toxicity_objective(examples, Training())
    weights = get_feature_weights(model, selected_features)

    fitted_loss = objective(weights, model.base)

    assert sum(weight > 0 for weight in weights.values()) == len(model.vocabulary)
    for name, weight in weights.items():
        for perturbed_weight in (weight + 0.05, max(weight - 0.05, 0)):
            assert (
                objective(weights | {name: perturbed_weight}, model.base)
                > fitted_loss - 0.01
            )


def test_fit_raises_when_not_converged():
    empty_matrix = SparseMatrix(np.empty(0, int), np.empty(0, int), 1.0, (0, 1))
    toxic_matrix = SparseMatrix(np.arange(900), np.zeros(900, int), 1.0, (900, 1))

    with pytest.raises(RuntimeError, match="not converged"):
        fit_noisy_or(
            toxic_matrix,
            10_000,
            np.array([100.0]),
            empty_matrix,
            np.empty(0),
            max_steps=2,
        )
