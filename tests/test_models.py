"""Tests for models, covering brute-force reference fits and out-of-time accuracy."""

from datetime import date
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit
from tests.support.build import make_feature_row
from tests.support.compare import assert_same_rows, run_reference_sql
from weekone.defaults import RUN_DATE
from weekone.models import ablation, decisions, queries, scorecard, segments
from weekone.models.scaling import Scaling
from weekone.schemas import FEATURES, MODEL_INPUTS
from weekone.sources.columns import create_literal_df
from weekone.sources.tables import Table

SPLIT_DATE = date(2024, 3, 1)


def load_with_outcomes(query_name: str, data_dir: str) -> pd.DataFrame:
    outcomes_df = pd.read_parquet(f"{data_dir}/account_outcomes.parquet")
    df = (
        run_reference_sql(query_name, data_dir)
        .to_pandas()
        .merge(outcomes_df, how="left")
    )
    df["decided_on"] = df.decided_on.where(df.decided_on.notna(), date.max)
    return df.astype({"went_bad": float}).set_index("account_id").sort_index()


@pytest.fixture
def sources(risky_data) -> tuple:
    return risky_data.inputs(), risky_data.path("account_outcomes")


def to_pandas_by_account(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("account_id").sort_index()


def standardize(df: pd.DataFrame, reference_df: pd.DataFrame) -> np.ndarray:
    values, reference = (
        frame[list(MODEL_INPUTS)].to_numpy(float) for frame in (df, reference_df)
    )
    values, reference = (np.sign(x) * np.log1p(abs(x)) for x in (values, reference))
    return (values - reference.mean(axis=0)) / reference.std(axis=0)


def fit_newton_weights(
    train_df: pd.DataFrame, penalty=0.005, excluded_feature=None
) -> np.ndarray:
    feature_mask = [name != excluded_feature for name in MODEL_INPUTS]
    x = np.insert(standardize(train_df, train_df) * feature_mask, 0, 1, axis=1)
    ridge = np.diag([0] + [2 * penalty] * 6)
    weights = np.zeros(7)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - train_df.went_bad.to_numpy()) / len(x) + ridge @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + ridge, gradient)
    return weights


def predict_newton_scores(
    train_df: pd.DataFrame, df: pd.DataFrame, penalty=0.005
) -> np.ndarray:
    intercept, *weights = fit_newton_weights(train_df, penalty)
    return 1 / (1 + np.exp(-intercept - standardize(df, train_df) @ weights))


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    pairwise_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def create_features_df(spark, *feature_values):
    rows = [
        make_feature_row(account_id, "2024-03-07", *values)
        for account_id, values in enumerate(feature_values)
    ]
    return create_literal_df(spark, rows, FEATURES)


def test_constant_features_predict_base_rate_and_single_class_returns_no_model(spark):
    features_df = create_features_df(spark, *[(3, 0.1, 0.7, 1, 1)] * 4)

    model = scorecard.fit(features_df.withColumn("went_bad", col("account_id") == 0))

    assert features_df.select(model.p_bad()).first()[0] == pytest.approx(0.25)
    assert scorecard.fit(features_df.withColumn("went_bad", lit(False))) is None


def test_segments_are_capped_by_distinct_points_and_assigned_to_new_accounts(
    spark, tmp_path
):
    low_usage = (30, 10, 1, 0, 0)
    high_usage = (0, 900, 90, 4, 0)

    segmented_df = segments.segment_accounts(
        create_features_df(spark, low_usage, low_usage, high_usage), str(tmp_path)
    )
    loaded_model = segments.Segments.load(spark, str(tmp_path))
    new_account = loaded_model.assign(
        create_features_df(spark, (1, 800, 80, 3, 2))
    ).first()

    segment_ids = to_pandas_by_account(segmented_df).segment
    assert set(segment_ids) == {1, 2}
    assert segment_ids[0] == segment_ids[1] != segment_ids[2] == new_account.segment


def test_tunes_penalty_with_only_two_training_rows(spark):
    features_df = create_features_df(spark, (1, 5, 1, 0, 0), (9, 50, 7, 1, 1))

    model = scorecard.fit_tuned(
        features_df.withColumn("went_bad", col("account_id") == 0)
    )

    assert model.penalty in set(scorecard.CANDIDATE_PENALTIES) - {scorecard.PENALTY}


def test_reason_rank_ties_are_broken_by_feature_order(spark):
    model = scorecard.Scorecard(Scaling((0.0,) * 6, (1.0,) * 6), (1.0,) * 6, 0.0, 0.0)

    reasons_df = decisions.reasons(create_features_df(spark, (0, 2, 2, 2, 1)), model, 3)

    assert [row.reason_rank for row in reasons_df.collect()] == [
        None,
        2,
        3,
        None,
        None,
        1,
    ]


def test_score_equal_to_cutoff_is_declined(spark):
    scored_df = spark.createDataFrame(
        [(0.29, True), (0.57, None)], "p_bad double, went_bad boolean"
    )

    cutoffs_df = decisions.cutoffs(scored_df, 29, 58).where(
        "cutoff_percent IN (29, 30, 57, 58)"
    )

    assert_same_rows(
        cutoffs_df.select("cutoff_percent", "declined_accounts", "kept_bad_rate"),
        [(29, 2, None), (30, 1, 1.0), (57, 1, 1.0), (58, 0, 1.0)],
    )


def test_ablation_skips_folds_without_model_and_raises_if_not_converged(spark):
    # Fold 1 is empty. The only bad account has the negative ID, which maps to fold 2.
    rows = [
        make_feature_row(n, "2024-03-07", 0, n, 0, 0, 0) for n in (0, 3, 4, 5, 7, -3)
    ]
    labelled_df = create_literal_df(spark, rows, FEATURES).withColumn(
        "went_bad", col("account_id") < 0
    )

    result_df = ablation.cross_validate(labelled_df)

    constant_feature_df = result_df.where("left_out = 'fwnumcash'").select(
        "fold", "test_accounts", "loss_ratio"
    )
    assert_same_rows(constant_feature_df, [(0, 2, 1.0), (3, 1, 1.0), (4, 1, 1.0)])
    with pytest.raises(scorecard.ConvergenceError):
        ablation.cross_validate(labelled_df, max_steps=2)
