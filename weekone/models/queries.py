"""Modelling queries over a data directory. Models are saved in the session's checkpoint directory."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weekone.defaults import FIRST_RUN_DATE, LAST_RUN_DATE, RUN_DATE
from weekone.models import (
    ablation,
    bands,
    decisions,
    evidence,
    outliers,
    risk,
    scorecard,
    segments,
)
from weekone.models.scorecard import Scorecard
from weekone.plans import daily, historical
from weekone.scratch import materialize, new_scratch_path
from weekone.sources.dataset import Dataset
from weekone.sources.inputs import Inputs


def feature_evidence_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's weight of evidence by decile and its information value."""
    return evidence.weight_of_evidence(_labelled_features(spark, data_dir))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC and KS statistic, by cohort and overall."""
    return evidence.feature_separation(_labelled_features(spark, data_dir))


def monotone_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each feature into bands with a monotonic bad rate, for an explainable scorecard."""
    return bands.fit_monotone_bands(_labelled_features(spark, data_dir))


def logistic_scorecard(
    spark: SparkSession, data_dir: str, penalty: float = scorecard.PENALTY
) -> DataFrame:
    """Predict each account's probability of going bad with a reproducible logistic scorecard."""
    model_path = new_scratch_path(spark, "scorecard")
    return risk.fit_scorecard(spark, *_sources(spark, data_dir), model_path, penalty)


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    penalty: float = scorecard.PENALTY,
) -> DataFrame:
    """Compute the scorecard's cross-validated loss with all six features, and with each left out."""
    return ablation.cross_validate(_labelled_features(spark, data_dir), folds, penalty)


def score_reasons(spark: SparkSession, data_dir: str, reasons: int = 3) -> DataFrame:
    """Rank the features that raise each account's risk most, as required for adverse action notices."""
    return _run_scorecard_report(
        spark, data_dir, partial(decisions.reasons, count=reasons)
    )


def serving_skew(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_RUN_DATE,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Measure training-serving skew when a scorecard fitted on historical rows scores daily rows."""
    daily_features = daily.replay(
        Dataset(spark, data_dir).portfolio(), first_run, last_run
    )
    return _run_scorecard_report(
        spark,
        data_dir,
        lambda history, card: decisions.serving_skew(history, daily_features, card),
    )


def score_cutoffs(
    spark: SparkSession,
    data_dir: str,
    lowest_percent: int = 1,
    highest_percent: int = 99,
) -> DataFrame:
    """Count the bad and good accounts that would be declined at each score cut-off."""

    def build_report(history: DataFrame, card: Scorecard) -> DataFrame:
        return decisions.cutoffs(
            history.select("*", card.p_bad()), lowest_percent, highest_percent
        )

    return _run_scorecard_report(spark, data_dir, build_report)


def risk_scores(
    spark: SparkSession, data_dir: str, split_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Score the accounts from ``split_date`` onwards with a model trained on the earlier ones."""
    work_dir = new_scratch_path(spark, "risk")
    return risk.score_later_accounts(
        spark,
        *_sources(spark, data_dir),
        f"{work_dir}/model",
        f"{work_dir}/quality",
        split_date,
    )


def daily_cohort_scoring(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    first_run: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Score a daily run's accounts with a saved model trained only on earlier outcomes."""
    work_dir, (inputs, outcomes_path) = new_scratch_path(
        spark, "daily-scores"
    ), _sources(spark, data_dir)
    if risk.train_daily_model(
        spark, inputs, outcomes_path, f"{work_dir}/model", first_run, run_date
    ):
        risk.score_daily(
            spark, inputs, f"{work_dir}/model", f"{work_dir}/scores", run_date
        )
    return risk.daily_scores(spark, f"{work_dir}/scores").read()


def risk_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time backtest, retraining the model for each monthly cohort."""
    return risk.backtest(
        spark, *_sources(spark, data_dir), new_scratch_path(spark, "backtest")
    )


def first_week_segments(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Cluster accounts into segments with similar first-week behaviour."""
    model_path = new_scratch_path(spark, "segments")
    return segments.fit_segments(
        spark, Dataset(spark, data_dir).inputs(), model_path, count
    )


def unusual_first_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by first-week outlier score, to surface abuse or data quality issues."""
    return outliers.rank_outliers(
        historical.features(Dataset(spark, data_dir).portfolio())
    )


def _sources(spark: SparkSession, data_dir: str) -> tuple[Inputs, str]:
    dataset = Dataset(spark, data_dir)
    return dataset.inputs(), dataset.path("account_outcomes")


def _run_scorecard_report(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[DataFrame, Scorecard], DataFrame],
) -> DataFrame:
    """Run ``report`` on the historical rows and their scorecard; return no rows if none can be fitted."""
    history = materialize(risk.history_with_outcomes(spark, *_sources(spark, data_dir)))
    card = scorecard.fit(evidence.filter_labelled(history))
    return (
        report(history, card)
        if card
        else report(history, scorecard.EMPTY_SCORECARD).limit(0)
    )


def _labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.filter_labelled(
        risk.history_with_outcomes(spark, *_sources(spark, data_dir))
    )
