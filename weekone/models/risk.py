"""Risk-model jobs: an out-of-time test, daily training and scoring, and a monthly backtest."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, DateType, DoubleType, LongType

from weekone.functions.dates import cohort_month, truncate_to_month
from weekone.models import decisions, scorecard
from weekone.models.evidence import filter_labelled, separation, with_outcomes
from weekone.models.scorecard import Scorecard, bad_probability, log_loss
from weekone.operators.distributions import with_cohorts
from weekone.operators.joins import null_safe_join
from weekone.parallel import fit_in_parallel
from weekone.plans import daily, historical
from weekone.rules import DAILY
from weekone.schemas import HISTORY_LEDGER, OUTCOMES, build_schema
from weekone.scratch import materialize
from weekone.sources.columns import create_literal_df
from weekone.sources.inputs import Inputs, read_table
from weekone.sources.tables import DatedTable, Table

QUALITY_SCHEMA = build_schema(
    cohort_month=DateType(),
    accounts=LongType(),
    labelled_accounts=LongType(),
    mean_p_bad=DoubleType(),
    bad_share=DoubleType(),
    log_loss=DoubleType(),
    auc=DoubleType(),
    ks=DoubleType(),
)

DAILY_SCORES_SCHEMA = build_schema(
    account_id=LongType(),
    seventh_tran_date=DateType(),
    training_accounts=LongType(),
    p_bad=DoubleType(),
)

_MONTHLY_MODELS_SCHEMA = build_schema(
    cohort_month=DateType(),
    training_accounts=LongType(),
    training_bad=LongType(),
    coefficients=ArrayType(DoubleType()),
)


def history_with_outcomes(
    spark: SparkSession, inputs: Inputs, outcomes: str
) -> DataFrame:
    """Return each account's historical features joined with its outcome."""
    features = historical.features(inputs.read(spark, columns=HISTORY_LEDGER))
    return with_outcomes(features, read_table(spark, outcomes, OUTCOMES))


def fit_scorecard(
    spark: SparkSession,
    inputs: Inputs,
    outcomes: str,
    model: str,
    penalty: float = scorecard.PENALTY,
) -> DataFrame:
    """Fit and save a scorecard on all labelled accounts, and score every account with it."""
    history = materialize(history_with_outcomes(spark, inputs, outcomes))
    scored = _save_and_score(
        scorecard.fit(filter_labelled(history), penalty), model, history
    )
    return scored.select(
        "account_id", isnotnull("went_bad").alias("trained_on"), "p_bad"
    )


def explain_scores(
    spark: SparkSession, inputs: Inputs, model: str, reasons: int = 3
) -> DataFrame:
    """Rank the features that raise each account's risk most under a saved scorecard."""
    card = Scorecard.load(spark, model)
    features = historical.features(inputs.read(spark, columns=HISTORY_LEDGER))
    return decisions.reasons(features, card, reasons)


def score_later_accounts(
    spark: SparkSession,
    inputs: Inputs,
    outcomes: str,
    model: str,
    quality: str,
    split_date: date,
) -> DataFrame:
    """Train on first weeks ending before ``split_date``, score the rest and save quality metrics."""
    history = materialize(history_with_outcomes(spark, inputs, outcomes))
    is_before_split = col("seventh_tran_date") < split_date
    card = scorecard.fit_tuned(filter_labelled(history.where(is_before_split)))
    scored = _save_and_score(card, model, history.where(~is_before_split))
    if card:
        Table(spark, quality, QUALITY_SCHEMA).replace(
            quality_by_cohort(with_cohorts(scored))
        )
    return scored.select("account_id", "seventh_tran_date", "went_bad", "p_bad")


def train_daily_model(
    spark: SparkSession,
    inputs: Inputs,
    outcomes: str,
    model: str,
    first_run: date,
    run_date: date,
) -> Scorecard | None:
    """Train and save a model on earlier daily rows and the outcomes known before the run date.

    Training uses daily rows to avoid training-serving skew. Nothing is saved unless both
    classes are present.
    """
    last_run = run_date - timedelta(1)
    if last_run < first_run:
        return None
    portfolio = inputs.read(spark, DAILY.lookback(first_run, last_run))
    replayed = daily.replay(portfolio, first_run, last_run)
    known_outcomes = filter_labelled(read_table(spark, outcomes, OUTCOMES)).where(
        col("decided_on") < run_date
    )
    card = scorecard.fit(
        materialize(daily.earliest_rows(replayed).join(known_outcomes, "account_id"))
    )
    if card:
        card.save(spark, model)
    return card


def score_daily(
    spark: SparkSession, inputs: Inputs, model: str, target: str, run_date: date
) -> DataFrame:
    """Score a daily run's accounts with a saved model, overwriting that date's existing scores."""
    card = Scorecard.load(spark, model)
    features = daily.features(inputs.read(spark, DAILY.lookback(run_date)), run_date)
    training_accounts = lit(card.training_accounts)
    scores = features.withColumns(
        {"training_accounts": training_accounts, "p_bad": card.p_bad()}
    )
    week_end = run_date - timedelta(1)
    return daily_scores(spark, target).replace_period(scores, (week_end, week_end))


def daily_scores(spark: SparkSession, location: str) -> DatedTable:
    """Return the table that :func:`score_daily` writes to."""
    return DatedTable(spark, location, DAILY_SCORES_SCHEMA, "seventh_tran_date")


def backtest(
    spark: SparkSession, inputs: Inputs, outcomes: str, quality: str
) -> DataFrame:
    """Score each monthly cohort with a model trained only on outcomes decided before that month."""
    history = materialize(
        history_with_outcomes(spark, inputs, outcomes).select("*", cohort_month())
    )
    labelled = filter_labelled(history).where(isnotnull("decided_on"))
    available_month = greatest("cohort_month", truncate_to_month("decided_on"))

    def fit_monthly_model(month: date) -> tuple | None:
        card = scorecard.fit(labelled.where(available_month < month))
        return card and (
            month,
            card.training_accounts,
            card.training_bad,
            card.log_coefficients(),
        )

    months = [
        row.cohort_month for row in history.select("cohort_month").distinct().collect()
    ]
    model_rows = fit_in_parallel(spark, fit_monthly_model, months)
    models = create_literal_df(spark, filter(None, model_rows), _MONTHLY_MODELS_SCHEMA)
    # Safe to broadcast: there is at most one model per calendar month.
    scored = history.join(broadcast(models), "cohort_month").select(
        "account_id",
        "cohort_month",
        "training_accounts",
        "training_bad",
        "went_bad",
        bad_probability(col("coefficients")),
    )
    Table(spark, quality, QUALITY_SCHEMA).replace(quality_by_cohort(scored))
    return scored


def quality_by_cohort(scored: DataFrame) -> DataFrame:
    """Compute calibration and discrimination metrics for ``p_bad`` on each cohort's labelled accounts."""
    is_labelled = isnotnull("went_bad")
    p_bad = col("p_bad")
    calibration = scored.groupBy("cohort_month").agg(
        count("*").alias("accounts"),
        count("went_bad").alias("labelled_accounts"),
        avg(when(is_labelled, p_bad)).alias("mean_p_bad"),
        avg(col("went_bad").cast("double")).alias("bad_share"),
        avg(when(is_labelled, log_loss(p_bad))).alias("log_loss"),
    )
    discrimination = separation(
        filter_labelled(scored).withColumn("value", p_bad), ["cohort_month"]
    )
    return null_safe_join(calibration, discrimination, ["cohort_month"], "left").select(
        QUALITY_SCHEMA.names
    )


def _save_and_score(
    card: Scorecard | None, location: str, features: DataFrame
) -> DataFrame:
    """Save the scorecard and score ``features``; if ``card`` is None, save nothing and return no rows."""
    if card is None:
        return features.withColumn("p_bad", lit(None).cast("double")).limit(0)
    card.save(features.sparkSession, location)
    return features.select("*", card.p_bad())
