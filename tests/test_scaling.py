"""Tests for job scalability: scan pruning, balanced shuffles and a shared checkpoint directory."""

import re

import pytest

from tests.support import golden
from tests.support.plans import get_plan_text
from weekone import scratch
from weekone.operators.bloom import FILTER_BYTES_CONF
from weekone.operators.days import DAY_KEY
from weekone.operators.lookup import filter_card_activity
from weekone.operators.weeks import totals_in_weeks
from weekone.plans import daily, historical
from weekone.rules import DAILY, HISTORICAL
from weekone.session import clone_session
from weekone.sources.dataset import Dataset

FORBIDDEN_OPERATORS = re.compile(
    "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition"
)

# Must be disabled to set Spark core configs on a running session.
REJECT_CORE_CONFS_KEY = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"


def get_shuffle_inputs(plan: str) -> list[str]:
    """Return each Exchange's child operator, whose ID is one lower in a formatted plan."""
    operators = dict(re.findall(r"^\((\d+)\) (\w+)", plan, re.MULTILINE))
    return [
        operators[str(int(operator_id) - 1)]
        for operator_id, name in operators.items()
        if name == "Exchange"
    ]


def test_historical_job_scans_ledger_once_prunes_columns_and_stays_in_jvm(golden_data):
    plan = get_plan_text(historical.features(golden_data.portfolio()))

    assert plan.count("card_transactions.parquet") == 1
    assert not re.search("transaction_reference_number|transaction_id|time_post", plan)
    assert not FORBIDDEN_OPERATORS.search(plan)


@pytest.mark.parametrize("compute", [historical.features])
def test_ledger_rows_are_aggregated_before_every_shuffle(spark, golden_data, compute):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})

    shuffle_inputs = get_shuffle_inputs(
        get_plan_text(compute(Dataset(session, golden_data.folder).portfolio()))
    )

    assert shuffle_inputs
    assert all(operator.endswith("HashAggregate") for operator in shuffle_inputs)


def test_daily_run_prunes_lookback_columns_and_reads_full_rows_for_one_week(
    golden_data,
):
    portfolio = golden_data.portfolio().below(200)
    run_date = golden.RUN_DATE

    lookback_plan = get_plan_text(
        daily.find_week_starts(portfolio, run_date, run_date, DAILY)
    )
    features_plan = get_plan_text(daily.features(portfolio, run_date))

    assert "GreaterThanOrEqual(transaction_date,2023-12-02)" in lookback_plan
    assert "transaction_amount" not in lookback_plan
    assert "GreaterThanOrEqual(transaction_date,2024-03-01)" in features_plan
    assert "LessThan(account_id,200)" in features_plan
    assert not FORBIDDEN_OPERATORS.search(lookback_plan + features_plan)


def test_tables_above_size_limit_are_not_broadcast(shuffling_spark, golden_data):
    portfolio = Dataset(shuffling_spark, golden_data.folder).portfolio()

    assert "Broadcast" not in get_plan_text(historical.features(portfolio))


def test_bloom_filter_is_applied_before_shuffle_when_weeks_exceed_broadcast_limit(
    shuffling_spark, sample_dir
):
    portfolio = Dataset(shuffling_spark, sample_dir).portfolio()
    captured_dfs = []
    activity_df = filter_card_activity(portfolio.ledger, portfolio.lookup, HISTORICAL)

    def capture_and_count(df):
        captured_dfs.append(df)
        return df.groupBy(*DAY_KEY).count()

    daily_counts_df = totals_in_weeks(
        activity_df,
        capture_and_count,
        historical.get_first_weeks(portfolio),
        HISTORICAL,
    )

    assert "Broadcast" not in get_plan_text(daily_counts_df)
    assert "bloom_filter" in get_plan_text(captured_dfs[0])
    assert (
        daily_counts_df.groupBy().sum("count").first()[0]
        <= captured_dfs[0].count()
        < activity_df.count() / 3
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    shared_dir = scratch.new_scratch_path(spark, "shared")
    session = clone_session(
        spark, {REJECT_CORE_CONFS_KEY: "false", scratch.CHECKPOINT_DIR_KEY: shared_dir}
    )

    assert scratch.new_scratch_path(session, "trial").startswith(f"{shared_dir}/trial-")


def test_cloned_session_inherits_settings_without_modifying_original(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    original = clone_session(
        spark,
        {REJECT_CORE_CONFS_KEY: "false", "spark.executor.cores": "3", "own": "kept"},
    )
    original.conf.unset(REJECT_CORE_CONFS_KEY)

    cloned = clone_session(original, {partitions_key: "77"})

    assert (cloned.conf.get("own"), cloned.conf.get(partitions_key)) == ("kept", "77")
    assert original.conf.get(partitions_key) != "77"


def test_materialize_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.conf, "get", lambda name, default: default)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")

    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.materialize(session.range(1))
