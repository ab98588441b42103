"""Tests that operators return the same rows when part of every shuffle is lost and recomputed."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, reflect

from weekone.llm import queries
from weekone.llm.inputs import read_corpus_table


class ShuffleLossInjector:
    """Simulates executor loss by unregistering every other shuffle map output."""

    def __init__(self, spark: SparkSession):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        self._shuffles = spark_env.mapOutputTracker().shuffleStatuses()
        self._executor = spark_env.blockManager().blockManagerId()
        self._next_shuffle = spark._jsc.sc().newShuffleId
        self._seen = self._next_shuffle()
        self.lost = 0

    def strike(self, df: DataFrame) -> DataFrame:
        """Compute ``df``, then drop map outputs so the next action mixes old and recomputed ones."""
        df.collect()
        first_shuffle_id, self._seen = self._seen, self._next_shuffle()
        for shuffle_status in map(
            self._shuffles.get, range(first_shuffle_id, self._seen)
        ):
            if shuffle_status.isDefined():
                for map_index in range(
                    0, shuffle_status.get().numAvailableMapOutputs(), 2
                ):
                    shuffle_status.get().removeMapOutput(map_index, self._executor)
                    self.lost += 1
        return df


@pytest.fixture(scope="module")
def corpus_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write each sample table as multiple files so that its scan runs multiple tasks."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "pages", "benchmark"):
        df = read_corpus_table(spark, sample_dir, name)
        df.repartition(4).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.shard_assignments,
        queries.archived_captures,
        queries.benchmark_contamination,
        queries.texts_without_boilerplate,
        queries.near_duplicate_groups,
        queries.jaccard_components,
        queries.phrase_collocations,
    ],
)
def test_shuffle_loss_does_not_change_results(
    shuffling_spark, corpus_dir, monkeypatch, query
):
    baseline_df = query(shuffling_spark, corpus_dir)
    expected = Counter(baseline_df.collect())
    injector = ShuffleLossInjector(shuffling_spark)
    checkpoint = type(baseline_df).checkpoint
    monkeypatch.setattr(
        type(baseline_df), "checkpoint", lambda df: checkpoint(injector.strike(df))
    )

    rows = injector.strike(query(shuffling_spark, corpus_dir)).collect()

    assert injector.lost
    assert Counter(rows) == expected


def test_shuffle_loss_exposes_nondeterministic_plan(shuffling_spark):
    nano_time = reflect(lit("java.lang.System"), lit("nanoTime"))
    injector = ShuffleLossInjector(shuffling_spark)
    df = (
        shuffling_spark.range(4, numPartitions=4)
        .select("id", nano_time)
        .repartition("id")
    )
    baseline_rows = set(df.collect())

    assert len(baseline_rows & set(injector.strike(df).collect())) == 2
