import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import awkward, golden, risky
from tests.support.build import write_dataset
from tests.support.worked import ACCOUNTS
from weekone.operators.joins import BROADCAST_BYTES_CONF
from weekone.session import build_local_session, clone_session
from weekone.sources.dataset import Dataset

# Tests run many small plans, so favor fast JIT compilation over peak performance.
SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    warehouse_dir = str(tmp_path_factory.mktemp("catalog"))
    session = build_local_session(
        8, {**SETTINGS, "spark.sql.warehouse.dir": warehouse_dir}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Session that mimics large-scale plans: no broadcast joins or partition coalescing."""
    settings = {
        BROADCAST_BYTES_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Results must not depend on the session time zone, so use one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return clone_session(spark, settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture(scope="session")
def golden_data(spark, tmp_path_factory) -> Dataset:
    return Dataset(spark, golden.write(tmp_path_factory.mktemp("golden")))


@pytest.fixture(scope="session")
def risky_data(spark, tmp_path_factory) -> Dataset:
    return Dataset(spark, risky.write(tmp_path_factory.mktemp("risky")))


@pytest.fixture
def worked(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a helper that runs a named query against a hand-written ledger."""

    def run_query(
        query, ledger, accounts=ACCOUNTS, tables=None, **parameters
    ) -> DataFrame:
        input_tables = {
            "card_transactions": ledger,
            "card_accounts": accounts,
            **(tables or {}),
        }
        return query(spark, write_dataset(tmp_path, **input_tables), **parameters)

    return run_query
