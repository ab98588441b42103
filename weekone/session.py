"""SparkSession helpers and the library's default Spark configuration."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up intermediate checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Parquet only skips pages between IN-list values if the list is within this threshold.
    IN_FILTER_THRESHOLD_KEY: "128",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("weekone")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def build_local_session(
    cores: int, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**local_conf, **(conf or {})})


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with the given config overrides, leaving the original session unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # Application-level configs cannot be set at runtime, but are already shared.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
