"""Streaming Parquet source for the ledger, with exactly-once micro-batch processing."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from weekone.schemas import LEDGER, WORKING_NAMES
from weekone.sources.columns import conform_to_schema
from weekone.sources.tables import TableMetadata, Table

# By default, Spark skips files more than a week older than the latest file it has seen.
_FILE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. On restart, Spark replays the last one with the same batch ID."""

    rows: DataFrame
    number: int
    stream_id: str

    def missing_from(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to ``table``."""
        return table.noted(self._key(), -1) < self.number

    def notes(self, **extra: Any) -> TableMetadata:
        """Return the commit metadata that tags a write with this batch's ID."""
        return {self._key(): self.number, **extra}

    def _key(self) -> str:
        return f"last_batch_of_{self.stream_id}"


@dataclass(frozen=True)
class Feed:
    """An input directory of ledger files and one job's checkpoint location.

    Without an ``interval``, the job processes the available files and returns. With one, such as
    ``"5 minutes"``, it keeps running. Each stream needs its own ``progress`` directory.
    """

    inbox: str
    progress: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the ledger as a stream, with columns renamed to their working names.

        If any files exist, one is validated first, since Spark reads a missing column as null.
        """
        try:
            existing_df = spark.read.parquet(
                self.inbox, recursiveFileLookup=True, mergeSchema=False
            )
            conform_to_schema(existing_df, LEDGER, self.inbox, strict=True)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        reader = spark.readStream.schema(LEDGER).options(**_FILE_OPTIONS)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.inbox).withColumnsRenamed(WORKING_NAMES)

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[MicroBatch], Any],
        tables: Sequence[Table],
        mode: str = "append",
    ) -> None:
        """Pass each micro-batch of ``stream_df`` to ``process_batch``, which writes to ``tables``.

        Data that this run wrote and later superseded is deleted at the start of the next batch,
        which gives in-flight readers the time between two batches to finish.
        """
        spark = stream_df.sparkSession

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            for table in tables:
                table.discard_superseded()
            stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            process_batch(MicroBatch(batch_df, batch_id, stream_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        with ExitStack() as stack:
            for table in tables:
                stack.enter_context(table.sole_writer())
            query = writer.option(
                "checkpointLocation", f"{self.progress}/stream"
            ).start()
            stack.callback(query.stop)
            query.awaitTermination()
