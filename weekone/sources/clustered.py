"""Tables clustered by account ID for efficient account lookups."""

from collections.abc import Collection
from datetime import date
from itertools import takewhile
from typing import Any
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id
from pyspark.sql.types import StructType

from weekone.operators.pruning import account_id_in
from weekone.sources.columns import create_literal_df
from weekone.sources.tables import TableMetadata, Table, load_number

ROWS_PER_ROW_GROUP = 50_000
ROWS_PER_PAGE = 1_000

_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": ROWS_PER_ROW_GROUP,
    "parquet.page.row.count.limit": ROWS_PER_PAGE,
    # Parquet does not write Bloom filters for dictionary-encoded columns.
    "parquet.enable.dictionary#account_id": False,
    "parquet.bloom.filter.enabled#account_id": True,
    # Each Bloom filter is probed with thousands of IDs at once and sized to its account count.
    "parquet.bloom.filter.fpp#account_id": 1e-5,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#account_id": 8,
    "parquet.bloom.filter.max.bytes": 2**18,
}


class ClusteredTable(Table):
    """A table whose loads are each sorted by ``account_id``, in small row groups and pages.

    ID filters skip row groups using min/max statistics and Bloom filters, then read about one
    page per ID from the remaining groups. If opening every file is too expensive, the table can
    be hash-partitioned by ID into ``buckets`` directories.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, buckets: int = 1
    ):
        if buckets < 1:
            raise ValueError("a table needs at least one bucket")
        super().__init__(spark, location, schema)
        self.buckets = buckets

    def read(self) -> DataFrame:
        return super().read().selectExpr(*self.schema.names)

    def read_accounts(self, account_ids: Collection[int]) -> DataFrame:
        """Read rows for the given accounts without listing files in other buckets."""
        buckets = {
            str(crc32(b"%d" % account_id) % self.buckets) for account_id in account_ids
        }
        partitions = self.folder.matching(f"load=*/bucket={{{','.join(buckets)}}}")
        live_loads = set(self._live_loads())
        paths = [
            self.folder / name for name in partitions if load_number(name) in live_loads
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.where(account_id_in(account_ids))

    def _kind(self) -> dict[str, Any]:
        return {**super()._kind(), "buckets": self.buckets}

    def _save(self, df: DataFrame, location: str) -> None:
        id_hash = coalesce(
            F.crc32(col("account_id").cast("string").cast("binary")), lit(0)
        )
        sort_cols = "bucket", "account_id"
        # Including the source partition ID in the range key splits skewed (pooled) accounts.
        (
            df.withColumns(
                {"bucket": id_hash % self.buckets, "origin": spark_partition_id()}
            )
            .repartitionByRange(*sort_cols, "origin")
            .drop("origin")
            .sortWithinPartitions(*sort_cols)
            .write.options(**_PARQUET_WRITE_OPTIONS)
            .parquet(location, partitionBy="bucket")
        )


class RecentRows(ClusteredTable):
    """A table whose rows expire once ``transaction_date`` precedes a moving cutoff (``horizon``).

    Expired rows are dropped a whole load at a time, which avoids rewriting retained rows.
    """

    def read(self) -> DataFrame:
        return super().read().where(self._is_recent())

    def advance(
        self, df: DataFrame, as_of_date: date, cutoff: date, metadata: TableMetadata
    ) -> None:
        """Append rows received by ``as_of_date`` and expire loads from before ``cutoff``.

        The few future-dated rows in expired loads are carried over to the new load.
        """
        live_loads = self._live_loads()
        expired = list(
            takewhile(
                lambda load: self._notes_of(load)["today"] < str(cutoff), live_loads
            )
        )
        first_live = min(live_loads[len(expired) :], default=self._next_load())
        retention = {
            "today": str(as_of_date),
            "horizon": str(cutoff),
            "first_live_load": first_live,
        }
        combined = self._conform(df).unionByName(self._conform(self._scan(expired)))
        cutoff_unchanged = self.noted("horizon") == retention["horizon"]
        self._write(
            combined.where(col("transaction_date") >= cutoff),
            {**metadata, **retention},
            cutoff_unchanged,
        )

    def _save(self, df: DataFrame, location: str) -> None:
        super()._save(df.where(self._is_recent()), location)

    def _is_recent(self) -> Column:
        return col("transaction_date") >= lit(
            self.noted("horizon", str(date.min))
        ).cast("date")
