"""Parquet tables with atomic writes.

Spark writes each run to a hidden staging directory, and one rename commits it as the table's next
``load=<number>`` partition. Committed files are immutable, so an interrupted run leaves the table
unchanged and readers are never affected. An append-only table is an ordinary partitioned Parquet
directory; :mod:`weekone.sources.stored` opens a table of any type.

The file system must support atomic directory renames, as HDFS and POSIX file systems do, and each
table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, when
from pyspark.sql.types import BooleanType, DataType, DateType, LongType, StructType

from weekone.functions.dates import Period, truncate_to_month
from weekone.schemas import SchemaError, build_schema
from weekone.sources.columns import conform_to_schema, create_literal_df
from weekone.sources.folders import Folder

log = logging.getLogger(__name__)

TableMetadata = Mapping[str, Any]

METADATA_FILE = "_notes.json"


class Table:
    """A table that supports appends, matching columns by name.

    A write can include ``notes``: JSON metadata that is committed atomically with its rows and
    retained until a later write changes it. Jobs checkpoint their progress in this metadata, so
    that progress and data always stay consistent.
    """

    max_loads = 24

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, location)
        self._own_listing: list[int] | None = None
        self._latest_notes: tuple[int, dict[str, Any]] = 0, {}

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written."""
        return self._scan(self._live_loads()).drop("load")

    def read_newest(self, predicate: Callable[[TableMetadata], bool]) -> DataFrame:
        """Read the appends made after the most recent one whose metadata fails ``predicate``."""
        loads = takewhile(
            lambda load: predicate(self._notes_of(load)), reversed(self._live_loads())
        )
        return self._scan(list(loads)).drop("load")

    def append(self, df: DataFrame, notes: TableMetadata | None = None) -> DataFrame:
        """Append ``df`` and return its rows as stored."""
        load = self._write(self._conform(df), notes)
        return self._scan([load]).selectExpr(*self.schema.names)

    def append_any(self, df: DataFrame, notes: TableMetadata | None = None) -> None:
        """Append ``df`` if it is not empty; otherwise commit neither data nor metadata."""
        self._write(self._conform(df), notes, unless_empty=True)

    def replace(self, df: DataFrame, notes: TableMetadata | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return its rows as stored."""
        return self.append(df, {**(notes or {}), "first_live_load": self._next_load()})

    def noted(self, key: str, default: Any = None) -> Any:
        """Return the latest metadata value for ``key``."""
        return self._notes().get(key, default)

    def fold(self) -> None:
        """Compact the latest appends into one load whenever a generation exceeds ``max_loads``.

        Both the number of live loads and the write amplification grow logarithmically with the
        number of appends.
        """
        while live_loads := self._live_loads():
            compactions = self.noted("folds", [])
            generations = {
                compaction["load"]: compaction["generation"]
                for compaction in compactions
            }
            generation = generations.get(live_loads[-1], 0)
            to_compact = list(
                takewhile(
                    lambda load: generations.get(load, 0) == generation,
                    live_loads[::-1],
                )
            )
            if len(to_compact) <= self.max_loads:
                return
            preceding_load = max(live_loads[: -len(to_compact)], default=0)
            compaction = {
                "after": preceding_load,
                "load": self._next_load(),
                "generation": generation + 1,
            }
            earlier_compactions = [
                other for other in compactions if other["load"] <= preceding_load
            ]
            self._write(
                self._scan(to_compact).drop("load"),
                {"folds": [*earlier_compactions, compaction]},
            )

    def superseded(self) -> list[str]:
        """List the directories that reads no longer need, for the owner's retention policy."""
        archive = self.folder.archive_folder()
        load_paths = [
            self.folder / _format_load_partition(load)
            for load in self._superseded_loads()
        ]
        return [*(archive / name for name in archive.entries()), *load_paths]

    def archive_superseded(self) -> None:
        """Move superseded loads to the archive, hiding them from plain Parquet readers."""
        for load in self._superseded_loads():
            self.folder.archive(_format_load_partition(load))

    @contextmanager
    def sole_writer(self) -> Iterator[None]:
        """Cache the directory listing and track loads in memory, for a run with many writes."""
        self._own_listing = self._loads()
        try:
            yield
        finally:
            self._own_listing = None

    def discard_superseded(self) -> None:
        """Delete only the superseded loads that this instance committed."""
        for load in self._superseded_loads():
            if self.folder.discard(_format_load_partition(load)) and self._own_listing:
                self._own_listing.remove(load)

    def _kind(self) -> dict[str, Any]:
        """Return the class name and arguments that :func:`find_table` uses to reopen the table."""
        return {"name": type(self).__name__}

    def _loads(self) -> list[int]:
        if self._own_listing is not None:
            return self._own_listing
        entries = self.folder.entries()
        if not all(entry.startswith("load=") for entry in entries):
            raise ValueError(
                f"{self.folder.location} holds files that are not loads of a table"
            )
        return list(map(load_number, entries))

    def _next_load(self) -> int:
        """Return the next load number; fail if the stored schema or table type does not match."""
        loads = self._loads()
        self._require_noted(loads, schema=self.schema.simpleString(), kind=self._kind())
        return max(loads, default=0) + 1

    def _live_loads(self) -> list[int]:
        loads = self._loads()
        metadata = self._require_noted(loads, kind=self._kind())
        first_live = metadata.get("first_live_load", 0)
        rewritten = set(metadata.get("rewritten_loads", ()))
        superseded = [
            rewritten,
            *(range(c["after"] + 1, c["load"]) for c in metadata.get("folds", ())),
        ]
        return [
            load
            for load in loads
            if load >= first_live and not any(load in group for group in superseded)
        ]

    def _superseded_loads(self) -> list[int]:
        return sorted(set(self._loads()) - set(self._live_loads()))

    def _require_noted(self, loads: Sequence[int], **expected: Any) -> dict[str, Any]:
        metadata = self._notes(loads)
        for key, expected_value in expected.items():
            if metadata.get(key, expected_value) != expected_value:
                raise SchemaError(
                    f"{self.folder.location} holds another table, of {metadata[key]}"
                )
        return metadata

    def _notes(self, loads: Sequence[int] | None = None) -> dict[str, Any]:
        latest_load = max(self._loads() if loads is None else loads, default=0)
        if latest_load != self._latest_notes[0]:
            self._latest_notes = latest_load, (
                self._notes_of(latest_load) if latest_load else {}
            )
        return self._latest_notes[1]

    def _notes_of(self, load: int) -> dict[str, Any]:
        return json.loads(
            self.folder.read_text(f"{_format_load_partition(load)}/{METADATA_FILE}")
        )

    def _scan(self, loads: Sequence[int], **extra_columns: DataType) -> DataFrame:
        schema = build_schema(*self.schema, **extra_columns, load=LongType())
        if not loads:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.location)
        return reader.parquet(
            *(self.folder / _format_load_partition(load) for load in loads)
        )

    def _conform(self, df: DataFrame, **extra_columns: DataType) -> DataFrame:
        schema = build_schema(*self.schema, **extra_columns)
        return conform_to_schema(df, schema, f"the input for {self.folder.location}")

    def _save(self, df: DataFrame, location: str) -> None:
        df.write.parquet(location)

    def _write(
        self, df: DataFrame, notes: TableMetadata | None, unless_empty: bool = False
    ) -> int:
        load = self._next_load()
        with self.folder.staging() as staging_dir:
            staged_path = f"{staging_dir}/rows"
            self._save(df, staged_path)
            reader = self.spark.read.schema(df.schema)
            if not (unless_empty and reader.parquet(staged_path).isEmpty()):
                self._publish(staged_path, load, notes)
        return load

    def _publish(
        self, staged_path: str, load: int, notes: TableMetadata | None = None
    ) -> None:
        """Commit the staged files as ``load``; fail if a concurrent writer committed it first."""
        table_definition = {"schema": self.schema.simpleString(), "kind": self._kind()}
        metadata = {**self._notes(), **(notes or {}), **table_definition}
        Folder(self.spark, staged_path).write_text(METADATA_FILE, json.dumps(metadata))
        self.folder.adopt(staged_path, _format_load_partition(load))
        if self._own_listing is not None:
            self._own_listing.append(load)
        log.info("published %s", self.folder / _format_load_partition(load))


def append_routed(
    df: DataFrame, route: Column, tables: Mapping[str, Table]
) -> dict[str, DataFrame]:
    """Append each row to the table named by ``route``, computing ``df`` only once.

    The tables must share a file system and are committed in the order given. If a run fails
    before the last commit, the next run supersedes its writes to the other tables. Each table's
    files also contain the others' columns, as nulls. Returns each table's new rows, as stored.
    """
    loads = {name: table._next_load() for name, table in tables.items()}
    *_, last_table_name = tables
    # The last table's next load identifies the run, so retries share an ID until one succeeds.
    run_id = tables[last_table_name].folder / _format_load_partition(
        loads[last_table_name]
    )

    def build_run_metadata(name: str) -> TableMetadata:
        previous_run_id, load = tables[name].noted("routed_run", (None, None))
        rewritten = tables[name].noted("rewritten_loads", []) + (
            [load] if previous_run_id == run_id else []
        )
        return {"routed_run": (run_id, loads[name]), "rewritten_loads": rewritten}

    def nullify_if_unused(column: str) -> Column:
        table_names = [
            name for name, table in tables.items() if column in table.schema.names
        ]
        return when(col("route").isin(table_names), col(column))

    shared_columns = set.intersection(
        *(set(table.schema.names) for table in tables.values())
    )
    routed_df = df.withColumn("route", route).withColumns(
        {
            column: nullify_if_unused(column)
            for column in df.columns
            if column not in shared_columns
        }
    )
    with next(iter(tables.values())).folder.staging() as staging_dir:
        staged_folder = Folder(df.sparkSession, f"{staging_dir}/rows")
        routed_df.write.parquet(staged_folder.location, partitionBy="route")
        for name, table in tables.items():
            if not staged_folder.has(f"route={name}"):
                df.limit(0).write.parquet(staged_folder / f"route={name}")
            table._publish(
                staged_folder / f"route={name}", loads[name], build_run_metadata(name)
            )
    return {
        name: table._scan([loads[name]]).drop("load") for name, table in tables.items()
    }


class KeyedTable(Table):
    """A merge-on-read table with one current row per key.

    A merge writes only the changed rows. Reads deduplicate by key, keeping the row with the
    highest value in the ``precedence`` column, if configured, and then the most recently written.
    A merge compacts the table once it exceeds ``max_loads`` live loads; an append never does.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str] = ("account_id",),
        precedence: str | None = None,
    ):
        super().__init__(spark, location, schema)
        self.key = list(key)
        self.precedence = precedence

    def read(self) -> DataFrame:
        loads = self._live_loads()
        df = self._scan(loads, deleted=BooleanType())
        if len(loads) > 1:
            sort_order = [desc(name) for name in (self.precedence, "load") if name]
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(*sort_order)
            )
            df = df.withColumn("place", row_number).where("place = 1")
        return df.where("deleted IS NOT TRUE").selectExpr(*self.schema.names)

    def merge(
        self,
        df: DataFrame,
        delete: Column | None = None,
        notes: TableMetadata | None = None,
    ) -> None:
        """Upsert ``df`` (one row per key) and delete the keys where ``delete`` is true."""
        changes_df = df.withColumn("deleted", lit(False) if delete is None else delete)
        self._write(self._conform(changes_df, deleted=BooleanType()), notes)
        self.fold()

    def fold(self) -> None:
        if len(self._live_loads()) > self.max_loads:
            self.replace(self.read())

    def _kind(self) -> dict[str, Any]:
        return {**super()._kind(), "key": self.key, "precedence": self.precedence}


class DatedTable(Table):
    """A table that is read and overwritten by date range.

    It is partitioned by month and each file is sorted by date, so reads benefit from partition
    pruning and row group skipping. Rows with a null date have their own partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        date_column: str = "transaction_date",
    ):
        super().__init__(spark, location, schema)
        self.date_column = date_column
        self.day = col(date_column)

    def read(self, period: Period | None = None) -> DataFrame:
        """Return the current rows, filtered to ``period`` if given."""
        periods = self._periods()
        loads = [
            load
            for load, load_period in periods.items()
            if _periods_overlap(load_period, period)
        ]
        df = self._scan(loads, month=DateType())
        overwriting_loads = [
            when(self.day.between(*periods[load]), load)
            for index, load in enumerate(loads)
            if periods[load]
            and any(
                _periods_overlap(periods[earlier], periods[load])
                for earlier in loads[:index]
            )
        ]
        if overwriting_loads:
            df = df.where(col("load") >= greatest(*overwriting_loads, lit(0)))
        if period:
            month_bounds = [day.replace(day=1) for day in period]
            df = df.where(
                col("month").between(*month_bounds) & self.day.between(*period)
            )
        return df.selectExpr(*self.schema.names)

    def replace_period(
        self, df: DataFrame, period: Period, notes: TableMetadata | None = None
    ) -> DataFrame:
        """Overwrite ``period`` with the rows of ``df`` that fall within it."""
        start, end = period
        periods = {load: bounds for load, bounds in self._periods().items() if bounds}
        covered_loads = [
            load
            for load, bounds in periods.items()
            if start <= bounds[0] and bounds[1] <= end
        ]
        periods[self._next_load()] = period
        metadata = {
            "periods": {
                load: list(map(str, bounds)) for load, bounds in periods.items()
            },
            "rewritten_loads": [*self.noted("rewritten_loads", ()), *covered_loads],
        }
        return self.append(
            df.where(self.day.between(start, end)), {**(notes or {}), **metadata}
        )

    def fold(self) -> None:
        if len(self._live_loads()) > self.max_loads:
            self.replace(self.read().hint("rebalance", self.date_column))

    def _kind(self) -> dict[str, Any]:
        return {**super()._kind(), "date_column": self.date_column}

    def _periods(self) -> dict[int, Period | None]:
        """Map each live load to the period it overwrote, or None if it was not written for one."""
        loads = self._live_loads()
        stored_periods = self.noted("periods", {})
        periods = {
            int(load): tuple(map(date.fromisoformat, bounds))
            for load, bounds in stored_periods.items()
        }
        return {load: periods.get(load) for load in loads}

    def _save(self, df: DataFrame, location: str) -> None:
        with_month_df = df.withColumn("month", truncate_to_month(self.day))
        sorted_df = with_month_df.sortWithinPartitions("month", self.day)
        sorted_df.write.parquet(location, partitionBy="month")


def load_number(name: str) -> int:
    """Parse the load number from a path relative to the table root."""
    return int(name.partition("/")[0].removeprefix("load="))


def _format_load_partition(load: int) -> str:
    return f"load={load:09d}"


def _periods_overlap(left: Period | None, right: Period | None) -> bool:
    """Return whether two periods overlap by at least one day; None means unbounded."""
    return (
        left is None or right is None or (left[0] <= right[1] and right[0] <= left[1])
    )
