"""Tables in a relational warehouse, read and written in parallel over JDBC."""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import date, timedelta
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from weekone.functions.dates import Period
from weekone.scratch import materialize
from weekone.session import is_local
from weekone.sources.columns import conform_to_schema, require_columns

log = logging.getLogger(__name__)

# Staging table columns: the run ID of the append, and the row ID within that run.
STAGING_COLUMNS = ("staged_run", "staged_row")

_JDBC_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}


@dataclass(frozen=True)
class Warehouse:
    """A database and its JDBC connection settings.

    ``properties`` holds the user, the password and any other Spark JDBC options. Neither it nor
    the URL is ever printed. ``connections`` is the approximate number of concurrent connections.

    ``staging_table`` names an existing table used to stage appends, for users without permission
    to create tables. It has the target's columns plus the BIGINT columns in ``STAGING_COLUMNS``.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    staging_table: str | None = None

    def table(self, name: str) -> "WarehouseTable":
        return WarehouseTable(self, name)

    def select(self, source: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a table or parenthesized subquery, with one partition per SQL predicate."""
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=self._options()
        )

    def create(self, name: str, df: DataFrame) -> None:
        """Create a table and write ``df`` to it, committing each partition independently."""
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, name, "errorifexists", self._options())

    def insert(self, name: str, df: DataFrame) -> None:
        """Insert ``df`` into an existing table by column name, in one transaction per partition."""
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, name, "append", self._options())

    @contextmanager
    def connect(self) -> Iterator:
        """Yield a JDBC connection in autocommit mode."""
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        ) as connection:
            yield connection

    def execute(self, statement: str) -> int:
        """Execute one statement and return the number of affected rows."""
        with self.connect() as connection:
            return connection.createStatement().executeUpdate(statement)

    def quoted(self, columns: Sequence[str]) -> dict[str, str]:
        """Map lowercase column names to quoted SQL identifiers."""
        with self.connect() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return {
            name.lower(): quote + name.replace(quote, quote * 2) + quote
            for name in columns
        }

    def _options(self) -> dict[str, str]:
        return {**_JDBC_OPTIONS, **self.properties}


@dataclass(frozen=True)
class WarehouseTable:
    """A table in a warehouse."""

    warehouse: Warehouse
    name: str

    def read_by_account(self, schema: StructType) -> DataFrame:
        """Read all rows, partitioned across connections by account ID."""
        column = self._columns(schema.names)["account_id"]
        predicates = build_modulo_predicates(column, self.warehouse.connections)
        return conform_to_schema(
            self.warehouse.select(self.name, predicates), schema, self.name
        )

    def read_by_date(
        self, schema: StructType, period: Period | None = None, strict: bool = False
    ) -> DataFrame:
        """Read ledger rows in similarly sized partitions, filtered to ``period`` if given.

        Daily row counts are queried first, so that a high-volume day can be split across
        several connections.
        """
        columns = self._columns(schema.names)
        date_column = columns["transaction_date"]
        date_filter = (
            _build_date_range_predicate(date_column, *period) if period else "1 = 1"
        )
        counts_df = self.warehouse.select(
            "(SELECT tran_day, COUNT(*) AS day_rows"
            f" FROM (SELECT CAST({date_column} AS DATE) AS tran_day FROM {self.name} WHERE {date_filter}) dated"
            " GROUP BY tran_day) counted"
        )
        split_column = columns.get("transaction_id", columns["account_id"])
        daily_counts = {day: int(row_count) for day, row_count in counts_df.collect()}
        predicates = build_date_predicates(
            date_column, split_column, daily_counts, self.warehouse.connections
        )
        df = self.warehouse.select(self.name, predicates or [date_filter])
        return conform_to_schema(df, schema, self.name, strict)

    def append(self, df: DataFrame, may_create_tables: bool = True) -> None:
        """Append ``df`` atomically, matching columns by name.

        Executors write to a staging table in parallel, and one statement copies it to the target.
        Rows are assigned IDs first, so that statement can deduplicate rows from retried tasks
        while preserving duplicates in the input. The warehouse's staging table is used if set;
        otherwise one is created for this call. If that is not allowed, a single task inserts the
        rows in one transaction.
        """
        warehouse = self.warehouse
        target_columns = self._columns(df.columns)
        if not (warehouse.staging_table or may_create_tables):
            warehouse.insert(self.name, materialize(df).coalesce(1))
            return
        run_id = uuid4().int >> 65
        id_columns = dict(
            zip(STAGING_COLUMNS, (lit(run_id), monotonically_increasing_id()))
        )
        with self._staged(materialize(df.withColumns(id_columns)), run_id) as (
            source,
            staged_columns,
        ):
            names = [name.lower() for name in df.columns]
            select_list = ", ".join(staged_columns[name] for name in names)
            inserted_count = warehouse.execute(
                f"INSERT INTO {self.name} ({', '.join(target_columns[name] for name in names)})"
                f" SELECT {select_list}"
                f" FROM (SELECT DISTINCT {staged_columns['staged_row']}, {select_list} FROM {source}) staged"
            )
        log.info("appended %d rows to %s", inserted_count, self.name)

    @contextmanager
    def _staged(
        self, df: DataFrame, run_id: int
    ) -> Iterator[tuple[str, dict[str, str]]]:
        """Temporarily stage ``df``, yielding the SQL source for its rows and the quoted columns."""
        warehouse = self.warehouse
        if table := warehouse.staging_table:
            columns = warehouse.table(table)._columns(df.columns)
            source = f"{table} WHERE {columns['staged_run']} = {run_id}"
            write_rows = warehouse.insert
            cleanup_sql = f"DELETE FROM {source}"
        else:
            columns = warehouse.quoted(df.columns)
            source = table = f"{self.name}_staging_{run_id:x}"
            write_rows = warehouse.create
            cleanup_sql = f"DROP TABLE {table}"
        try:
            write_rows(table, df)
            yield source, columns
        finally:
            # A cleanup failure would mask the original error or report a committed append as failed.
            with suppress(Py4JJavaError):
                warehouse.execute(cleanup_sql)

    def _columns(self, required_columns: Sequence[str]) -> dict[str, str]:
        columns = self.warehouse.select(self.name).columns
        require_columns(columns, required_columns, self.name)
        return self.warehouse.quoted(columns)


def build_modulo_predicates(column: str, count: int) -> list[str]:
    """Build SQL predicates that split all rows into ``count`` partitions, regardless of ID gaps."""
    return [
        f"ABS(MOD(COALESCE({column}, 0), {count})) = {remainder}"
        for remainder in range(count)
    ]


def build_date_predicates(
    column: str, split_column: str, daily_counts: Mapping[date | None, int], count: int
) -> list[str]:
    """Build predicates for about ``count`` partitions, merging or splitting days by row count."""
    target_size = sum(daily_counts.values()) / count
    counts_by_predicate = {
        _build_date_range_predicate(column, days[0], days[-1]): sum(
            daily_counts[day] for day in days
        )
        for days in _group_adjacent_days(daily_counts, target_size)
    }
    if None in daily_counts:
        counts_by_predicate[f"{column} IS NULL"] = daily_counts[None]
    predicates = []
    for predicate, row_count in counts_by_predicate.items():
        if row_count <= target_size:
            predicates.append(predicate)
        else:
            buckets = build_modulo_predicates(
                split_column, math.ceil(row_count / target_size)
            )
            predicates += [f"{predicate} AND {bucket}" for bucket in buckets]
    return predicates


def _group_adjacent_days(
    daily_counts: Mapping[date | None, int], max_rows: float
) -> Iterator[list[date]]:
    """Group adjacent days up to ``max_rows`` rows; a day over the limit forms its own group."""
    days, row_count = [], 0
    for day in sorted(filter(None, daily_counts)):
        if days and row_count + daily_counts[day] > max_rows:
            yield days
            days, row_count = [], 0
        days.append(day)
        row_count += daily_counts[day]
    if days:
        yield days


def _build_date_range_predicate(column: str, start: date, end: date) -> str:
    """Build an inclusive range predicate that covers the entire end date for timestamp columns."""
    lower_bound = f"{column} >= CAST('{start}' AS DATE)"
    if end == date.max:
        return lower_bound
    return f"{lower_bound} AND {column} < CAST('{end + timedelta(1)}' AS DATE)"


@contextmanager
def embedded_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty in-memory database for testing warehouse jobs, and drop it on exit.

    It runs inside the driver JVM, so only local sessions are supported.
    """
    if not is_local(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; pass a Warehouse"
        )
    # Derby would otherwise leave a log file in the working directory.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    url = f"jdbc:derby:memory:weekone_{uuid4().hex}"
    try:
        yield Warehouse(spark, f"{url};create=true")
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError), Warehouse(spark, f"{url};drop=true").connect():
            pass
