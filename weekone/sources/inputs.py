"""Read the ledger, accounts and code lookup from a job's configured input locations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from weekone.functions.cells import DatePatterns
from weekone.functions.dates import Period
from weekone.operators.lookup import prepare_lookup
from weekone.portfolio import Portfolio
from weekone.schemas import ACCOUNTS, LEDGER, LOOKUP, WORKING_NAMES
from weekone.sources.columns import conform_to_schema
from weekone.sources.stored import find_table
from weekone.sources.warehouse import WarehouseTable

Location = str | WarehouseTable

CATALOG_PREFIX = "catalog:"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Inputs:
    """The three input locations: warehouse tables or any source :func:`read_table` supports.

    Files with a custom date format need a Spark datetime pattern. If several patterns are
    given, the first one that matches a value is used.
    """

    ledger: Location
    accounts: Location
    lookup: str
    ledger_dates: DatePatterns = None
    account_dates: DatePatterns = None

    def read(
        self,
        spark: SparkSession,
        period: Period | None = None,
        columns: StructType = LEDGER,
        strict: bool = False,
    ) -> Portfolio:
        """Read the inputs and validate their columns; see :func:`read_ledger` for the options."""
        return Portfolio(
            read_ledger(spark, self.ledger, period, columns, strict, self.ledger_dates),
            read_accounts(spark, self.accounts, self.account_dates),
            read_lookup(spark, self.lookup),
        )


def read_ledger(
    spark: SparkSession,
    location: Location,
    period: Period | None = None,
    columns: StructType = LEDGER,
    strict: bool = False,
    date_format: DatePatterns = None,
) -> DataFrame:
    """Read the ledger's ``columns`` under their internal names, filtered to ``period`` if given.

    With ``strict``, raise an error if a column does not have its declared type.
    """
    if isinstance(location, WarehouseTable):
        return location.read_by_date(columns, period, strict).withColumnsRenamed(
            WORKING_NAMES
        )
    source_df = read_table(spark, location, columns, strict, date_format=date_format)
    ledger_df = source_df.withColumnsRenamed(WORKING_NAMES)
    return (
        ledger_df.where(col("transaction_date").between(*period))
        if period
        else ledger_df
    )


def read_accounts(
    spark: SparkSession, location: Location, date_format: DatePatterns = None
) -> DataFrame:
    """Read account opening dates and credit limits; an account can have several rows."""
    return read_by_account(spark, location, ACCOUNTS, date_format)


def read_by_account(
    spark: SparkSession,
    location: Location,
    schema: StructType,
    date_format: DatePatterns = None,
) -> DataFrame:
    """Read an entire table with a few rows per account, from files or the warehouse."""
    if isinstance(location, WarehouseTable):
        return location.read_by_account(schema)
    return read_table(spark, location, schema, date_format=date_format)


def read_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Read the mapping of code triples to transaction groups and check its size for joining."""
    return prepare_lookup(read_table(spark, location, LOOKUP, multiline=True))


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    strict: bool = False,
    multiline: bool = False,
    date_format: DatePatterns = None,
) -> DataFrame:
    """Read the columns in ``schema`` from a table by name; fail if any is missing.

    ``catalog:NAME`` refers to a Spark catalog table. A path ending in ``.csv`` is read as CSV with
    a header and empty fields as null; any other path is read as Parquet. For a table written by
    one of the jobs, only the current rows are read. ``multiline`` allows line breaks inside CSV
    fields, at the cost of reading each file in a single task.

    The schema is applied after reading, because Spark's readers would fill a missing Parquet
    column with nulls and assign CSV columns by position.
    """
    location = str(location)
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(location.removeprefix(CATALOG_PREFIX))
    elif location.rstrip("/").lower().endswith(".csv"):
        df = read_raw_csv(spark, location, multiline)
        strict = False
    elif table := find_table(spark, location):
        df = table.read()
    else:
        df = spark.read.parquet(location)
    return conform_to_schema(df, schema, location, strict, date_format)


def write_csv(df: DataFrame, location: str) -> None:
    """Write CSV files with headers to a new directory, preserving string values exactly."""
    df.write.csv(location, **_CSV_OPTIONS)


def read_raw_csv(
    spark: SparkSession,
    location: str,
    multiline: bool,
    keep_empty_strings: bool = False,
) -> DataFrame:
    """Read CSV fields as strings. Spark names columns from one file, so all headers must match."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST")
    if keep_empty_strings:
        # Spark reads a quoted empty field as null unless nullValue is set to None.
        reader = reader.option("nullValue", None)
    raw_df = reader.csv(location)
    if len(raw_df.inputFiles()) == 1:
        return raw_df
    return reader.csv(location, raw_df.schema, enforceSchema=False)
