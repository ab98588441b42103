"""Validate external data and conform it to a declared schema."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructField, StructType

from weekone.functions.cells import DatePatterns, parse_cell
from weekone.schemas import SchemaError


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise ``SchemaError`` if any required column is missing. Matching is case-insensitive."""
    available = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise SchemaError(f"{table_name} lacks the columns {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    table_name: str,
    strict: bool = False,
    date_format: DatePatterns = None,
) -> DataFrame:
    """Select the schema's columns from ``df``, matching by name regardless of order or case.

    Columns with mismatched types are cast: timestamps are truncated to dates and strings are
    parsed, failing the job on an unparseable value. With ``strict``, any type mismatch raises
    ``SchemaError``. ``table_name`` is used in error messages, and ``date_format`` provides Spark
    datetime patterns for non-standard date formats.
    """
    require_columns(df.columns, schema.names, table_name)
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    mismatched = [
        field for field in schema if source_types[field.name] != field.dataType
    ]
    if mismatched and strict:
        details = (
            f"{f.name} is {source_types[f.name].simpleString()}, not {f.dataType.simpleString()}"
            for f in mismatched
        )
        raise SchemaError(f"in {table_name}, {'; '.join(details)}")
    if mismatched:
        casts = {
            f.name: _cast_column(f, source_types[f.name], date_format)
            for f in mismatched
        }
        df = df.withColumns(casts)
    return df if df.columns == schema.names else df.selectExpr(*schema.names)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow so it can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_single_column_df(
    spark: SparkSession, name: str, values: Iterable
) -> DataFrame:
    """Create a DataFrame with one row per value, so reports can include groups with no data."""
    return spark.tvf.explode(lit(list(values))).toDF(name)


def _cast_column(
    field: StructField, source_type: DataType, date_format: DatePatterns
) -> Column:
    value = col(field.name)
    if not isinstance(source_type, StringType):
        return value.cast(field.dataType)
    parse_error = raise_error(
        concat(lit(f"cannot read {field.name} from the text "), value)
    )
    return when(
        value != "", coalesce(parse_cell(value, field, date_format), parse_error)
    )
