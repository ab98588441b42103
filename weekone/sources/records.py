"""Parse raw lines from QA extracts and the lookup file into typed rows or rejected records.

Both parsers return one row per record, with its raw columns, its typed columns and a
rejection ``reason`` that is null if the record is accepted.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnull,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from weekone.functions.cells import cell_text, parse_cell, split_record
from weekone.functions.labels import first_matching_label
from weekone.operators.joins import skew_safe_join
from weekone.schemas import LOOKUP, QA_ROWS
from weekone.scratch import materialize
from weekone.sources.columns import require_columns
from weekone.sources.inputs import read_table

# The first field of a QA line is a counter or a comment, and is dropped.
QA_HEADER = ("a", *QA_ROWS.names)


def read_lines(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read raw lines from a ``.parquet`` table or from text files, using the same schema.

    The first column of ``schema`` identifies a line; for text files it is the line number.
    """
    if str(location).rstrip("/").endswith(".parquet"):
        return read_table(spark, location, schema)
    # Spark reads a file in splits, and these IDs are consecutive within a split.
    lines_df = materialize(
        spark.read.text(str(location)).select(
            struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("id"),
            "_metadata.file_name",
            col("value").alias("line_text"),
        )
    )
    file_window = Window.partitionBy("split.file_path").orderBy(
        "split.file_block_start"
    )
    splits_df = lines_df.groupBy("split").agg(
        count("*").alias("lines"), F.max("id").alias("last_id")
    )
    last_line_number = F.sum("lines").over(file_window)
    offsets_df = splits_df.select(
        "split", (last_line_number - col("last_id")).alias("shift")
    )
    joined_df = skew_safe_join(
        lines_df, materialize(offsets_df), ["split"], spread_by="id"
    )
    return joined_df.withColumn(schema.names[0], col("id") + col("shift")).select(
        schema.names
    )


def parse_qa_records(lines_df: DataFrame) -> DataFrame:
    """Parse QA extract lines into typed records, skipping empty lines and headers."""
    return _parse_records(
        drop_header_and_empty_lines(lines_df, QA_HEADER), QA_HEADER, QA_ROWS
    )


def parse_lookup_records(lines_df: DataFrame) -> DataFrame:
    """Parse lookup file lines into typed records, using the first non-empty line as the header."""
    non_empty_df = lines_df.where(col("line_text") != "")
    header = non_empty_df.orderBy("line_no").first()
    names = (
        [name.lower() for name in next(csv.reader([header.line_text]))]
        if header
        else []
    )
    require_columns(names, LOOKUP.names, "the header of the lookup file")
    return _parse_records(
        non_empty_df.where(col("line_no") > header.line_no), names, LOOKUP
    )


def drop_header_and_empty_lines(
    lines_df: DataFrame, header: Sequence[str]
) -> DataFrame:
    """Drop lines that are empty or exactly match ``header``."""
    return lines_df.where(~col("line_text").isin("", ",".join(header)))


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``cells`` string array with empty fields as null; malformed quoting nulls the array."""
    # Unquoting all fields in one step keeps the generated code small enough for the JVM to compile.
    return lines_df.withColumn(
        "cells", transform(split_record(col("line_text")), cell_text)
    )


def build_structure_checks(header: Sequence[str]) -> dict[str, Column]:
    """Return conditions that flag malformed ``cells`` for ``header``, keyed by rejection reason."""
    return {
        "broken_quoting": isnull("cells"),
        "wrong_cell_count": size("cells") != len(header),
    }


def validation_status() -> Column:
    """Return a column that is ``accepted`` when ``reason`` is null and ``rejected`` otherwise."""
    return when(col("reason").isNull(), "accepted").otherwise("rejected")


def get_accepted_rows(records_df: DataFrame) -> DataFrame:
    """Return the accepted records without their raw text.

    Records are materialized first; otherwise predicate pushdown would parse each field again.
    """
    return (
        materialize(records_df.drop("line_text"))
        .where(validation_status() == "accepted")
        .drop("reason")
    )


def _parse_records(
    lines_df: DataFrame, header: Sequence[str], schema: StructType
) -> DataFrame:
    """Parse the fields in ``schema``, dropping the rest and truncating date columns to the day."""
    raw_values = {name: get("cells", header.index(name)) for name in schema.names}
    checks = build_structure_checks(header)
    checks |= {
        f"bad_{name}": isnull(name) & value.isNotNull()
        for name, value in raw_values.items()
    }
    return (
        split_lines(lines_df)
        .withColumns(
            {field.name: parse_cell(raw_values[field.name], field) for field in schema}
        )
        .select(
            *lines_df.columns,
            *schema.names,
            first_matching_label(checks).alias("reason"),
        )
    )
