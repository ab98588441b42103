"""Helpers for applying Python functions to a DataFrame's texts, a few megabytes at a time."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import weekone
from weekone.llm.common.arrays import lengths_to_offsets, run_offsets
from weekone.llm.common.workers import task_of
from weekone.session import is_local

# Intermediate arrays are 10 to 30 times the size of the text, and are fastest within the CPU cache.
CHUNK_BYTES = 2**20


def sanitize_utf8(column: str) -> Column:
    """Return the column aliased as ``text``, with invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(col(column).cast("string")).alias("text")


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` in ``column``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str
) -> Iterator[pa.RecordBatch]:
    """Split or merge batches so that each has about ``target_bytes`` in ``column``."""
    buffer, buffered_bytes = [], 0
    for chunk in split_batches(batches, column=column):
        buffer.append(chunk)
        buffered_bytes += pc.sum(pc.binary_length(chunk[column]), min_count=0).as_py()
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def annotate(
    df: DataFrame,
    compute: Callable[[pa.Array], Sequence[np.ndarray | pa.Array | list]],
    fields_ddl: str,
    keep: Sequence[str] | None = None,
    column: str = "text",
) -> DataFrame:
    """Add the columns declared in ``fields_ddl`` by applying ``compute`` to arrays of texts.

    Null texts are passed as empty strings. ``keep`` lists the input columns to retain, and defaults
    to all those not replaced by a new column.
    """
    added_schema = StructType.fromDDL(fields_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough_columns = df.drop(*added_schema.names).columns if keep is None else keep
    packed = df.select(
        struct(*map(named, passthrough_columns)).alias("kept"), sanitize_utf8(column)
    )

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            values = compute(pc.fill_null(chunk["text"], ""))
            arrays = [
                pa.array(value, dtype)
                for value, dtype in zip(values, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [chunk["kept"], *arrays], names=["kept", *added_schema.names]
            )

    schema = StructType([packed.schema["kept"], *added_schema])
    return map_batches(packed, annotate_batches, schema).select(
        "kept.*", *added_schema.names
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library importable in the Python workers."""
    share_library(df.sparkSession)
    step_id = uuid4().hex

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_of(step_id):
            yield from func(batches)

    return df.mapInArrow(run_task, schema)


def share_library(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH`` in local mode; clusters use ``--py-files``."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        existing_paths = filter(
            None, environment.get("PYTHONPATH", "").split(os.pathsep)
        )
        paths = dict.fromkeys(
            [*existing_paths, str(Path(weekone.__file__).resolve().parents[1])]
        )
        environment["PYTHONPATH"] = os.pathsep.join(paths)


def named(name: str) -> Column:
    """Return a quoted column reference, so that ``name`` may contain dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))
