"""Build the capture index with an external merge sort on URL key and timestamp.

Each input partition is sorted into a run. The runs are then range-partitioned into partitions of
bounded size, each of which merges its segments of the runs with a loser tree. The sort key defines
a total order, so the captures of a hot URL are split across partitions like any others.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lag,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_replace,
    reverse,
    spark_partition_id,
    split,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from weekone.llm.common.arrays import run_offsets
from weekone.llm.common.tasks import map_batches
from weekone.llm.warc import loser_tree
from weekone.operators.joins import fits_broadcast
from weekone.scratch import materialize

SORT_COLUMNS = ("url_key", "captured_at", "tie", "file", "offset")

# Target number of captures per merge task.
CAPTURES_PER_MERGE = 50_000

# Skips the optional scheme and userinfo, then captures the host, port, path and query.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)


def url_key(url: Column) -> Column:
    """A sortable URL: ``http://www.Example.com/a/?y=2&x=1`` is ``com,example)/a?x=1&y=2``.

    Case, scheme, user, ``www``, a default port, a final slash, the order of the parameters and the
    fragment make no difference. Reversing the host keeps a domain's captures together.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = reverse(split(regexp_replace(host, r"^www\d*\.", ""), r"\."))
    sorted_query = array_join(array_sort(split(query, "&")), "&")
    return concat(
        array_join(host_labels, ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        when(query != "", concat(lit("?"), sorted_query)).otherwise(""),
    )


def capture_histories(
    captures: DataFrame, captures_per_merge: int = CAPTURES_PER_MERGE
) -> DataFrame:
    """Add ``url_key``, ``position`` and ``visit`` columns to the output of ``read_captures``.

    ``position`` is the 1-based global row number ordered by URL key and timestamp, and ``visit`` is
    the row number within a URL key. Ties are broken by page id (nulls last), then file and offset,
    so duplicate records get distinct numbers. Null URLs get an empty key, and null timestamps sort
    as ``UNKNOWN_TIME``. Existing columns with these names are replaced. Empty input returns no rows.
    """
    keyed_df = captures.select(
        url_key(col("url")).alias("url_key"),
        unix_micros("captured_at").alias("captured_at"),
        coalesce("page_id", lit(np.iinfo(np.int64).max)).alias("tie"),
        "file",
        "offset",
        struct("*").alias("row"),
    )
    runs = materialize(
        keyed_df.fillna("").fillna(0).sortWithinPartitions(*SORT_COLUMNS)
    )
    min_partitions = captures.sparkSession.sparkContext.defaultParallelism
    partitioned_df = runs.repartitionByRange(
        max(min_partitions, ceil(runs.count() / captures_per_merge)), *SORT_COLUMNS
    )
    passthrough_fields = [runs.schema["url_key"], runs.schema["row"]]
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL("place long, visit long")]
    )
    sorted_df = map_batches(partitioned_df, _merge, schema).withColumn(
        "part", spark_partition_id()
    )
    # Range boundaries are randomly sampled, so materialise to give both uses below the same split.
    merged_df = materialize(sorted_df)

    offsets = materialize(_range_offsets(merged_df))
    joined_df = merged_df.join(
        broadcast(offsets) if fits_broadcast(offsets) else offsets, "part"
    )
    continues_previous_key = col("url_key") == col("open_key")
    visit_offset = when(continues_previous_key, col("open_visits")).otherwise(0)
    numbered_row = (
        col("row")
        .withField("url_key", col("url_key"))
        .withField("position", col("rows_before") + col("place"))
        .withField("visit", visit_offset + col("visit"))
    )
    return joined_df.select(numbered_row.alias("row")).select("row.*")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs in one range partition.

    A new run starts wherever the sort key decreases, so segments may arrive in any order.
    """
    input_batches = list(batches)
    if not input_batches:
        return
    table = pa.Table.from_batches(input_batches)
    keys = list(
        zip(*(table[name].to_pylist() for name in SORT_COLUMNS), range(len(table)))
    )
    run_boundaries = [i for i in range(1, len(keys)) if keys[i] < keys[i - 1]]
    runs = [keys[start:end] for start, end in pairwise([0, *run_boundaries, len(keys)])]
    merged = table.select(["url_key", "row"]).take(
        [key[-1] for key in loser_tree.merge(runs)]
    )

    row_numbers = np.arange(1, len(merged) + 1)
    key_offsets = run_offsets(merged["url_key"].to_numpy())
    visits = row_numbers - np.repeat(key_offsets[:-1], np.diff(key_offsets))
    yield from merged.append_column("place", [row_numbers]).append_column(
        "visit", [visits]
    ).to_batches()


def _range_offsets(merged_df: DataFrame) -> DataFrame:
    """Return each partition's row offset, plus the preceding URL key and its running visit count."""
    last_capture = max_by(struct("url_key", "visit"), "place").alias("last")
    partition_stats = merged_df.groupBy("part").agg(
        count("*").alias("rows"), last_capture
    )
    # These windows are cheap: their input has only one row per range partition.
    global_window = Window.partitionBy(lit(0)).orderBy("part")
    cumulative_visits = F.sum("last.visit").over(
        Window.partitionBy("last.url_key").orderBy("part")
    )
    return partition_stats.withColumn("visits", cumulative_visits).select(
        "part",
        (F.sum("rows").over(global_window) - col("rows")).alias("rows_before"),
        lag("last.url_key").over(global_window).alias("open_key"),
        lag("visits").over(global_window).alias("open_visits"),
    )
