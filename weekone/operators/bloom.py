"""Bloom filters that drop rows before a shuffle when the join key set is too large to broadcast."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from weekone.functions.dates import epoch_week, first_day_of_week
from weekone.scratch import materialize

FILTER_BYTES_CONF = "spark.weekone.filterBytes"
DEFAULT_FILTER_BYTES = 64 * 2**20

# Keeps the false positive rate under 1%.
BYTES_PER_KEY = 2

# A week with too many keys for one filter is scanned once per account bucket. Beyond this limit,
# extra scans cost more than the shuffle they save, so accept more false positives instead.
MAX_ACCOUNT_BUCKETS = 8

# Offsets of the hash slices that select which bits a key sets within a single 64-bit word.
_BIT_SHIFTS = (40, 46, 52, 58)


def might_contain(keys_df: DataFrame, *cols: Column) -> Column:
    """Build a Bloom filter predicate that is true if ``cols`` may match a row of ``keys_df``.

    There are no false negatives, but false positives are possible, so an exact join must follow.
    The filter size is capped by ``FILTER_BYTES_CONF``; keys beyond that capacity only raise the
    false positive rate.
    """
    num_words = filter_word_count(keys_df)
    bitmap = build_bitmap(
        keys_df.select(*_word_index_and_mask(xxhash64(*keys_df.columns), num_words)),
        num_words,
    )
    bitmap_col = keys_df.sparkSession.createDataFrame(
        pa.table({"bloom_filter": [bitmap]})
    ).scalar()

    cast_cols = (
        col.cast(field.dataType)
        for col, field in zip(cols, keys_df.schema, strict=True)
    )
    word_index, mask = _word_index_and_mask(xxhash64(*cast_cols), num_words)
    return bitwise_not(get(bitmap_col, word_index)).bitwiseAND(mask) == 0


def aggregate_by_period(
    df: DataFrame, keys_df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn`` to the ledger rows whose ``account_id`` and ``week`` may be in ``keys_df``.

    If the keys exceed one filter's capacity, they are partitioned into periods, each with its own
    filter applied only to that period's rows. Periods are materialized sequentially, so only one
    filter is in use at a time, and a ledger partitioned by date is still scanned about once.
    ``agg_fn`` must not aggregate across accounts or days.
    """
    capacity = max(_max_filter_bytes(keys_df.sparkSession) // BYTES_PER_KEY, 1)

    def filter_and_agg(part_df: DataFrame, part_keys: DataFrame) -> DataFrame:
        key_cols = F.col("account_id"), epoch_week("transaction_date")
        return agg_fn(
            part_df.where(
                might_contain(part_keys.select("account_id", "week"), *key_cols)
            )
        )

    # Safe to collect: there is only one row per calendar week.
    partitions = list(
        _partition_keys(dict(keys_df.groupBy("week").count().collect()), capacity)
    )
    if len(partitions) <= 1:
        return filter_and_agg(df, keys_df)
    dates = F.col("transaction_date"), first_day_of_week(F.col("week"))
    results = (
        materialize(
            filter_and_agg(
                df.where(part.holds(dates[0])), keys_df.where(part.holds(dates[1]))
            )
        )
        for part in partitions
    )
    return reduce(DataFrame.unionByName, results)


def filter_word_count(keys_df: DataFrame) -> int:
    """Return the Bloom filter size for ``keys_df``, in 64-bit words."""
    return max(
        min(keys_df.count() * BYTES_PER_KEY, _max_filter_bytes(keys_df.sparkSession))
        // 8,
        1,
    )


def build_bitmap(masks_df: DataFrame, num_words: int) -> np.ndarray:
    """Build a Bloom filter bitmap from rows of (word index, bit mask)."""
    word_table = (
        masks_df.toDF("word", "bits").groupBy("word").agg(bit_or("bits")).toArrow()
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[word_table[0].to_numpy()] = word_table[1].to_numpy()
    return bitmap


@dataclass(frozen=True)
class _KeyPartition:
    """A range of calendar weeks and one account hash bucket (index ``share`` of ``shares``)."""

    first_week: int
    last_week: int
    share: int = 0
    shares: int = 1

    def holds(self, date_col: Column) -> Column:
        start, end = (
            first_day_of_week(lit(n)) for n in (self.first_week, self.last_week + 1)
        )
        bucket = pmod(F.hash("account_id"), lit(self.shares))
        return (date_col >= start) & (date_col < end) & (bucket == self.share)


def _partition_keys(
    key_counts_by_week: Mapping[int, int], capacity: int
) -> Iterator[_KeyPartition]:
    """Merge adjacent weeks that fit in one filter; split oversized weeks into account buckets."""
    periods: list[tuple[int, int, int]] = []
    for week, key_count in sorted(key_counts_by_week.items()):
        if periods and periods[-1][2] + key_count <= capacity:
            first, _, previous_count = periods.pop()
            periods.append((first, week, previous_count + key_count))
        else:
            periods.append((week, week, key_count))
    for first, last, key_count in periods:
        num_buckets = min(ceil(key_count / capacity), MAX_ACCOUNT_BUCKETS)
        yield from (
            _KeyPartition(first, last, bucket, num_buckets)
            for bucket in range(num_buckets)
        )


def _max_filter_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(FILTER_BYTES_CONF, str(DEFAULT_FILTER_BYTES)))


def _word_index_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    mask = lit(0).cast("long")
    for shift in _BIT_SHIFTS:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return pmod(key_hash, lit(num_words)).cast("int"), mask
