"""Join strategies for skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    equal_null,
    explode,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from weekone.scratch import materialize
from weekone.session import get_shuffle_partitions

BROADCAST_BYTES_CONF = "spark.weekone.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Fraction of rows sampled to detect hot keys. This affects only the query plan, never the result.
HOT_KEY_SAMPLE_FRACTION = 0.01

# How many salts a key gets for each shuffle partition that its rows would fill.
SALTS_PER_PARTITION = 4

# A single task merges a group's sketches, one per partition, so cap the partition count.
MAX_SKETCHES = 10_000

# The minimum support accepted by Spark's frequent-items sketch.
MIN_SKETCH_SUPPORT = 1e-4


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size is within the broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = _estimate_bytes(struct("*"), df.schema)
    if max_bytes <= 0 or row_bytes is None:
        return False
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _estimate_bytes(value: Column, data_type: DataType) -> Column | None:
    """Estimate a value's in-row size in bytes, or return None for an unsupported type."""
    if isinstance(data_type, StructType):
        sizes = [
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        ]
        return None if any(size is None for size in sizes) else sum(sizes, lit(8))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 24 + 8 * coalesce(array_size(value), lit(0)).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0)).cast("long")
    return lit(8) if isinstance(data_type, AtomicType) else None


def prefilter_if_broadcastable(
    keys_df: DataFrame, *dfs: DataFrame
) -> tuple[DataFrame, ...]:
    """Semi-join ``dfs`` to ``keys_df`` if it can be broadcast; otherwise return them unfiltered.

    This is only an optimization: downstream logic must also be correct on unfiltered input. With
    many keys, shuffling raw rows to filter them would cost more than it saves.
    """
    distinct_keys = materialize(keys_df.distinct())
    if not fits_broadcast(distinct_keys):
        return dfs
    return tuple(
        df.join(broadcast(distinct_keys), keys_df.columns, "left_semi") for df in dfs
    )


def find_heavy_hitters(df: DataFrame, key: Column, min_share: float) -> DataFrame:
    """Find every non-null ``key`` that accounts for at least ``min_share`` of the rows.

    Returns at most ``1 / min_share`` keys, with exact ``key_rows`` and ``total_rows`` counts. A
    frequent-items sketch yields a bounded set of candidates and a second pass counts them, so no
    other key is shuffled. If ``min_share`` is too small for the sketch, every key is counted.
    """
    keys_df = df.select(key.alias("value")).where(isnotnull("value"))
    is_heavy = col("key_rows") / col("total_rows") >= min_share
    if min_share / 2 < MIN_SKETCH_SUPPORT:
        counts = keys_df.groupBy(col("value").alias("key")).agg(
            count("*").alias("key_rows")
        )
        return counts.withColumn("total_rows", lit(keys_df.count()).cast("long")).where(
            is_heavy
        )
    sketch = keys_df.coalesce(MAX_SKETCHES).freqItems(["value"], min_share / 2)
    # The sketch holds at most 2 / min_share keys, regardless of the row count.
    candidates = sketch.select(explode("value_freqItems").alias("key"))
    counts = (
        keys_df.join(broadcast(candidates), col("value") == col("key"), "left")
        .groupBy("key")
        .agg(count("*").alias("key_rows"))
    )
    with_total = counts.agg(
        collect_list(struct("key", "key_rows")).alias("counts"),
        F.sum("key_rows").alias("total_rows"),
    ).select(inline("counts"), "total_rows")
    return with_total.where(isnotnull("key") & is_heavy)


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    spread_by: str | Column | None = None,
) -> DataFrame:
    """Use a broadcast join if ``right`` is small enough; otherwise fall back to ``salted_join``.

    Choosing a strategy evaluates the inputs more than once, so they should be plain scans or
    materialized, and already filtered.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), list(join_keys), how)
    return salted_join(left, right, join_keys, how, skewed_like, spread_by)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    spread_by: str | Column | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key (including null) in proportion to its row count.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Only the hot-key rows of
    ``right`` are replicated. If ``left`` is expensive to compute, pass its source scan as
    ``skewed_like`` to detect hot keys there. ``spread_by`` is an optional column that varies within
    a key and is hashed to pick the salt; without it, salts are derived from row position, which
    requires a sort within each partition.
    """
    key_hash = xxhash64(
        *(col(key).cast(left.schema[key].dataType) for key in join_keys)
    )
    hot_keys = _find_hot_keys(left if skewed_like is None else skewed_like, key_hash)
    if hot_keys.isEmpty():
        return left.join(right, list(join_keys), how)
    num_salts = coalesce("salts", lit(1))

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(broadcast(hot_keys), key_hash == col("hot_hash"), "left")

    if spread_by is None:
        # Sort by row hash so that salt assignment is deterministic across task retries.
        row_hash = when(num_salts > 1, xxhash64(*left.columns))
        tagged_left = with_salt_counts(left).sortWithinPartitions(
            row_hash.asc_nulls_last()
        )
        salt_hash = xxhash64(monotonically_increasing_id())
    else:
        tagged_left = with_salt_counts(left)
        salt_hash = xxhash64(spread_by)
    salted_left = tagged_left.select(
        *left.columns, pmod(salt_hash, num_salts).alias("salt")
    )
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_right = with_salt_counts(right).select(
        *right.columns, exploded_salts.alias("salt")
    )
    return salted_left.join(replicated_right, [*join_keys, "salt"], how).drop("salt")


def _find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return each hot key's ``hot_hash`` and number of ``salts``, from one pass over a sample.

    A key is hot if it needs more than one salt. There are about ``SALTS_PER_PARTITION`` salts per
    shuffle partition in total, which bounds the number of hot keys.
    """
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sample = df.select(key_hash.alias("hot_hash")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    # The rollup's grand total row counts the whole sample, so the limit always retains it.
    top_counts = (
        sample.rollup("hot_hash").count().orderBy(desc("count")).limit(total_salts + 1)
    )
    with_total = top_counts.agg(
        collect_list(struct("hot_hash", "count")).alias("counts"),
        F.max("count").alias("total"),
    ).select(inline("counts"), "total")
    num_salts = ceil(col("count") / col("total") * total_salts)
    is_hot = isnotnull("hot_hash") & (col("count") > 1) & (num_salts > 1)
    return materialize(
        with_total.where(is_hot).select("hot_hash", num_salts.alias("salts"))
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"other_{key}" for key in join_keys}
    condition = reduce(and_, (equal_null(key, alias) for key, alias in aliases.items()))
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
