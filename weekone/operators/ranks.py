"""Exact running totals and ranks over groups of any size.

An ordered window over a whole group runs in a single task. To avoid this, rows are
range-partitioned into similarly sized partitions and summed independently. Only the partition
totals are combined, to compute each partition's offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from weekone.scratch import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_through`` and ``<measure>_total`` within each group of ``keys``.

    ``_through`` is the cumulative sum including the current row. ``order`` must be unique within
    each group, so aggregate ties first. Measures must not be null.
    """
    # Wrapping the group keys in a struct makes the join null-safe.
    partition_key = struct(*keys, spark_partition_id().alias("number"))
    # Range bounds are randomly sampled, so materialize to give both branches the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("part", partition_key)
    )

    by_group = Window.partitionBy(*(f"part.{name}" for name in keys))
    preceding = by_group.orderBy("part.number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("part")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "part",
            *(
                F.sum(name).over(preceding).alias(f"{name}_through")
                for name in measures
            ),
            *(F.sum(name).over(by_group).alias(f"{name}_total") for name in measures),
        )
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_sums = {
        f"{name}_through": coalesce(f"{name}_through", lit(0))
        + F.sum(name).over(window)
        for name in measures
    }
    return partitioned.join(offsets, "part").withColumns(cumulative_sums).drop("part")


def with_row_numbers(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Add a global, 1-based row number as ``position``. ``order`` must have no ties."""
    numbered = running_totals(df.withColumn("one", lit(1)), ["one"], order, ["one"])
    return numbered.select(*df.columns, col("one_through").alias("position"))


def top_n_per_group(
    df: DataFrame, key: str, order: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with ``position`` and ``group_size``.

    Spark keeps only each partition's top rows before the shuffle. Group sizes are aggregated
    separately, because a count over the same window would need the whole group in one task.
    """
    df = materialize(df)
    position = row_number().over(Window.partitionBy(key).orderBy(*order))
    top_rows = df.withColumn("position", position).where(col("position") <= count)
    return top_rows.join(df.groupBy(key).agg(F.count("*").alias("group_size")), key)
