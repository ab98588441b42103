"""Change detection between incoming and existing rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from weekone.functions.labels import first_matching_label


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``, using null-safe equality.

    Unlike an anti join, a group-by collapses duplicates before the shuffle, so a heavily
    duplicated row does not overload a single task.
    """
    flagged_df = existing_df.select(*df.columns, lit(True).alias("seen"))
    return (
        df.unionByName(flagged_df, allowMissingColumns=True)
        .groupBy(df.columns)
        .agg(F.max("seen").alias("seen"))
        .where(isnull("seen"))
        .drop("seen")
    )


def find_changed_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count differs between two table snapshots."""
    union_df = old_df.withColumn("side", lit(-1)).unionByName(
        new_df.withColumn("side", lit(1))
    )
    count_diffs = union_df.groupBy(old_df.columns).agg(F.sum("side").alias("gained"))
    return count_diffs.where("gained != 0").drop("gained")


def with_change_type(
    old_df: DataFrame, new_df: DataFrame, key: str = "account_id"
) -> DataFrame:
    """Return each key's new row, or its old row if it was deleted, with a ``change`` column.

    ``change`` is ``inserted``, ``deleted``, ``updated`` or ``unchanged``.
    """
    values = struct(*(name for name in new_df.columns if name != key))
    before, after = col("before"), col("after")
    change_type = first_matching_label(
        {
            "inserted": before.isNull(),
            "deleted": after.isNull(),
            "updated": before != after,
        },
        otherwise="unchanged",
    )
    return (
        old_df.select(key, values.alias("before"))
        .join(new_df.select(key, values.alias("after")), key, "full")
        .withColumn("latest", coalesce(after, before))
        .select(key, "latest.*", change_type.alias("change"))
    )
