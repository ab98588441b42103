"""Candidate generation with an inverted index, such that every matching pair shares a *head*.

Two matching documents share at least a known number of values, k. They therefore still share a
posting list after each drops its k - 1 longest lists (prefix filtering), which keeps boilerplate
from generating candidates. Lists with the same head (their smallest id) are then merged into a
*neighbourhood*, so a document is shuffled to a few neighbourhoods instead of dozens of lists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
)

from weekone.operators.joins import salted_join
from weekone.scratch import materialize


def find_candidates_by_prefix(documents: DataFrame, min_overlap: Column) -> DataFrame:
    """Return candidate (``head``, ``doc_id``) rows, where a match needs ``min_overlap`` shared ``values``."""
    heads = array_distinct(_shortest_posting_lists(min_overlap)["head"])
    return _add_posting_lists(documents).select(explode(heads).alias("head"), "doc_id")


def find_candidates_by_position(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate (``head``, ``doc_id``) rows by positional filtering on full shingle sets.

    This costs more than prefix filtering, but safely prunes pairs just below the threshold.

    At the first posting list a pair shares, its overlap is bounded by each document's remaining
    shingles. That gives a maximum partner size, ``room``. The smaller document of a matching pair
    has a ``room`` of at least its own size, so a document stays on a list only if its ``room``
    covers the smallest such member.
    """
    size = col("n_shingles")
    max_overlap = col("shared") - col("place")
    max_partner_size = max_overlap * (100 + percent) / percent - size
    postings = materialize(
        _add_posting_lists(shingle_sets)
        .withColumn("shared", F.size("lists").cast("long"))
        .select(
            "*",
            posexplode(_shortest_posting_lists(min_required_overlap(percent))).alias(
                "place", "on"
            ),
        )
        .select(
            "on.value",
            "on.head",
            "doc_id",
            "n_shingles",
            max_partner_size.alias("room"),
        )
    )
    min_sizes = (
        postings.where(col("room") >= size)
        .groupBy("value")
        .agg(F.min(size).alias("least"))
    )
    return (
        salted_join(postings, min_sizes, ["value"], spread_by="doc_id")
        .where(col("room") >= col("least"))
        .select("head", "doc_id")
        .distinct()
    )


def min_required_overlap(percent: int) -> Column:
    """Return the minimum overlap a set of ``n_shingles`` needs to reach ``percent`` similarity."""
    return ceil(col("n_shingles") * percent / 100)


def _add_posting_lists(documents: DataFrame) -> DataFrame:
    """Return each document with the posting ``lists`` it shares with any other, shortest first."""
    postings = documents.select(
        "doc_id", "n_shingles", explode("values").alias("value")
    )
    list_stats = postings.groupBy("value").agg(
        count("*").alias("size"), F.min("doc_id").alias("head")
    )
    shared_postings = salted_join(
        postings, list_stats.where(col("size") > 1), ["value"], spread_by="doc_id"
    )
    return shared_postings.groupBy("doc_id", "n_shingles").agg(
        sort_array(collect_list(struct("size", "value", "head"))).alias("lists")
    )


def _shortest_posting_lists(min_overlap: Column) -> Column:
    return F.slice(
        "lists", 1, greatest(F.size("lists") - min_overlap + 1, lit(0)).cast("int")
    )
