"""Remove cross-site boilerplate lines using only Spark's built-in functions.

A line is boilerplate if it appears on many distinct sites, such as a licence, cookie notice or
footer. Repetition within one site is ignored. Lines are compared by a 64-bit hash after trimming
whitespace.
"""

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from weekone.llm.common.documents import document_key, join_decisions
from weekone.operators.joins import skew_safe_join
from weekone.scratch import materialize

MIN_SITES = 10

# A sketch has 2 ** SKETCH_BITS registers.
SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold fall back to an exact count.
MARGIN_STD_ERRORS = 6

WHITE_SPACE = " \t\n\v\f\r"


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    site_col: str = "source",
) -> DataFrame:
    """Remove boilerplate lines from each row's ``text`` and add a ``removed_lines`` count.

    With ``keep_first``, each line is retained in the document with the smallest ``doc_id`` that
    contains it, so a widely copied article is not removed from the corpus entirely.

    Blank lines are always kept, and null text stays null. Text with every line removed is empty.
    A null site is not counted, and a row with a null id is never treated as first; both kinds of
    row are still cleaned. Duplicate rows count once and are all returned. Long texts are not
    truncated. Other columns pass through unchanged, except that an existing ``removed_lines`` is
    replaced. Empty input returns no rows.
    """
    lines = materialize(explode_document_lines(documents, site_col))
    boilerplate_lines = materialize(
        find_boilerplate_lines(lines, build_site_sketches(lines), min_sites)
    )
    matched_lines = skew_safe_join(
        lines, boilerplate_lines, ["line"], spread_by="document"
    )
    if keep_first:
        is_first = col("document.doc_id") == col("first_doc_id")
        matched_lines = matched_lines.where(~coalesce(is_first, lit(False)))
    removals = (
        matched_lines.select("document", "place")
        .distinct()
        .groupBy("document")
        .agg(collect_list("place").alias("removed"))
    )

    joined_df = join_decisions(documents.drop("removed_lines"), removals, "left")
    has_removals = isnotnull("removed")
    cleaned_text = when(
        has_removals, _remove_lines_at("row.text", "removed")
    ).otherwise(col("row.text"))
    return joined_df.select(
        col("row").withField("text", cleaned_text).alias("row"),
        when(has_removals, size("removed"))
        .otherwise(0)
        .cast("long")
        .alias("removed_lines"),
    ).select("row.*", "removed_lines")


def explode_document_lines(documents: DataFrame, site_col: str = "source") -> DataFrame:
    """Return ``document``, ``site``, ``place`` (index) and ``line`` (hash) per non-blank line."""
    site_hash = when(isnotnull(site_col), xxhash64(site_col)).alias("site")
    # Compute the key before exploding the text to avoid recomputing it for every line.
    keyed_df = documents.select(
        document_key(), site_hash, split("text", "\n").alias("lines")
    )
    lines = keyed_df.select(
        "document", "site", posexplode("lines").alias("place", "line")
    )
    trimmed_line = btrim("line", lit(WHITE_SPACE))
    return lines.where(trimmed_line != "").withColumn("line", xxhash64(trimmed_line))


def build_site_sketches(lines: DataFrame) -> DataFrame:
    """Return each ``line`` with a HyperLogLog ``sketch`` of its sites and its ``first_doc_id``.

    Sketches are partially aggregated map-side, so even a line that appears in every document is
    shuffled only once per task.
    """
    return lines.groupBy("line").agg(
        hll_sketch_agg("site", SKETCH_BITS).alias("sketch"),
        F.min("document.doc_id").alias("first_doc_id"),
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored ``build_site_sketches`` results from several crawls into one sketch per line."""
    return sketches.groupBy("line").agg(
        hll_union_agg("sketch").alias("sketch"),
        F.min("first_doc_id").alias("first_doc_id"),
    )


def find_boilerplate_lines(
    lines: DataFrame, sketches: DataFrame, min_sites: int
) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` sites, with its ``first_doc_id``.

    The sketch estimate is used when it is clearly above or below the threshold. Borderline lines
    get an exact distinct count.
    """
    if min_sites < 2:
        raise ValueError("a line is widespread on two sites at the earliest")
    margin = ceil(min_sites * MARGIN_STD_ERRORS * 1.04 / sqrt(2**SKETCH_BITS))
    estimates = sketches.select(
        "line", "first_doc_id", hll_sketch_estimate("sketch").alias("sites")
    )
    candidates = materialize(estimates.where(col("sites") >= min_sites - margin))
    is_above_margin = col("sites") > min_sites + margin
    exact_counts = (
        skew_safe_join(
            lines, candidates.where(~is_above_margin), ["line"], spread_by="document"
        )
        .groupBy("line", "first_doc_id")
        .agg(count_distinct("site").alias("sites"))
    )
    confirmed_lines = exact_counts.where(col("sites") >= min_sites)
    return candidates.where(is_above_margin).unionByName(confirmed_lines).drop("sites")


def _remove_lines_at(text_col: str, indices_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), indices_col)
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the split to a lambda argument so it is evaluated once. As a column, a downstream filter
    # on the result would make Spark split the text again for every line.
    return transform(array(split(text_col, "\n")), join_remaining_lines)[0]
