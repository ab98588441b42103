"""Leak detection by joining document windows to benchmark item windows and scoring the matches.

Each task emits only the windows that pass a Bloom filter of the item windows, so the corpus is
scanned once with minimal shuffle. The item windows are broadcast if they fit. Otherwise the join is
salted to handle skew, since one passage may appear in a third of all documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    size,
    struct,
    xxhash64,
)

from weekone.llm.common.documents import document_key, join_decisions
from weekone.llm.common.tasks import sanitize_utf8
from weekone.llm.decontamination.windows import (
    LeakRules,
    build_document_windows,
    build_item_windows,
)
from weekone.operators.joins import fits_broadcast, salted_join
from weekone.scratch import materialize


def find_leaks(
    documents: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Find the passages in ``documents`` (``doc_id``, ``text``) that leak benchmark ``items``.

    Items have an ``item_id`` and a ``text``. Each output row has the ``document``, the ``item_id``,
    the passage's ``start`` and ``end`` in code points, the ``coverage`` of the item, and whether the
    passage is ``reparameterised``. The same passage can be matched by both the template and the
    verbatim tokenization.
    """
    item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    item_windows = build_item_windows(
        items.select(item_key, sanitize_utf8("text")).distinct(), rules
    )
    doc_windows = build_document_windows(
        documents.select(document_key(), sanitize_utf8("text")), item_windows, rules
    )

    def collect_union(arrays: Column | str) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    def is_changed(slot: Column) -> Column:
        return slot["sure"] & (slot["item_slots"] != slot["slots"])

    # Even with duplicate document rows, a passage has one distinct match per item window.
    passage_key = "document", "item", "verbatim", col("place") - col("item_place")
    positions = sequence("item_place", col("item_place") + col("width") - 1)
    literal_positions = F.filter(positions, lambda _, offset: get("slots", offset) == 0)
    bindings = F.filter(
        arrays_zip("item_slots", "slots"), lambda pair: pair["slots"] != 0
    )
    has_changed_slot = exists(arrays_zip("item_slots", "slots", "sure"), is_changed)
    passages = (
        _join_matching_windows(doc_windows, item_windows)
        .groupBy(*passage_key, "item_tokens", "needed")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            size(collect_union(positions)).alias("tokens"),
            size(collect_union("own")).alias("own_tokens"),
            size(collect_union(literal_positions)).alias("literals"),
            collect_union(bindings).alias("bindings"),
            bool_or(has_changed_slot).alias("changed"),
        )
    )

    distinct_counts = [
        size(array_distinct(f"bindings.{side}")) for side in ("item_slots", "slots")
    ]
    is_variant = (
        col("changed")
        & (col("literals") >= rules.min_literals)
        & (least(*distinct_counts) >= rules.min_consistency * size("bindings"))
    )
    is_leak = (col("own_tokens") >= col("needed")) & (col("verbatim") | is_variant)
    return passages.where(is_leak).select(
        "document",
        "item.item_id",
        "start",
        "end",
        (col("tokens") / col("item_tokens")).alias("coverage"),
        col("changed").alias("reparameterised"),
    )


def flag_contaminated(
    documents: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and highest-coverage leak.

    Ties are broken in favour of verbatim leaks, then the smallest item id. Texts are searched in
    full, regardless of length. A null or empty document is clean, and a null or empty item never
    matches. Null ids are preserved. Duplicate documents are all returned, while duplicate items
    count once. Other columns are not read. If ``items`` is empty, every document is clean; if
    ``documents`` is empty, so is the result.
    """
    leak_columns = ["item_id", "start", "end", "coverage", "reparameterised"]
    sort_key = struct(-col("coverage"), "reparameterised", "item_id", "start", "end")
    summaries = (
        find_leaks(documents, items, rules)
        .groupBy("document")
        .agg(
            size(collect_set(struct("item_id"))).cast("long").alias("n_items"),
            min_by(struct(*leak_columns), sort_key).alias("fullest"),
        )
    )
    return (
        documents.select(document_key())
        .join(summaries, "document", "left")
        .select(
            "document.doc_id",
            isnotnull("n_items").alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "fullest.*",
        )
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` considers clean, with all columns unchanged."""
    contaminated = find_leaks(documents, items, rules).select("document").distinct()
    return join_decisions(documents, contaminated, "left_anti").select("row.*")


def _join_matching_windows(
    doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Join document windows to item windows on the window hash."""
    item_columns = "window", "item", "item_tokens", "sure", "own", "needed"
    item_side = item_windows.selectExpr(
        *item_columns, "place AS item_place", "slots AS item_slots"
    )
    if fits_broadcast(item_side.withColumn("sure", col("sure").cast("array<byte>"))):
        return doc_windows.join(broadcast(item_side), "window")
    # Materialize so that hot key detection does not scan the corpus a second time.
    return salted_join(materialize(doc_windows), item_side, ["window"])
