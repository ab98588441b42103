"""Build token windows (n-grams) for benchmark items and candidate windows for documents.

A window that occurs frequently in a benchmark, such as part of a shared instruction, cannot
identify an item. An item's *own* tokens are those not covered by any such *common* window, and only
windows with at least one own token are searched for. Each document window therefore joins to only a
few items, regardless of the benchmark size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from weekone.llm.common.arrays import to_list_array, segment_sums
from weekone.llm.common.filters import BloomFilter
from weekone.llm.common.tasks import split_batches, map_batches
from weekone.llm.common.words import hash_windows
from weekone.llm.decontamination.templates import Tokens, tokenize_texts
from weekone.operators.joins import skew_safe_join
from weekone.scratch import materialize

# The corpus has far more windows than a benchmark, so even small benchmarks need a filter this big.
MIN_FILTER_BYTES = 2**20

_WINDOW_FIELDS = "window long, verbatim boolean, width long, place long, start long, end long, slots array<long>"
_ITEM_FIELDS = "item_tokens long, shape binary, pattern binary, sure array<boolean>"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for detecting benchmark leakage.

    Matching uses windows of ``window`` tokens; a shorter item forms a single window. A window is
    common if it occurs at more than ``max_sharing`` positions across differently worded items.
    Windows at the same offset from their positions in an item form a passage. A passage is a leak
    if it contains ``min_tokens`` of the item's own tokens, or a ``min_coverage`` fraction of them.
    If the item has no own tokens, all of its rarest windows must match. An item shorter than
    ``min_quote_tokens`` counts as leaked only if it is the document's entire text.

    A passage with different slot values also needs ``min_template_tokens`` tokens, including
    ``min_literals`` literal (non-slot) tokens. Its slots must also be consistent: for a
    ``min_consistency`` fraction of the values, those that are equal in the item must be equal in
    the passage, and those that differ must still differ.
    """

    window: int = 8
    max_sharing: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_quote_tokens: int = 3
    min_template_tokens: int = 5
    min_literals: int = 3
    min_consistency: float = 0.8


def build_item_windows(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return the windows to search for, with their ``own`` tokens and the ``needed`` token count.

    For template matching, items that differ only in slot values are deduplicated to the first item.
    """
    all_windows = materialize(_build_all_item_windows(items, rules))
    position_count = count_distinct("shape", "place").alias("sharing")
    shared_windows = materialize(
        all_windows.groupBy("window").agg(position_count).where("sharing > 1")
    )
    deduplicated = (
        skew_safe_join(
            all_windows, shared_windows, ["window"], "left", spread_by="item"
        )
        .fillna({"sharing": 1})
        .withColumn("row", struct(*all_windows.columns, "sharing"))
        .groupBy("shape", "pattern", "place", when(col("verbatim"), col("item")))
        .agg(min_by("row", "item").alias("row"))
        .select("row.*")
    )

    by_item = Window.partitionBy("item", "verbatim")
    position = col("place")
    width = col("width")
    common_position = when(col("sharing") > rules.max_sharing, position)
    own_start = greatest(
        position, F.max(common_position).over(by_item.orderBy(position)) + width
    )
    own_end = least(
        position + width, F.min(common_position).over(by_item.orderBy(position.desc()))
    )
    own_positions = when(own_start < own_end, sequence(own_start, own_end - 1))
    # Count each token once: in the window that starts with it, or otherwise in the last window.
    contribution = when(
        position + width == col("item_tokens"), array_size("own")
    ).otherwise(array_contains("own", position).cast("int"))
    own_count = F.sum(contribution).over(by_item)
    is_rarest = col("is_rarest")
    threshold = least(lit(rules.min_tokens), rules.min_coverage * own_count)
    match_columns = {
        "own": when(own_count > 0, col("own")).when(is_rarest, F.array(position)),
        "needed": when(own_count > 0, threshold).otherwise(
            count_if(is_rarest).over(by_item)
        ),
    }
    has_min_sharing = col("sharing") == F.min("sharing").over(by_item)
    annotated = deduplicated.withColumns(
        {"own": own_positions, "is_rarest": has_min_sharing}
    ).withColumns(match_columns)
    return materialize(annotated.where(isnotnull("own")))


def build_document_windows(
    documents: DataFrame, item_windows: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from ``item_windows``."""
    window_types = item_windows.select("verbatim", "width").distinct().collect()
    bloom_filter = BloomFilter(item_windows.select("window"), MIN_FILTER_BYTES)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokenizations = tokenize_texts(batch["text"])
            for verbatim, width in window_types:
                tokens = tokenizations[verbatim]
                starts, hashes = hash_windows(tokens.shapes, tokens.owners, width)
                mask = bloom_filter.passes(hashes)
                if width < min(rules.min_quote_tokens, rules.window):
                    mask &= np.diff(tokens.bounds)[tokens.owners[starts]] == width
                yield pa.record_batch(
                    _build_window_columns(
                        batch, tokens, width, starts[mask], hashes[mask]
                    )
                )

    return map_batches(
        documents, generate_windows, _build_schema(documents, _WINDOW_FIELDS)
    )


def _build_all_item_windows(items: DataFrame, rules: LeakRules) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for tokens in tokenize_texts(batch["text"]):
                yield from _iter_window_batches(batch, tokens, rules)

    return map_batches(
        items,
        generate_windows,
        _build_schema(items, f"{_WINDOW_FIELDS}, {_ITEM_FIELDS}"),
    )


def _iter_window_batches(
    batch: pa.RecordBatch, tokens: Tokens, rules: LeakRules
) -> Iterator[pa.RecordBatch]:
    """Yield all item windows, skipping templates that can never count as leaked under ``rules``."""
    lengths = np.diff(tokens.bounds)
    is_definite_slot = tokens.sure_slots()
    literal_counts, slot_counts = (
        segment_sums(flags, tokens.bounds)
        for flags in (tokens.values == 0, is_definite_slot)
    )
    is_valid_template = (
        (lengths >= rules.min_template_tokens)
        & (literal_counts >= rules.min_literals)
        & (slot_counts > 0)
    )
    widths = np.minimum(lengths, rules.window) * (is_valid_template | tokens.verbatim)
    shapes, values = (
        np.split(array, tokens.bounds[1:-1]) for array in (tokens.shapes, tokens.values)
    )
    shapes = pa.array(map(xxhash.xxh3_64_digest, shapes))
    patterns = pa.array(map(_hash_equality_pattern, values))
    for width in range(1, rules.window + 1):
        starts, hashes = hash_windows(tokens.shapes, tokens.owners, width)
        mask = widths[tokens.owners[starts]] == width
        starts, hashes, text_indices = (
            starts[mask],
            hashes[mask],
            tokens.owners[starts[mask]],
        )
        item_columns = {
            "item_tokens": lengths[text_indices],
            "shape": shapes.take(text_indices),
            "pattern": patterns.take(text_indices),
            "sure": _gather_window_values(is_definite_slot, starts, width),
        }
        yield pa.record_batch(
            _build_window_columns(batch, tokens, width, starts, hashes) | item_columns
        )


def _hash_equality_pattern(values: np.ndarray) -> bytes:
    _, first_indices, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    return xxhash.xxh3_64_digest(first_indices[inverse])


def _build_schema(df: DataFrame, fields: str) -> StructType:
    return StructType([df.schema[0], *StructType.fromDDL(fields)])


def _build_window_columns(
    batch: pa.RecordBatch,
    tokens: Tokens,
    width: int,
    token_starts: np.ndarray,
    hashes: np.ndarray,
) -> dict:
    """Build the columns for the windows at ``token_starts``, including each source text's key."""
    text_indices = tokens.owners[token_starts]
    start, end = tokens.character_spans(token_starts, width)
    return {
        batch.schema.names[0]: batch[0].take(text_indices),
        "window": hashes.view(np.int64),
        "verbatim": np.full(len(token_starts), tokens.verbatim),
        "width": np.full(len(token_starts), width),
        "place": token_starts - tokens.bounds[text_indices],
        "start": start,
        "end": end,
        "slots": _gather_window_values(
            tokens.values.view(np.int64), token_starts, width
        ),
    }


def _gather_window_values(
    values: np.ndarray, starts: np.ndarray, width: int
) -> pa.ListArray:
    indices = (starts[:, None] + np.arange(width)).ravel()
    return to_list_array(values[indices], np.arange(len(starts) + 1) * width)
