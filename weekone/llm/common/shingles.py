"""Shingle sets for texts, and selection of one canonical document per distinct set."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when, xxhash64

from weekone.llm.common.arrays import lengths_to_offsets, to_list_array, sorted_unique
from weekone.llm.common.tasks import annotate, sanitize_utf8
from weekone.llm.common.words import Words, hash_windows
from weekone.operators.joins import salted_join
from weekone.scratch import materialize

# Composite key that distinguishes different texts with the same id.
TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]

SetBuilder = Callable[[pa.Array], list[np.ndarray]]


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts, ignoring ASCII case, and each text's offsets.

    A text with fewer than ``width`` words yields one shingle, and a text without words yields none.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    hashes, offsets = words.hashes(), words.bounds
    window_starts, window_hashes = hash_windows(hashes, words.owners, width)
    short_text_indices = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_text_hashes = [
        xxhash.xxh3_64_intdigest(hashes[offsets[i] : offsets[i + 1]])
        for i in short_text_indices
    ]
    insert_positions = np.searchsorted(window_starts, offsets[short_text_indices])
    shingles = np.insert(
        window_hashes, insert_positions, np.array(short_text_hashes, np.uint64)
    ).view(np.int64)
    return shingles, lengths_to_offsets(
        np.maximum(words.counts - width + 1, words.counts > 0)
    )


def to_sorted_sets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the distinct values of each sequence in ascending order."""
    boundaries = offsets.tolist()
    return [
        sorted_unique(values[start:end])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``TEXT_KEY_COLUMNS`` and sanitized ``text`` of each row."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return documents.select(
        doc_id, xxhash64("text").alias("text_hash"), sanitize_utf8("text")
    )


def compute_set_prefixes(
    texts: DataFrame,
    build_sets: SetBuilder,
    get_prefix_lengths: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return each row's key, ``n_shingles``, set ``fingerprint`` and set prefix (``values``).

    ``get_prefix_lengths`` maps set sizes to the number of leading values to keep.
    """

    def compute_prefixes(chunk: pa.Array) -> tuple:
        sets = build_sets(chunk)
        sizes = np.array([len(values) for values in sets])
        prefix_lengths = np.minimum(sizes, get_prefix_lengths(sizes))
        values = np.concatenate(
            [values[:length] for values, length in zip(sets, prefix_lengths)]
        )
        return (
            sizes,
            list(map(xxhash.xxh3_128_digest, sets)),
            to_list_array(values, lengths_to_offsets(prefix_lengths)),
        )

    fields_ddl = "n_shingles long, fingerprint binary, values array<long>"
    return materialize(
        annotate(texts, compute_prefixes, fields_ddl, keep=TEXT_KEY_COLUMNS)
    )


def select_canonical_documents(prefixes: DataFrame) -> DataFrame:
    """Deduplicate the output of ``compute_set_prefixes``, keeping the smallest id for each set.

    Rows with a null id or no shingles are dropped.
    """
    eligible = prefixes.where(isnotnull("doc_id") & (col("n_shingles") > 0))
    group_columns = ["fingerprint", "n_shingles", "values"]
    canonical_docs = eligible.groupBy(group_columns).agg(
        F.min(struct(*TEXT_KEY_COLUMNS)).alias("first")
    )
    return materialize(canonical_docs.select(*group_columns, "first.*"))


def propagate_to_duplicates(
    prefixes: DataFrame, canonical_docs: DataFrame, column: str
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_shingles``, with its canonical document's id in ``column``.

    A row without a canonical document falls back to its own id.
    """
    left = prefixes.drop("values", "text_hash")
    right = canonical_docs.select("fingerprint", column)
    joined = salted_join(left, right, ["fingerprint"], "left", spread_by="doc_id")
    resolved_id = when(isnotnull("doc_id"), coalesce(column, "doc_id"))
    return joined.select("doc_id", "n_shingles", resolved_id.alias(column))


def assign_component_ids(
    prefixes: DataFrame, canonical_docs: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and its canonical document's ``component_id``."""
    joined = canonical_docs.join(components, col("doc_id") == col("node"), "left")
    labelled = joined.withColumn("component_id", coalesce("parent", "doc_id"))
    return propagate_to_duplicates(prefixes, labelled, "component_id")
