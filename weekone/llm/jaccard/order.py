"""Global ordering of a corpus's shingles by ascending frequency.

Shingles are counted in a fixed-size histogram, bucketed by the high bits of their hash. Those bits
are then replaced by the bucket's frequency rank. The mapping is bijective, so sets and overlaps are
preserved. Bucket collisions make the counts approximate, which can affect runtime but not recall.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weekone.llm.common.shingles import SetBuilder, to_sorted_sets, hash_shingles
from weekone.llm.common.tasks import split_batches, map_batches

NUM_BUCKETS = 2**20

# Per-task histograms are split into this many parts, which are aggregated in parallel.
NUM_PARTS = 256

_BUCKET_SHIFT = 65 - NUM_BUCKETS.bit_length()


def build_rare_first_encoder(texts: DataFrame, shingle_words: int) -> SetBuilder:
    """Return a function that builds shingle sets sorted by ascending frequency in ``texts``."""
    ranks = np.empty(NUM_BUCKETS, np.int32)
    ranks[np.argsort(_counts(texts, shingle_words), kind="stable")] = (
        np.arange(NUM_BUCKETS) - NUM_BUCKETS // 2
    )
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(ranks)

    def build_sets(chunk: pa.Array) -> list[np.ndarray]:
        hashes, offsets = hash_shingles(chunk, shingle_words)
        rank = broadcast_ranks.value[_bucket_indices(hashes)].astype(np.int64)
        return to_sorted_sets(
            rank << _BUCKET_SHIFT | hashes & (2**_BUCKET_SHIFT - 1), offsets
        )

    return build_sets


def _counts(texts: DataFrame, shingle_words: int) -> np.ndarray:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for chunk in split_batches(batches):
            np.add.at(
                counts,
                _bucket_indices(hash_shingles(chunk["text"], shingle_words)[0]),
                1,
            )
        if counts.any():
            parts = [part.tobytes() for part in np.split(counts, NUM_PARTS)]
            yield pa.record_batch({"part": np.arange(NUM_PARTS), "counts": parts})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(NUM_BUCKETS // NUM_PARTS, np.int64)
        for batch in batches:
            total += sum(
                np.frombuffer(part.as_buffer(), np.int64) for part in batch["counts"]
            )
        yield pa.record_batch({"part": batch["part"][:1], "counts": [total.tobytes()]})

    schema = "part long, counts binary"
    totals = np.zeros((NUM_PARTS, NUM_BUCKETS // NUM_PARTS), np.int64)
    partial_counts = map_batches(texts.select("text"), count_shingles, schema)
    for part, counts in (
        partial_counts.groupBy("part").applyInArrow(merge_counts, schema).collect()
    ):
        totals[part] = np.frombuffer(counts, np.int64)
    return totals.ravel()


def _bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes >> _BUCKET_SHIFT & (NUM_BUCKETS - 1)
