"""A Bloom filter built with Spark and broadcast for lookups in Python tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weekone.llm.common.arrays import mix64
from weekone.llm.common.tasks import map_batches
from weekone.operators import bloom


class BloomFilter:
    """Bloom filter over 64-bit ``keys``, sized within the session's limit but at least ``min_bytes``.

    Lookups can return false positives, but never false negatives.
    """

    def __init__(self, keys: DataFrame, min_bytes: int = 0):
        num_words = max(bloom.filter_word_count(keys), min_bytes // 8)

        def compute_bit_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    list(_locate_bits(batch[0].to_numpy(), num_words)), ["word", "bits"]
                )

        bitmap = bloom.build_bitmap(
            map_batches(keys, compute_bit_masks, "word long, bits long"), num_words
        )
        self._bitmap = keys.sparkSession.sparkContext.broadcast(bitmap)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        word_indices, bit_masks = _locate_bits(keys, len(self._bitmap.value))
        return self._bitmap.value[word_indices] & bit_masks == bit_masks


def _locate_bits(keys: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys.view(np.uint64))
    bit_masks = np.zeros(len(keys), np.uint64)
    for shift in (0, 6, 12, 18):
        bit_masks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * num_words >> 32).view(np.int64), bit_masks.view(np.int64)
