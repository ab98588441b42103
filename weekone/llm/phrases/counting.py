"""Exact counts of all frequent phrases, computed from distinct chunks weighted by frequency.

Nearly all distinct phrases are rare, and materializing them as strings would shuffle many times the
corpus size. Phrases are therefore first counted in hash buckets (*cells*), keyed by a few bytes of
their hash. A phrase's count is bounded above by its bucket's count and by the count of each of its
subphrases. Only candidates that neither bound prunes are materialized and counted exactly.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from weekone.llm.common.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    run_offsets,
    segment_sums,
)
from weekone.llm.common.filters import BloomFilter
from weekone.llm.common.tasks import rebatch, map_batches
from weekone.llm.common.words import Words
from weekone.llm.phrases.parsing import Parsing, chunk_dictionary
from weekone.scratch import materialize, new_scratch_path
from weekone.session import get_shuffle_partitions
from weekone.sources.folders import Folder

# Each task pre-aggregates phrase counts over this many bytes of chunks before emitting them.
BATCH_BYTES = 3 * 2**20

# Even a small task sees and emits most frequent phrases, so exact counting uses large tasks.
CHUNKS_PER_TASK = 4_000_000


def frequent_phrases(
    documents: DataFrame, min_count: int, parsing: Parsing = Parsing()
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``n_words`` and ``count`` for phrases reaching ``min_count``.

    Single words count as phrases, and occurrences may overlap. The empty phrase starts at every
    word, so its count is the language's total word count.
    """
    spark = documents.sparkSession
    with Folder(spark, new_scratch_path(spark, "phrases")).staging() as staging:
        chunk_dictionary(documents, parsing).write.parquet(
            f"{staging}/chunks", compression="zstd"
        )
        dictionary = spark.read.parquet(f"{staging}/chunks")
        candidate_filter = _CandidateFilter(parsing, get_shuffle_partitions(spark), {})
        for widths in filter(None, (range(1, 3), range(3, parsing.max_words + 1))):
            bloom = BloomFilter(
                materialize(
                    _find_frequent_buckets(
                        dictionary, candidate_filter, widths, min_count
                    )
                )
            )
            candidate_filter = replace(
                candidate_filter,
                filters={**candidate_filter.filters, **dict.fromkeys(widths, bloom)},
            )
        return materialize(
            _exact_counts(dictionary, candidate_filter).where(col("count") >= min_count)
        )


@dataclass(frozen=True)
class _PhraseCounts:
    """Distinct phrases of ``width`` words, sorted by hash, with their weighted counts.

    ``firsts`` holds the starting word index of one occurrence of each phrase.
    """

    width: int
    hashes: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _CandidateFilter:
    """Counts phrases whose own bucket and subphrase buckets pass the per-width Bloom filters."""

    parsing: Parsing
    partitions: int
    filters: Mapping[int, BloomFilter]

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return bucket IDs: a partition ID, monotonic in the hash, then the low 32 hash bits."""
        return (hashes >> 32) * self.partitions >> 32 << 32 | hashes & 0xFFFFFFFF

    def tallies(
        self, batch: pa.RecordBatch, words: Words, widths: range
    ) -> Iterator[_PhraseCounts]:
        chunk_indices = words.owners
        word_hashes = words.hashes()
        words_left = words.bounds[1:][chunk_indices] - np.arange(len(chunk_indices))
        ends_segment = batch["ends_piece"].to_numpy(zero_copy_only=False)
        outside_overlap = (words_left > self.parsing.overlap) | ends_segment[
            chunk_indices
        ]
        frequencies = batch["frequency"].to_numpy()

        starts = np.arange(len(chunk_indices))
        hashes = _language_hashes(batch["lang"])[chunk_indices]
        for width in range(widths.stop):
            if width > 1:
                extendable = np.flatnonzero(
                    (np.diff(starts) == 1) & (words_left[starts[:-1]] >= width)
                )
                starts = starts[extendable]
                hashes = hashes[extendable]
            if width > 0:
                hashes = mix64(
                    hashes * GOLDEN_RATIO_64 + word_hashes[starts + width - 1]
                )
            if width in self.filters:
                is_candidate = self.filters[width].passes(self.cells(hashes))
                starts = starts[is_candidate]
                hashes = hashes[is_candidate]
            if width in widths:
                selected = np.flatnonzero(outside_overlap[starts])
                selected = selected[np.argsort(hashes[selected])]
                offsets = run_offsets(hashes[selected])
                counts = segment_sums(
                    frequencies[chunk_indices[starts[selected]]], offsets
                )
                distinct = selected[offsets[:-1]]
                yield _PhraseCounts(width, hashes[distinct], starts[distinct], counts)


def _find_frequent_buckets(
    dictionary: DataFrame,
    candidate_filter: _CandidateFilter,
    widths: range,
    min_count: int,
) -> DataFrame:
    """Return the hash buckets whose count is at least ``min_count``.

    Buckets are packed into arrays for the shuffle, so each costs only a few bytes.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, BATCH_BYTES, "chunk"):
            for phrase_counts in candidate_filter.tallies(
                batch, Words.between_spaces(batch["chunk"]), widths
            ):
                buckets = candidate_filter.cells(phrase_counts.hashes)
                offsets = run_offsets(buckets >> 32)
                yield pa.record_batch(
                    {
                        "part": (buckets[offsets[:-1]] >> 32).astype(np.int32),
                        "cell": to_list_array(buckets.astype(np.int32), offsets),
                        "count": to_list_array(phrase_counts.counts, offsets),
                    }
                )

    return (
        map_batches(
            dictionary, count_buckets, "part int, cell array<int>, count array<long>"
        )
        .repartitionById(candidate_filter.partitions, "part")
        .select("part", inline(arrays_zip("cell", "count")))
        .groupBy("part", "cell")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
        .selectExpr("shiftleft(bigint(part), 32) | (cell & 4294967295) AS cell")
    )


def _exact_counts(
    dictionary: DataFrame, candidate_filter: _CandidateFilter
) -> DataFrame:
    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, BATCH_BYTES, "chunk"):
            words = Words.between_spaces(batch["chunk"])
            for phrase_counts in candidate_filter.tallies(
                batch, words, range(candidate_filter.parsing.max_words + 1)
            ):
                widths = np.full(
                    len(phrase_counts.firsts), phrase_counts.width, np.int32
                )
                yield pa.record_batch(
                    {
                        "lang": batch["lang"].take(words.owners[phrase_counts.firsts]),
                        "phrase": words.phrases(phrase_counts.firsts, widths),
                        "n_words": widths,
                        "count": phrase_counts.counts,
                    }
                )

    parallelism = dictionary.sparkSession.sparkContext.defaultParallelism
    coalesced = dictionary.coalesce(
        max(dictionary.count() // CHUNKS_PER_TASK, parallelism)
    )
    partial_counts = map_batches(
        coalesced, count_phrases, "lang string, phrase string, n_words int, count long"
    )
    return partial_counts.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )


def _language_hashes(languages: pa.Array) -> np.ndarray:
    encoded = languages.dictionary_encode()
    hashes = [
        xxhash.xxh3_64_intdigest(name.encode())
        for name in encoded.dictionary.to_pylist()
    ]
    return np.array(hashes, np.uint64)[encoded.indices.to_numpy()]
