"""Quality filters based on word counts, repetition and the zstandard compression ratio.

The *ratio* is compressed size divided by uncompressed size. It is low for repetitive text and high
for random or encoded data. Longer prose compresses better, so the accepted range (*band*) depends
on text length. Fixed-size chunks are also checked, because a text that is half noise and half
repetition has a normal overall ratio.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, log2, percentile, struct, when

from weekone.llm.common.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
)
from weekone.llm.common.tasks import annotate
from weekone.llm.common.words import Words, hash_windows

# (length in characters, min ratio, max ratio) accepted for prose at compression level 3.
# Measuring length in characters allows for dense scripts, which use three bytes per character.
COMPRESSION_RATIO_BANDS = (
    (1, 0.50, 10.0),
    (16, 0.50, 1.70),
    (64, 0.45, 1.30),
    (128, 0.40, 1.08),
    (256, 0.32, 0.92),
    (512, 0.27, 0.78),
    (1024, 0.22, 0.71),
    (4096, 0.17, 0.62),
    (16384, 0.13, 0.57),
    (65536, 0.11, 0.55),
)

# Calibration bins texts by length on a log scale. In each bin, the existing band acts as a prior
# worth BAND_PRIOR_WEIGHT texts, so that a small sample cannot narrow it too far.
LENGTH_BINS_PER_DOUBLING = 2
BAND_PRIOR_WEIGHT = 10

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, lowest_ratio double, highest_ratio double, "
    "n_chunks long, repetitive_chunks long, incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The ratio bounds in ``bands`` are interpolated linearly in log length."""

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[tuple[float, float, float], ...] = COMPRESSION_RATIO_BANDS
    level: int = 3
    chunk_chars: int = 1024
    max_bad_chunk_percent: int = 30

    def band(self, char_counts: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratios allowed for the given text lengths."""
        band_lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_knots = np.log(band_lengths)
        log_lengths = np.log(np.maximum(char_counts, 1))
        return np.interp(log_lengths, log_knots, min_ratios), np.interp(
            log_lengths, log_knots, max_ratios
        )


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, metrics, ``base_failed``, ``kept`` and any ``reason``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by a repeated 8-gram. A text with too
    few words or too much repetition fails the base rules regardless of its compression ratios.

    Only ``text`` and the ``keep`` columns are read. Null text is treated as empty: its counts are
    0, its ratio is null and it is rejected. Each row is evaluated independently and in full, so
    null ids, duplicate rows and very long texts need no special handling. A value equal to a
    threshold passes. Empty input returns no rows.
    """
    metrics_df = annotate(
        documents, lambda texts: _compute_metrics(texts, rules), METRICS_SCHEMA, keep
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    bad_chunks = col("repetitive_chunks") + col("incompressible_chunks")
    reason = (
        when(too_short, "too_short")
        .when(too_repetitive, "repeated_words")
        .when(col("ratio") < col("lowest_ratio"), "repetitive")
        .when(col("ratio") > col("highest_ratio"), "incompressible")
        .when(
            100 * bad_chunks > rules.max_bad_chunk_percent * col("n_chunks"),
            "bad_chunks",
        )
    )
    result_columns = {
        "base_failed": too_short | too_repetitive,
        "kept": isnull(reason),
        "reason": reason,
    }
    return metrics_df.withColumns(result_columns)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows that ``evaluate_quality`` accepts, in one pass, with columns unchanged."""
    packed_df = documents.select("text", struct("*").alias("row"))
    return (
        evaluate_quality(packed_df, rules, keep=["row"]).where("kept").select("row.*")
    )


def calibrate_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    iqrs_below: float = 2.5,
    iqrs_above: float = 6,
) -> QualityRules:
    """Return the rules with their bands fitted to this corpus's compression ratios by length.

    Each band extends ``iqrs_below`` interquartile ranges below the median and ``iqrs_above`` above
    it, so most texts must be prose in a single script. All texts are measured, but only a histogram
    of their ratios is shuffled. Null and empty texts have no ratio and are skipped. If no texts
    remain, the rules are returned unchanged.
    """

    def compute_lengths_and_ratios(texts: pa.Array) -> tuple:
        compress = zstandard.ZstdCompressor(level=rules.level).compress
        encoded = texts.cast(pa.binary()).to_pylist()
        return pc.utf8_length(texts), [
            len(compress(text)) / len(text) for text in encoded
        ]

    non_empty_df = documents.where(col("text") != "").select(
        "text", lit(1).alias("texts")
    )
    length_bin = F.round(LENGTH_BINS_PER_DOUBLING * log2("length")).alias(
        "length_class"
    )
    bin_stats_df = (
        annotate(
            non_empty_df,
            compute_lengths_and_ratios,
            "length int, ratio double",
            keep=["texts"],
        )
        .groupBy(length_bin, F.round("ratio", 3).alias("ratio"))
        .agg(F.sum("texts").alias("texts"))
        .groupBy("length_class")
        .agg(F.sum("texts"), percentile("ratio", [0.25, 0.5, 0.75], col("texts")))
    )
    stats_by_bin = {row.length_class: row[1:] for row in bin_stats_df.collect()}
    bands = []
    for bin_index in range(31 * LENGTH_BINS_PER_DOUBLING + 1):
        n_texts, (q1, median, q3) = stats_by_bin.get(bin_index, (0, (0, 0, 0)))
        length = 2 ** (bin_index / LENGTH_BINS_PER_DOUBLING)
        iqr = q3 - q1
        observed_and_prior = (
            median - iqrs_below * iqr,
            median + iqrs_above * iqr,
        ), rules.band(length)
        bands.append(
            (
                length,
                *np.average(
                    observed_and_prior, 0, (n_texts, BAND_PRIOR_WEIGHT)
                ).tolist(),
            )
        )
    return replace(rules, bands=tuple(bands)) if stats_by_bin else rules


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> tuple:
    words = Words.between_spaces(texts)
    encoded = texts.cast(pa.binary()).to_pylist()
    return (
        words.counts,
        words.code_points(),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
        [_count_duplicate_lines(text) for text in encoded],
        _count_repeated_words(words),
        *_compute_compression_metrics(texts, encoded, rules),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    window_starts, window_hashes = hash_windows(
        words.hashes(), words.owners, REPEAT_WINDOW
    )
    per_text_hashes = (
        window_hashes + words.owners[window_starts].astype(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(per_text_hashes)
    is_first = run_start_mask(per_text_hashes[order])
    duplicate_starts = window_starts[order[~(is_first & np.roll(is_first, -1))]]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[duplicate_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)


def _compute_compression_metrics(
    texts: pa.Array, encoded: list[bytes], rules: QualityRules
) -> tuple:
    compress = zstandard.ZstdCompressor(level=rules.level).compress

    def compute_ratio(data: bytes) -> float | None:
        return len(compress(data)) / len(data) if data else None

    chunk_size = rules.chunk_chars
    # The last chunk overlaps the previous one so that all chunks have the same length.
    chunk_ratios = np.array(
        [
            compute_ratio(
                text[min(start, len(text) - chunk_size) : start + chunk_size].encode()
            )
            for text in texts.to_pylist()
            if len(text) >= chunk_size
            for start in range(0, len(text), chunk_size)
        ]
    )
    char_counts = pc.utf8_length(texts).to_numpy()
    chunk_counts = np.where(char_counts >= chunk_size, -(-char_counts // chunk_size), 0)
    min_ratio, max_ratio = rules.band(chunk_size)
    return (
        [compute_ratio(text) for text in encoded],
        *rules.band(char_counts),
        chunk_counts,
        segment_sums(chunk_ratios < min_ratio, lengths_to_offsets(chunk_counts)),
        segment_sums(chunk_ratios > max_ratio, lengths_to_offsets(chunk_counts)),
    )
