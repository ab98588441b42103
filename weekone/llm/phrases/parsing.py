"""Prefix-free parsing: represent a corpus as a dictionary of overlapping chunks with frequencies.

Punctuation and line breaks split a text into *segments*, which phrases never cross. A window of
words is a *trigger* if its hash is divisible by ``trigger_odds``. A *chunk* runs from one trigger
(or the segment start) through the next trigger (or the segment end). Chunk boundaries are therefore
content-defined, and a repeated passage produces the same chunks wherever it occurs.

Adjacent chunks overlap by their trigger, which is one word shorter than the longest phrase, so
every phrase is fully contained in a chunk. A phrase that starts in an overlap is counted in the
later chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from weekone.llm.common.arrays import run_start_mask
from weekone.llm.common.tasks import split_batches, map_batches, sanitize_utf8
from weekone.llm.common.words import Words, is_one_of, hash_windows

SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"

UNKNOWN_LANGUAGE = "und"


@dataclass(frozen=True)
class Parsing:
    """Chunking settings for phrases of up to ``max_words`` words.

    On average, one in ``trigger_odds`` windows is a trigger.
    """

    max_words: int = 4
    trigger_odds: int = 16

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.trigger_odds < 1:
            raise ValueError(
                "phrases need two words, and the odds of a trigger must be positive"
            )

    @property
    def overlap(self) -> int:
        return self.max_words - 1


def chunk_dictionary(documents: DataFrame, parsing: Parsing = Parsing()) -> DataFrame:
    """Return the ``frequency`` of each distinct (``lang``, ``chunk``, ``ends_piece``).

    ``ends_piece`` marks the last chunk of a segment. Words are ASCII-lowercased and joined by
    single spaces. Each task pre-aggregates its chunks before the shuffle, so even a passage that
    occurs in a third of all documents causes no partition skew.
    """
    lang = coalesce(sanitize_utf8("lang"), lit(UNKNOWN_LANGUAGE)).alias("lang")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_parse_batch(batch, parsing) for batch in split_batches(batches))

    schema = "lang string, chunk string, ends_piece boolean"
    parsed = map_batches(documents.select(lang, sanitize_utf8("text")), parse, schema)
    return parsed.groupBy(parsed.columns).agg(count("*").alias("frequency"))


def _parse_batch(batch: pa.RecordBatch, parsing: Parsing) -> pa.RecordBatch:
    words = Words.between(
        pc.ascii_lower(batch["text"]), SEGMENT_DELIMITERS + WORD_SEPARATORS
    )
    segment_ids = np.searchsorted(
        np.flatnonzero(is_one_of(words.data, SEGMENT_DELIMITERS)), words.starts
    )
    window_starts, hashes = hash_windows(words.hashes(), segment_ids, parsing.overlap)
    starts_segment = np.append(run_start_mask(segment_ids), True)
    starts_chunk = starts_segment.copy()
    starts_chunk[window_starts[hashes % parsing.trigger_odds == 0]] = True

    offsets = np.flatnonzero(starts_chunk)
    starts = offsets[:-1]
    ends_segment = starts_segment[offsets[1:]]
    return pa.record_batch(
        {
            "lang": batch["lang"].take(words.owners[starts]),
            "chunk": words.phrases(
                starts, np.diff(offsets) + parsing.overlap * ~ends_segment
            ),
            "ends_piece": ends_segment,
        }
    )
