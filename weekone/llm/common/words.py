"""Vectorized word tokenization, with words represented as UTF-8 byte offsets and 64-bit hashes.

Words and word windows are always compared by hash. The collision probability for any two distinct
values is about 2 ** -64.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from weekone.llm.common.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_list_array,
    mix64,
    run_start_mask,
    concat_ranges,
    segment_sums,
)

# Words up to this many bytes are hashed in vectorized eight-byte steps; longer ones individually.
_SHORT_WORD_BYTES = 64

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"

# Unicode ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer,
# kana, and three ranges of Han.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (the space and characters 9 to 13)."""
        data, text_starts = _concat_text_bytes(texts)
        return cls._runs(data, text_starts, (data != 32) & ~_between(data, "\t", "\r"))

    @classmethod
    def between(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split texts on line feeds and the given ASCII ``separators``."""
        data, text_starts = _concat_text_bytes(texts)
        return cls._runs(data, text_starts, ~is_one_of(data, separators + b"\n"))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Extract alphanumeric runs from texts preprocessed with ``replace_non_ascii_punctuation``."""
        data, text_starts = _concat_text_bytes(texts)
        is_word_byte = (
            _between(data | 32, "a", "z") | _between(data, "0", "9") | (data >= 128)
        )
        return cls._runs(data, text_starts, is_word_byte)

    @classmethod
    def _runs(
        cls, data: np.ndarray, text_starts: np.ndarray, is_word_byte: np.ndarray
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def distinct(self) -> "Words":
        """Deduplicate the words within each text."""
        text_word_keys = self.hashes() + self.owners.astype(np.uint64) * GOLDEN_RATIO_64
        order = np.argsort(text_word_keys)
        unique_indices = np.sort(order[run_start_mask(text_word_keys[order])])
        return self._at(self.starts[unique_indices], self.ends[unique_indices])

    def by_character_if_unspaced(self) -> "Words":
        """Split scripts written without spaces into one word per character."""
        lead_offsets = np.flatnonzero(self.data >= 0xE0)
        # UTF-8 preserves code point order, so four bytes from a character's start identify its block.
        uint32_view = np.ndarray(len(self.data) - 3, ">u4", self.data, strides=(1,))
        range_bounds = [
            int.from_bytes(chr(bound).encode().ljust(4, b"\0"))
            for bound in np.ravel(_UNSPACED_SCRIPT_RANGES)
        ]
        unspaced_starts = lead_offsets[
            np.searchsorted(range_bounds, uint32_view[lead_offsets], "right") % 2 == 1
        ]
        if not len(unspaced_starts):
            return self
        char_boundaries = np.union1d(
            unspaced_starts, unspaced_starts + 3 + (self.data[unspaced_starts] >= 0xF0)
        )
        split_points = np.setdiff1d(char_boundaries, np.append(self.starts, self.ends))
        return self._at(
            np.sort(np.append(self.starts, split_points)),
            np.sort(np.append(self.ends, split_points)),
        )

    def beginnings(self, size: int) -> "Words":
        """Return the ``size``-byte prefix of each word, skipping shorter words."""
        starts = self.starts[self.ends - self.starts >= size]
        return self._at(starts, starts + size)

    def hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_block = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(mix64(first_block) + lengths.astype(np.uint64))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for word_index, start, length in zip(
            pending, self.starts[pending], lengths[pending]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + length]
            )
        return hashes

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (all by default) as strings."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data)
        words_and_gaps = pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
        return words_and_gaps.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return phrases of ``lengths`` words from ``start_indices``, joined by single spaces."""
        words = self.strings(concat_ranges(start_indices, lengths))
        return pc.binary_join(to_list_array(words, lengths_to_offsets(lengths)), " ")

    def code_points(self) -> np.ndarray:
        """Count the code points in the words of each text."""
        continuation_counts = np.diff(
            np.searchsorted(self._continuations, self.text_starts)
        )
        return segment_sums(self.ends - self.starts, self.bounds) - continuation_counts

    def characters_before(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within their texts."""
        byte_spans = np.stack((self.text_starts[text_indices], byte_offsets))
        char_spans = byte_spans - np.searchsorted(self._continuations, byte_spans)
        return char_spans[1] - char_spans[0]

    def _at(self, starts: np.ndarray, ends: np.ndarray) -> "Words":
        bounds = np.searchsorted(starts, self.text_starts)
        return Words(self.data, self.text_starts, starts, ends, bounds)

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)


def replace_non_ascii_punctuation(texts: pa.Array) -> pa.Array:
    """Replace each non-ASCII character that is not a letter, mark or digit with a space."""
    return pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")


def is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that are in ``characters``."""
    lookup_table = bytes(code in characters for code in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def hash_words(words: list[str]) -> np.ndarray:
    """Hash a list of words the same way as ``Words.hashes``."""
    return Words.between_spaces(pa.array(words, pa.string())).hashes()


def hash_windows(
    hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the start index and hash of each sliding window of ``width`` words within a text."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + num_windows]
    window_starts = np.flatnonzero(
        text_indices[:num_windows] == text_indices[width - 1 : width - 1 + num_windows]
    )
    return window_starts, mix64(window_hashes[window_starts])


def _concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's start offset.

    Each text is followed by a line feed, and the buffer is padded with eight more.
    """
    filled = pc.fill_null(texts.cast(pa.string()), "")
    lines = pa.concat_arrays(
        [pc.binary_join_element_wise(filled, "", "\n"), pa.array(["\n" * 8])]
    )
    _, offsets, data = lines.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(lines) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets[:-1]


def _between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
