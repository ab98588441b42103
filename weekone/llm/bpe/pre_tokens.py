"""Pre-tokenization: split text into the pieces within which BPE merges are applied.

Split points depend on which characters are letters and digits, and Unicode adds more every year.
This module uses Arrow's Unicode tables because their version matches tiktoken's, whereas the
``regex`` module uses a newer version.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from weekone.llm.common.arrays import run_offsets

# Pre-tokenization pattern for the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class RegexSplitter:
    """Regex pre-tokenizer that treats letters and digits unknown to Arrow as symbols."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        unsupported_code_points = _find_unsupported_code_points()
        self._as_symbols = dict.fromkeys(
            unsupported_code_points.tolist(), "\N{REPLACEMENT CHARACTER}"
        )
        self._any_too_new = _build_character_class(unsupported_code_points)

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the pre-tokens of each text."""
        unsupported_mask = pc.match_substring_regex(
            texts, self._any_too_new
        ).to_pylist()
        for text, has_unsupported in zip(texts.to_pylist(), unsupported_mask):
            if has_unsupported:
                matches = self._pattern.finditer(text.translate(self._as_symbols))
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._pattern.findall(text, concurrent=False)


def _find_unsupported_code_points() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    is_supported = pc.or_(
        pc.utf8_is_alpha(alnum_chars), pc.utf8_is_numeric(alnum_chars)
    )
    return np.fromiter(
        map(ord, alnum_chars.filter(pc.invert(is_supported)).to_pylist()), np.int64
    )


def _build_character_class(code_points: np.ndarray) -> str:
    """Build an Arrow-compatible regex character class from code points in ascending order."""
    if not len(code_points):
        return r"[^\s\S]"
    offsets = run_offsets(code_points - np.arange(len(code_points)))
    ranges = zip(code_points[offsets[:-1]], code_points[offsets[1:] - 1])
    return "[{}]".format("".join(f"{chr(first)}-{chr(last)}" for first, last in ranges))
