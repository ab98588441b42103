"""Text features: word presence, and the number of distinct words that share each prefix.

Features are not normalised by length, so an insult has the same weight in long and short texts.
Prefix features let the model generalise from a word to its other forms.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekone.llm.common.arrays import HashSet, mix64
from weekone.llm.common.words import Words, replace_non_ascii_punctuation

PREFIX_BYTES = range(4, 11)

# A prefix count starts to saturate at around this many distinct words.
# Without damping, any common prefix would dominate the score of a long text.
DAMPING_FORMS = 8


def distinct_words(texts: pa.Array) -> Words:
    """Return the distinct lowercase words of each text."""
    return Words.alphanumeric(
        pc.utf8_lower(replace_non_ascii_punctuation(texts))
    ).distinct()


def extract_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices, feature hashes and feature values, sorted by hash."""
    text_indices, hashes = _occurrences(words)
    unique_hashes, feature_indices = np.unique(hashes, return_inverse=True)
    feature_indices, text_indices, values = _count_pairs(feature_indices, text_indices)
    return text_indices, unique_hashes[feature_indices], values


def extract_known_features(
    words: Words, vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return text indices, indices into the sorted ``vocabulary`` and values, sorted by text."""
    text_indices, hashes = _occurrences(words)
    in_vocabulary = HashSet(vocabulary).holds(hashes)
    return _count_pairs(
        text_indices[in_vocabulary], np.searchsorted(vocabulary, hashes[in_vocabulary])
    )


def _occurrences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    text_indices = [words.owners]
    hashes = [mix64(words.hashes())]
    for size in PREFIX_BYTES:
        prefixes = words.beginnings(size)
        text_indices.append(prefixes.owners)
        hashes.append(prefixes.hashes())
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (left, right) pairs and their damped counts."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        counts / np.hypot(1, (counts - 1) / DAMPING_FORMS),
    )
