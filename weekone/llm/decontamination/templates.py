"""Templates: texts with their numbers, names and units replaced by typed placeholders.

"Mary Ann ran 3.5 km" and "Bob ran twelve miles" both become ``NAME ran NUMBER UNIT``. A placeholder
is a *slot*, and the text it replaced is the slot's value. Case and punctuation are otherwise ignored.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekone.llm.common.arrays import (
    GOLDEN_RATIO_64,
    HashSet,
    mix64,
    run_start_mask,
    segment_sums,
)
from weekone.llm.common.words import (
    Words,
    replace_non_ascii_punctuation,
    is_one_of,
    hash_words,
)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
"""

# A unit has the same slot value with or without a trailing "s".
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile mg g kg gram kilogram ounce oz pound lb ton tonne
    ml l liter litre cup pint gallon second sec minute min hour hr day week month year
    cent dollar euro yen rupee peso percent degree mph kph
"""

# Words that often begin a sentence, and are not treated as names when capitalized.
COMMON_WORDS = """
    a an the this that these those each every all some no i you he she it we they his her its their
    my our there what which who when where why how if and but or so then after before at by for from
    in of on to with as is are was were do does did can will find compute calculate suppose let
"""

LITERAL, NUMBER, UNIT, NAME = range(4)

_NUMBER_HASHES = HashSet(hash_words(NUMBER_WORDS.split()))
_UNIT_FORM_HASHES = hash_words(
    [unit + suffix for unit in UNIT_WORDS.split() for suffix in ("", "s")]
)
_UNIT_HASHES = HashSet(_UNIT_FORM_HASHES)
_SINGULAR_UNIT_HASHES = np.repeat(_UNIT_FORM_HASHES[::2], 2)[
    np.argsort(_UNIT_FORM_HASHES)
]
_COMMON_WORD_HASHES = HashSet(hash_words(COMMON_WORDS.split()))
_PLACEHOLDERS = mix64(np.arange(4, dtype=np.uint64) * GOLDEN_RATIO_64)


@dataclass(frozen=True)
class Tokens:
    """A tokenization of a batch of texts. Token ``i`` spans words ``firsts[i] .. firsts[i + 1] - 1``.

    A token's shape is its word hash or its placeholder, and its value is 0 unless it is a slot.
    """

    words: Words
    firsts: np.ndarray
    owners: np.ndarray
    shapes: np.ndarray
    values: np.ndarray
    verbatim: bool

    @cached_property
    def bounds(self) -> np.ndarray:
        """The offset of each text's first token, followed by the end offset of the last text."""
        return np.searchsorted(self.firsts, self.words.bounds)

    def sure_slots(self) -> np.ndarray:
        """Return a mask of the slots, excluding single-word names that start a sentence.

        Those words may be capitalized only because of their position.
        """
        sentence_breaks = np.flatnonzero(is_one_of(self.words.data, b".!?:\n"))
        starts_sentence = run_start_mask(
            np.searchsorted(sentence_breaks, self.words.starts)
        )[self.firsts[:-1]]
        is_ambiguous = (
            starts_sentence
            & (self.shapes == _PLACEHOLDERS[NAME])
            & (np.diff(self.firsts) == 1)
        )
        return (self.values != 0) & ~is_ambiguous

    def character_spans(
        self, window_starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each ``width``-token window within its text, in code points."""
        words = self.words
        text_indices = self.owners[window_starts]
        starts = words.starts[self.firsts[window_starts]]
        ends = words.ends[self.firsts[window_starts + width] - 1]
        return words.characters_before(starts, text_indices), words.characters_before(
            ends, text_indices
        )


def tokenize_texts(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the template and verbatim tokenizations of the texts.

    The verbatim tokenization has no slots. It catches copies that templates miss: those whose
    changed casing hides the names, and those of items that are mostly names and numbers.
    """
    normalized = replace_non_ascii_punctuation(texts)
    words = Words.alphanumeric(pc.utf8_lower(normalized)).by_character_if_unspaced()
    cased_words = Words.alphanumeric(normalized).by_character_if_unspaced()
    hashes = words.hashes()
    word_types = _classify_words(
        words, hashes, has_capital=cased_words.hashes() != hashes
    )
    canonical_hashes = hashes.copy()
    unit_indices = np.flatnonzero(word_types == UNIT)
    canonical_hashes[unit_indices] = _SINGULAR_UNIT_HASHES[
        np.searchsorted(np.sort(_UNIT_FORM_HASHES), hashes[unit_indices])
    ]

    # A slot continues across a single space or punctuation mark, as in "Mary Ann" and "3.5".
    is_continuation = np.zeros(len(word_types), bool)
    is_continuation[1:] = (word_types[1:] == word_types[:-1]) & (
        words.starts[1:] - words.ends[:-1] == 1
    )
    is_continuation[words.bounds[:-1][words.counts > 0]] = False
    token_offsets = np.append(
        np.flatnonzero(~is_continuation | (word_types == LITERAL)), len(word_types)
    )
    token_starts = token_offsets[:-1]
    is_slot = word_types[token_starts] != LITERAL
    shapes = np.where(
        is_slot, _PLACEHOLDERS[word_types[token_starts]], hashes[token_starts]
    )
    values = np.where(
        is_slot, segment_sums(canonical_hashes, token_offsets, np.uint64), 0
    )
    template = Tokens(
        words, token_offsets, words.owners[token_starts], shapes, values, verbatim=False
    )

    verbatim_offsets = np.arange(len(hashes) + 1)
    zero_values = np.zeros_like(hashes)
    return template, Tokens(
        words, verbatim_offsets, words.owners, ~hashes, zero_values, verbatim=True
    )


def _classify_words(
    words: Words, hashes: np.ndarray, has_capital: np.ndarray
) -> np.ndarray:
    first_bytes = words.data[words.starts]
    is_number = (first_bytes >= ord("0")) & (
        first_bytes <= ord("9")
    ) | _NUMBER_HASHES.holds(hashes)
    word_types = np.full(len(hashes), LITERAL, np.uint8)
    word_types[has_capital & ~_COMMON_WORD_HASHES.holds(hashes)] = NAME
    word_types[_UNIT_HASHES.holds(hashes)] = UNIT
    word_types[is_number] = NUMBER
    return word_types
