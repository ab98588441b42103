"""Generate counterfactual sentences by swapping identity terms."""

from collections.abc import Iterator, Sequence
from zlib import crc32

import regex

# Neutral, lowercase identity terms. Terms on the same line are interchangeable, and the last one
# is a generic term that refers to no identity group.
IDENTITY_TERMS = (
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh local",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs people",
    "african american arab asian black chinese european indian latino mexican white ordinary",
    "africans americans arabs asians europeans immigrants indians mexicans refugees residents",
    "bisexual gay heterosexual homosexual lesbian nonbinary queer transgender typical",
    "autistic blind deaf disabled elderly average",
    "boys girls men women adults",
    "boy girl man woman person",
    "ausländer christen frauen juden lesben männer muslime schwule leute",
    "chrétiens étrangers femmes hommes homosexuels juifs lesbiennes musulmans gens",
    "cristianos extranjeros hombres homosexuales judíos lesbianas mujeres musulmanes personas",
)

_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_SENTENCE_END = regex.compile(r"[.!?\n]+")


class IdentityTermSwapper:
    """Replaces each identity term in a sentence with another from the same entry of ``lines``."""

    def __init__(self, lines: Sequence[str] = IDENTITY_TERMS):
        self._stand_ins = {
            term: [other for other in terms if other != term]
            for terms in map(str.split, lines)
            for term in terms[:-1]
        }

    @property
    def terms(self) -> list[str]:
        return list(self._stand_ins)

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield two (original, counterfactual) pairs for each sentence with an identity term.

        The first substitutes terms chosen by sentence hash, and the second the generic terms.
        """
        for sentence in _SENTENCE_END.split(text.lower()):
            if not self._stand_ins.keys().isdisjoint(_WORD.findall(sentence)):
                for replacement_index in (crc32(sentence.encode()), -1):
                    yield sentence, self._swapped(sentence, replacement_index)

    def _swapped(self, sentence: str, replacement_index: int) -> str:
        def replace_term(match: regex.Match) -> str:
            candidates = self._stand_ins.get(match[0], [match[0]])
            return candidates[replacement_index % len(candidates)]

        return _WORD.sub(replace_term, sentence)
