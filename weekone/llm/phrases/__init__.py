"""Phrase counting via prefix-free parsing, and collocation detection."""

from weekone.llm.phrases.collocations import CollocationRules, find_collocations
from weekone.llm.phrases.counting import frequent_phrases
from weekone.llm.phrases.parsing import Parsing, chunk_dictionary

__all__ = [
    "CollocationRules",
    "Parsing",
    "chunk_dictionary",
    "find_collocations",
    "frequent_phrases",
]
