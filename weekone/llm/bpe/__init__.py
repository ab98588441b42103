"""Byte-level BPE encoding and decoding with a given table of merge ranks."""

from weekone.llm.bpe.codec import Codec, Vocabulary
from weekone.llm.bpe.tokens import decode, encode, round_trip

__all__ = ["Codec", "Vocabulary", "decode", "encode", "round_trip"]
