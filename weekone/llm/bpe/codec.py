"""Encoding and decoding the texts of one task."""

import base64
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekone.llm.bpe.pre_tokens import SPLIT_PATTERN, RegexSplitter
from weekone.llm.bpe.rank_queue import RankQueue
from weekone.llm.common.arrays import lengths_to_offsets, to_list_array
from weekone.llm.common.workers import get_or_build_cached

# A worker remembers the ids of the pre-tokens that it has met, in about this much memory.
CACHE_BYTES = 80 * 2**20
_ENTRY_BYTES = 150


@dataclass(frozen=True)
class Vocabulary:
    """The content of a rank file, a token in base 64 and its rank on each line, and its pattern."""

    rank_lines: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        return cls(Path(path).read_bytes(), pattern)

    def ranks(self) -> dict[bytes, int]:
        cells = self.rank_lines.split()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(cells[::2], cells[1::2])
        }
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank all 256 single bytes")
        return ranks


class Codec:
    """A token's id is its rank. There are no special tokens; their spellings are ordinary text."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks()
        by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self._splitter = RegexSplitter(vocabulary.pattern)
        self._queue = RankQueue(len(self._tokens))
        self._known = _TokenIdCache(self)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids_of = self._known.__getitem__
        packed = [
            b"".join(map(ids_of, pieces)) for pieces in self._splitter.split(texts)
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(
            ids, lengths_to_offsets([len(text) // ids.itemsize for text in packed])
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list; null for a null list and for one with a null or unknown id."""
        flat = ids.flatten()
        is_known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(is_known, flat, None))
        bounds = lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(tokens, bounds), b""), None
        )

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one pre-token: neighbours merge by lowest rank, and then from the left.

        The parts form a linked list over their first bytes. A merge leaves the queue's entries for
        the pairs that it breaks up; they are skipped as stale, since ``pair_ranks`` has moved on.
        Each merge is constant work apart from its bucket, whatever the pre-token's length.
        """
        ranks, push = self._ranks, self._queue.push
        if piece in ranks:
            return [ranks[piece]]
        size = len(piece)
        following = list(range(1, size + 1))
        preceding = list(range(-1, size))
        pair_ranks = [
            ranks.get(piece[start : start + 2]) for start in range(size - 1)
        ] + [None]
        for start, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, start)

        for rank, start in self._queue.drain():
            if pair_ranks[start] != rank:
                continue
            absorbed = following[start]
            end = following[start] = following[absorbed]
            preceding[end] = start
            pair_ranks[start] = pair_ranks[absorbed] = None
            if end < size:
                rank = pair_ranks[start] = ranks.get(piece[start : following[end]])
                if rank is not None:
                    push(rank, start)
            if start:
                left = preceding[start]
                rank = pair_ranks[left] = ranks.get(piece[left:end])
                if rank is not None:
                    push(rank, left)

        ids, start = [], 0
        while start < size:
            end = following[start]
            ids.append(ranks[piece[start:end]])
            start = end
        return ids


class _TokenIdCache(dict[str, bytes]):
    """The ids of pre-tokens as 32-bit integers, merged on first use.

    When it is full, the later half of its entries goes: frequent pre-tokens are met early.
    """

    def __init__(self, codec: Codec):
        super().__init__()
        self._merge, self._bytes = codec.merge, 0

    def __missing__(self, piece: str) -> bytes:
        if self._bytes > CACHE_BYTES:
            while self._bytes > CACHE_BYTES // 2:
                self._bytes -= _ENTRY_BYTES + sum(map(len, self.popitem()))
        packed = self[piece] = array("i", self._merge(piece.encode())).tobytes()
        self._bytes += _ENTRY_BYTES + len(piece) + len(packed)
        return packed


def get_worker_codec(vocabulary: Vocabulary) -> Codec:
    """The codec of this Python worker, which the tasks of a step hand on to each other."""
    return get_or_build_cached(vocabulary, lambda: Codec(vocabulary))
