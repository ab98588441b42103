"""A priority queue for small integer ranks: one bucket per rank under a hierarchical bitmap."""

from collections.abc import Iterator
from heapq import heappop, heappush

# Each word in the bitmap's lower level covers 2 ** _WORD_SHIFT ranks.
_WORD_SHIFT = 8
_WORD_MASK = 2**_WORD_SHIFT - 1


class RankQueue:
    """Min-priority queue of positions, ordered by merge rank and then by position.

    A lower-level bit is set when its rank's bucket is non-empty, and an upper-level bit is set when
    its lower-level word is non-zero. Finding the lowest rank therefore takes two find-first-set
    operations regardless of queue size. Lower ranks map to higher bits because Python can find the
    highest set bit in one call.
    """

    __slots__ = ("_buckets", "_words", "_summary", "_last_rank", "_masks")

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[int]] = {}
        self._words = [0] * ((num_ranks >> _WORD_SHIFT) + 1)
        self._summary = 0
        self._last_rank = num_ranks - 1
        self._masks = [1 << bit for bit in range(max(len(self._words), _WORD_MASK + 1))]

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
            return
        self._buckets[rank] = [position]
        bit_index = self._last_rank - rank
        word_index = bit_index >> _WORD_SHIFT
        self._words[word_index] |= self._masks[bit_index & _WORD_MASK]
        self._summary |= self._masks[word_index]

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop ``(rank, position)`` pairs until empty, including any pushed during iteration."""
        buckets = self._buckets
        words = self._words
        masks = self._masks
        last_rank = self._last_rank
        while summary := self._summary:
            word_index = summary.bit_length() - 1
            bit = words[word_index].bit_length() - 1
            rank = last_rank - (word_index << _WORD_SHIFT) - bit
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                del buckets[rank]
                words[word_index] ^= masks[bit]
                if not words[word_index]:
                    self._summary = summary ^ masks[word_index]
            yield rank, position
