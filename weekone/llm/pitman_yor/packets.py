"""Serialization of packets: shuffle rows that carry whole arrays between the groups of a job.

Using one row per bigram would make the shuffles several times larger than the corpus.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard

from weekone.llm.common.arrays import run_offsets

PACKET_DDL = "to long, sender long, data binary"

PACKET_SCHEMA = pa.schema({"to": pa.int64(), "sender": pa.int64(), "data": pa.binary()})

# Leading hash bits that select a dictionary slot. Only one word per slot can have a short code.
SLOT_BITS = 18


class PacketCodec:
    """Losslessly serializes and deserializes arrays.

    Unsigned 64-bit values are treated as hashes. A hash that matches one of ``common_words`` in all
    but its lowest two bits is dictionary-encoded using that word's rank. Others are stored in full.
    """

    def __init__(self, common_words: np.ndarray):
        self._words = np.append(np.uint64(0), common_words)
        self._ranks = np.zeros(2**SLOT_BITS, np.int32)
        self._ranks[common_words >> 64 - SLOT_BITS] = np.arange(1, len(self._words))

    def send(
        self, sender: int, packets: Iterable[tuple[int, Sequence[np.ndarray]]]
    ) -> pa.Table:
        """Serialize each (destination, arrays) pair into a packet row."""
        rows = [
            {"to": to, "sender": sender, "data": self.pack(arrays)}
            for to, arrays in packets
        ]
        return pa.Table.from_pylist(rows, PACKET_SCHEMA)

    def receive(self, packets: pa.Table) -> dict[int, list[np.ndarray]]:
        """Deserialize one destination's packets into arrays, keyed by sender in ascending order."""
        rows = sorted(zip(packets["sender"].to_pylist(), packets["data"].to_pylist()))
        return {sender: self.unpack(data) for sender, data in rows}

    def pack(self, arrays: Sequence[np.ndarray]) -> bytes:
        """Serialize and compress the arrays. Signed integers must be non-negative."""
        encoded = [part for array in arrays for part in self._coded(array)]
        downcast = [
            _downcast_counts(array) if array.dtype.kind == "i" else array
            for array in encoded
        ]
        metadata = [
            value for array in downcast for value in (ord(array.dtype.char), len(array))
        ]
        header = np.array([len(downcast), *metadata], np.uint32).tobytes()
        return _compress_parts(
            [header, *(plane for array in downcast for plane in _to_byte_planes(array))]
        )

    def unpack(self, data: bytes) -> list[np.ndarray]:
        """Deserialize the output of ``pack``, widening signed integers to 64 bits."""
        raw = zstandard.decompress(data)
        [n_arrays] = np.frombuffer(raw, np.uint32, 1).tolist()
        arrays, offset = [], 4 + 8 * n_arrays
        for type_code, length in (
            np.frombuffer(raw, np.uint32, 2 * n_arrays, 4).reshape(-1, 2).tolist()
        ):
            stored = np.frombuffer(raw, chr(type_code), length, offset)
            offset += stored.nbytes
            is_hash_array = stored.dtype == np.uint64
            array = (
                self._decoded(arrays.pop(), stored)
                if is_hash_array
                else _from_byte_planes(stored)
            )
            arrays.append(array.astype(np.int64) if array.dtype.kind == "i" else array)
        return arrays

    def _coded(self, array: np.ndarray) -> list[np.ndarray]:
        """Encode hashes as dictionary codes plus literals for code 0. Other arrays pass through."""
        if array.dtype != np.uint64:
            return [array]
        ranks = self._ranks[array >> 64 - SLOT_BITS]
        diff_bits = array ^ self._words[ranks]
        codes = (ranks << 2 | diff_bits.astype(np.int32)) * (diff_bits < 4)
        return [codes, array[codes == 0]]

    def _decoded(self, codes: np.ndarray, literals: np.ndarray) -> np.ndarray:
        hashes = self._words[codes >> 2] ^ (codes & 3).view(np.uint64)
        hashes[codes == 0] = literals
        return hashes


def concat_received(received: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate the arrays at each position across all senders."""
    return [np.concatenate(arrays) for arrays in zip(*received.values())]


def stretches(addresses: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct address in a sorted array with the slice it occupies."""
    offsets = run_offsets(addresses).tolist()
    for start, end in zip(offsets, offsets[1:]):
        yield int(addresses[start]), slice(start, end)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(-1 - counts.max(initial=0)))


def _to_byte_planes(array: np.ndarray) -> list[bytes]:
    """Split values into one stream per byte position. Hashes do not benefit and are left as is."""
    raw = array.tobytes()
    width = 1 if array.dtype == np.uint64 else array.itemsize
    return [raw[byte_index::width] for byte_index in range(width)]


def _from_byte_planes(stored: np.ndarray) -> np.ndarray:
    if stored.itemsize == 1:
        return stored
    planes = stored.view(np.uint8).reshape(stored.itemsize, len(stored))
    return np.stack(planes, axis=1).ravel().view(stored.dtype)


def _compress_parts(parts: Sequence[bytes]) -> bytes:
    """Compress into one zstd frame with a block per part, so each is entropy-coded separately."""
    compressor = zstandard.ZstdCompressor(1).compressobj(sum(map(len, parts)))
    blocks = []
    for part in parts:
        blocks += compressor.compress(part), compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*blocks, compressor.flush()])
