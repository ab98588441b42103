"""Encode DataFrame text to token ids and decode it again, without a shuffle.

Each row is processed independently and in full, so null ids, duplicate rows and very long texts
need no special handling, and empty input returns no rows. The output has the input columns listed
in ``keep`` (all by default). Added columns replace existing columns with the same name.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from weekone.llm.bpe.codec import Vocabulary, get_worker_codec
from weekone.llm.common.tasks import annotate, share_library


def encode(
    documents: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column. Null or empty text produces no tokens."""
    broadcast_vocab = _broadcast_vocabulary(documents, vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [get_worker_codec(broadcast_vocab.value).encode(texts)]

    return annotate(documents, encode_batch, "token_ids array<int>", keep)


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``decoded`` bytes of ``token_ids``; null for a null list or a null or unknown id."""
    broadcast_vocab = _broadcast_vocabulary(tokens, vocabulary)
    share_library(tokens.sparkSession)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(get_worker_codec(broadcast_vocab.value).decode, batches)

    return tokens.withColumn("decoded", decode_batches("token_ids"))


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode and decode ``text`` in the same task to verify that tokenization is lossless.

    Adds ``token_ids``, ``ids_sha256`` (hash of the ids as little-endian 32-bit integers) and
    ``decoded_sha256`` (hash of the decoded bytes). Null text is treated as empty.
    """
    broadcast_vocab = _broadcast_vocabulary(documents, vocabulary)

    def round_trip_batch(texts: pa.Array) -> tuple:
        codec = get_worker_codec(broadcast_vocab.value)
        ids = codec.encode(texts)
        flat_ids = ids.flatten().to_numpy().astype("<u4")
        offsets = ids.offsets.to_pylist()
        return (
            ids,
            [
                sha256(flat_ids[start:end]).hexdigest()
                for start, end in zip(offsets, offsets[1:])
            ],
            [sha256(data).hexdigest() for data in codec.decode(ids).to_pylist()],
        )

    schema = "token_ids array<int>, ids_sha256 string, decoded_sha256 string"
    return annotate(documents, round_trip_batch, schema, keep)


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the vocabulary, which is only 1-2 MB regardless of corpus size."""
    return df.sparkSession.sparkContext.broadcast(vocabulary)
