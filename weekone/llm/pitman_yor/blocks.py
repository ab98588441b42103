"""Build bigram lookup requests for blocks of documents and aggregate the shards' responses.

Each block deduplicates its bigrams, so a bigram that occurs in every document costs its shard only
one entry per block. Shards have non-negative addresses and blocks have negative ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekone.llm.common.arrays import (
    GOLDEN_RATIO_64,
    HashSet,
    run_offsets,
    segment_sums,
)
from weekone.llm.common.tasks import split_batches
from weekone.llm.common.words import Words
from weekone.llm.pitman_yor.packets import PacketCodec, concat_received, stretches
from weekone.llm.pitman_yor.sorting import sort_with_indices

# End-of-text token, which also serves as the context of each text's first token.
END_TOKEN_HASH = GOLDEN_RATIO_64

# A shard has about one aggregation key per seven tokens, so one group can serve several shards.
SHARDS_PER_GROUP = 4

# Width of the bigram sort key. The remaining bits hold the token's index within its block.
_ORDER_BITS = 42

SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "trained_on": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "train_tokens": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class ShardPartitioner:
    """Assigns bigrams to shards by context. Frequent contexts are salted by word into ``parts``."""

    shards: int
    split_contexts: np.ndarray
    parts: np.ndarray

    @property
    def groups(self) -> int:
        return self.shards // SHARDS_PER_GROUP + 1

    def is_split(self, contexts: np.ndarray) -> np.ndarray:
        return HashSet(self.split_contexts).holds(contexts)

    def shards_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        split_indices = np.flatnonzero(self.is_split(contexts))
        n_parts = self.parts[
            np.searchsorted(self.split_contexts, contexts[split_indices])
        ]
        shard_keys = contexts >> np.uint64(1)
        shard_keys[split_indices] += words[split_indices] % n_parts
        return shard_keys % np.uint64(self.shards)


def hash_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the token count of each text."""
    tokens, counts = [], []
    for chunk in split_batches([batch]):
        words = Words.between_spaces(pc.ascii_lower(chunk["text"]))
        tokens.append(np.insert(words.hashes(), words.bounds[1:], END_TOKEN_HASH))
        counts.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(counts)


def build_requests(
    codec: PacketCodec, block: int, batch: pa.RecordBatch, partitioner: ShardPartitioner
) -> pa.Table:
    """Build one request packet per shard, containing its bigrams and their training counts.

    The block also sends itself a metadata packet recording which documents contain each bigram.
    """
    words, n_tokens = hash_tokens(batch)
    contexts = np.roll(words, 1)
    shards = partitioner.shards_of(contexts, words)
    order = _argsort_pairs(shards, contexts, words)
    shards, contexts, words = shards[order], contexts[order], words[order]
    doc_indices = np.repeat(np.arange(len(batch), dtype=np.int32), n_tokens)[order]

    trained_on = batch["trained_on"].to_numpy(zero_copy_only=False)
    pair_offsets = run_offsets(contexts, words)
    counts = segment_sums(trained_on[doc_indices], pair_offsets)
    shards, contexts, words = (
        shards[pair_offsets[:-1]],
        contexts[pair_offsets[:-1]],
        words[pair_offsets[:-1]],
    )

    def build_request(span: slice) -> list[np.ndarray]:
        offsets = run_offsets(contexts[span])
        return [
            contexts[span][offsets[:-1]],
            np.diff(offsets),
            words[span],
            counts[span],
        ]

    metadata = [
        pc.fill_null(batch["doc_id"], 0).to_numpy().view(np.uint64),
        batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
        trained_on,
        doc_indices,
        np.diff(pair_offsets),
        np.diff(pair_offsets[run_offsets(shards, contexts)]),
    ]
    requests = [(shard, build_request(span)) for shard, span in stretches(shards)]
    return codec.send(block, [*requests, (block, metadata)])


def score_block(codec: PacketCodec, block: int, packets: pa.Table) -> pa.Table:
    """Compute a block's ``SCORES_SCHEMA`` rows from its metadata and the shards' responses."""
    received = codec.receive(packets)
    doc_ids, is_null_id, trained_on, doc_indices, pair_repeats, context_repeats = (
        received.pop(block)
    )
    log_probs, word_counts, corpus_stats = concat_received(received)
    train_tokens, vocab_size = corpus_stats[:2]

    def sum_by_document(values: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, np.repeat(values, repeats))

    # A text's contexts are a permutation of its tokens, so context counts give the unigram stats.
    unigram_log_probs = np.log10(
        (word_counts + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
    )
    columns = [
        pa.array(doc_ids.view(np.int64).copy(), mask=is_null_id),
        trained_on,
        np.bincount(doc_indices),
        sum_by_document(word_counts > 0, context_repeats).astype(np.int64),
        np.full(len(doc_ids), train_tokens),
        sum_by_document(unigram_log_probs, context_repeats),
        sum_by_document(log_probs, pair_repeats),
    ]
    return pa.table(columns, schema=SCORES_SCHEMA)


def _argsort_pairs(
    shards: np.ndarray, contexts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return indices that sort bigrams by shard, then by context and word hash prefixes.

    A prefix collision can separate occurrences of a bigram, which is then requested more than once.
    """
    hash_bits = _ORDER_BITS - int(shards.max()).bit_length()
    word_bits = hash_bits * 3 // 7
    pair_keys = (
        contexts >> 64 - hash_bits + word_bits << word_bits | words >> 64 - word_bits
    )
    return sort_with_indices((shards << hash_bits | pair_keys) << 64 - _ORDER_BITS)[1]
