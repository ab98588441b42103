"""Sample table counts and compute predictive probabilities for one shard's contexts.

In Chinese restaurant process terms, each context is a restaurant and each training occurrence of a
(context, word) pair is a customer.

The Markov chain's state is the previous sweep's totals: given those, the new seating arrangement is
independent of the old one. Random numbers are keyed by word hashes, so sweeps can be replayed and
results do not depend on task retries or the number of shards.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekone.llm.common.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64
from weekone.llm.pitman_yor.blocks import ShardPartitioner
from weekone.llm.pitman_yor.packets import PacketCodec, concat_received
from weekone.llm.pitman_yor.seating import KeyedRandom, RandomStream, Model
from weekone.llm.pitman_yor.sorting import factorize_hashes
from weekone.llm.pitman_yor.tallies import (
    CUSTOMERS,
    SERVING,
    TABLES,
    TOKENS,
    KeyPartitions,
    Totals,
    make_keys,
)


class MultiCustomerPairs(NamedTuple):
    """The (context, word) pairs with more than one customer.

    Sweeps read only these pairs, because a pair with a single customer always has one table.
    """

    words: np.ndarray
    contexts: np.ndarray
    pair_word: np.ndarray
    pair_context: np.ndarray
    counts: np.ndarray

    def keys(self) -> np.ndarray:
        return np.append(
            make_keys(SERVING, self.words), make_keys(TABLES, self.contexts)
        )

    def sums(self, table_counts: np.ndarray) -> np.ndarray:
        return np.append(
            _sum_by_group(self.pair_word, table_counts),
            _sum_by_group(self.pair_context, table_counts),
        )

    def reseat(self, model: Model, prev_totals: Totals, sweep: int) -> np.ndarray:
        """Sample the parent probabilities and auxiliary variables, then each pair's table count."""
        process = model.contexts
        word_totals = prev_totals[: len(self.words)]
        weights = model.parent_weights(
            word_totals.parent, word_totals.sums, word_totals.parent_tables
        )
        masses = KeyedRandom(
            self.words, model.seed_of(sweep, RandomStream.PARENT)
        ).gamma(weights)
        parent_probs = masses / (model.parent.strength + word_totals.parent.customers)
        shapes = (
            process.strength / process.discount + prev_totals.sums[len(self.words) :]
        )
        auxiliaries = KeyedRandom(
            self.contexts, model.seed_of(sweep, RandomStream.AUXILIARY)
        ).gamma(shapes)
        rates = (
            process.discount
            * auxiliaries[self.pair_context]
            * parent_probs[self.pair_word]
        )
        pair_keys = _pair_hashes(
            self.contexts[self.pair_context], self.words[self.pair_word]
        )
        return process.draw_tables(
            self.counts, rates, pair_keys, model.seed_of(sweep, RandomStream.TABLES)
        )


def report(
    post: PacketCodec,
    shard: int,
    kept: pa.Table,
    replies: pa.Table,
    model: Model,
    groups: int,
    sweep: int,
) -> pa.Table:
    """Run one sweep and return the shard's partial sums for the aggregation groups.

    ``kept`` contains the multi-customer pairs that the shard sent to itself.
    """
    is_from_self = pc.field("sender") == shard
    multi_pairs = MultiCustomerPairs(*post.receive(kept.filter(is_from_self))[shard])
    partitions = KeyPartitions(multi_pairs.keys(), groups)
    prev_totals = partitions.totals(
        *concat_received(post.receive(replies.filter(~is_from_self)))
    )
    sums = partitions.dealt(
        multi_pairs.sums(multi_pairs.reseat(model, prev_totals, sweep))
    )
    return post.send(
        shard,
        ((to, [*arrays, np.array(prev_totals.parent)]) for to, arrays in sums.items()),
    )


class Shard:
    """The distinct (context, word) pairs requested from one shard, with their training counts."""

    def __init__(
        self,
        post: PacketCodec,
        number: int,
        requests: pa.Table,
        model: Model,
        partitioner: ShardPartitioner,
    ):
        self._post = post
        self._number = number
        self._model = model
        received = post.receive(requests)
        self._blocks = list(received)
        self._run_bounds = lengths_to_offsets(
            [len(arrays[0]) for arrays in received.values()]
        )
        contexts, run_lengths, words, counts = concat_received(received)
        received.clear()
        self._entry_bounds = lengths_to_offsets(run_lengths)[self._run_bounds]

        context_run, self._run_context = factorize_hashes(contexts)
        pair_keys = _pair_hashes(np.repeat(contexts, run_lengths), words)
        pair_entry, self._entry_pair = factorize_hashes(pair_keys)
        self._pair_context = np.repeat(self._run_context, run_lengths)[pair_entry]
        word_pair, self._pair_word = factorize_hashes(words[pair_entry])
        self._contexts = contexts[context_run]
        self._words = words[pair_entry[word_pair]]
        self._counts = _sum_by_group(self._entry_pair, counts)
        self._customers = _sum_by_group(self._pair_context, self._counts)

        multi_pair_ids = np.flatnonzero(self._counts > 1)
        self._crowded = (
            np.sort(self._pair_context[multi_pair_ids] << 32 | multi_pair_ids)
            & 0xFFFFFFFF
        )
        multi_word_ids, pair_word = np.unique(
            self._pair_word[self._crowded], return_inverse=True
        )
        multi_context_ids, pair_context = np.unique(
            self._pair_context[self._crowded], return_inverse=True
        )
        words = self._words[multi_word_ids]
        counts = self._counts[self._crowded]
        self._crowds = MultiCustomerPairs(
            words, self._contexts[multi_context_ids], pair_word, pair_context, counts
        )

        # All other contexts are local to this shard and have one table per customer.
        self._tallied = np.union1d(
            multi_context_ids, np.flatnonzero(partitioner.is_split(self._contexts))
        )
        agg_contexts = self._contexts[self._tallied]
        global_key = np.zeros(1, np.uint64)
        hashes_by_kind = {
            SERVING: self._words,
            TABLES: agg_contexts,
            CUSTOMERS: agg_contexts,
            TOKENS: global_key,
        }
        self._keys = np.concatenate(
            [make_keys(*item) for item in hashes_by_kind.items()]
        )
        self._moves = np.zeros(len(self._keys), bool)
        self._moves[multi_word_ids] = True
        self._moves[
            len(self._words) + np.searchsorted(self._tallied, multi_context_ids)
        ] = True
        self._whole = KeyPartitions(self._keys, partitioner.groups)
        self._moving = KeyPartitions(self._crowds.keys(), partitioner.groups)

    def first_report(self) -> pa.Table:
        """Build packets with the keys and initial partial sums for the aggregation groups.

        The shard also sends its multi-customer pairs to itself for use in later sweeps.
        """
        is_singleton = self._counts == 1
        fixed_sums = [
            _sum_by_group(self._pair_word, is_singleton),
            _sum_by_group(self._pair_context, is_singleton)[self._tallied],
            self._customers[self._tallied],
            [self._counts.sum()],
        ]
        fixed_by_group = self._whole.dealt(
            self._keys, np.concatenate(fixed_sums), self._moves
        )
        table_counts = self._model.contexts.first_tables(self._crowds.counts)
        variable_by_group = self._moving.dealt(self._crowds.sums(table_counts))
        reports = [
            (to, fixed_by_group[to] + variable_by_group[to]) for to in fixed_by_group
        ]
        return self._post.send(self._number, [*reports, (self._number, self._crowds)])

    def answer(self, replies: pa.Table) -> pa.Table:
        """Build each block's response: bigram log10 probabilities, context counts and corpus stats.

        ``replies`` holds the totals for the last burn-in sweep and all later sweeps. The later
        sweeps are replayed and their predictive probabilities are averaged.
        """
        model = self._model
        arrays = concat_received(self._post.receive(replies))
        prev_totals = self._moving.totals(*arrays[:3])
        mean_probs = np.zeros(len(self._counts))
        for sample in range(1, model.samples + 1):
            table_counts = np.minimum(self._counts, 1)
            table_counts[self._crowded] = self._crowds.reseat(
                model, prev_totals, model.burn_in + sample
            )
            totals = self._whole.totals(*arrays[3 * sample : 3 * sample + 3])
            mean_probs += self._predicted(table_counts, totals) / model.samples
            prev_totals = totals[self._moves]

        entry_log_probs = np.log10(mean_probs).astype(np.float32)[self._entry_pair]
        log_probs = np.split(entry_log_probs, self._entry_bounds[1:-1])
        counts = np.split(
            self._restaurants(totals)[1][self._run_context], self._run_bounds[1:-1]
        )
        corpus_stats = [np.array([totals.sums[-1], totals.parent.words])] * len(
            self._blocks
        )
        return self._post.send(
            self._number, zip(self._blocks, zip(log_probs, counts, corpus_stats))
        )

    def _predicted(self, table_counts: np.ndarray, totals: Totals) -> np.ndarray:
        model = self._model
        process = self._model.contexts
        word_totals = totals[: len(self._words)]
        weights = model.parent_weights(
            word_totals.parent, word_totals.sums, word_totals.parent_tables
        )
        parent_probs = (
            weights / (model.parent.strength + word_totals.parent.customers)
        )[self._pair_word]
        context_tables, customers = self._restaurants(totals)
        backoff_weights = (process.strength + process.discount * context_tables)[
            self._pair_context
        ]
        discounted_counts = self._counts - process.discount * table_counts
        return (discounted_counts + backoff_weights * parent_probs) / (
            process.strength + customers
        )[self._pair_context]

    def _restaurants(self, totals: Totals) -> np.ndarray:
        """Return each context's table count and customer count, summed across all shards."""
        counts = np.tile(self._customers, (2, 1))
        counts[:, self._tallied] = np.split(totals.sums[len(self._words) : -1], 2)
        return counts


def _pair_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(contexts * GOLDEN_RATIO_64 + words)


def _sum_by_group(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(groups, counts).astype(np.int64)
