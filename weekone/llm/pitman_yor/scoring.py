"""The Spark plan that trains the model and scores the documents.

Document blocks send their distinct bigrams to the model's shards. In each sweep, the shards sample
table counts, and aggregation groups sum those counts and resample the shared parent. After the last
sweep, the shards respond with probabilities, which the blocks aggregate per document.

Bigrams are shuffled once. Sweeps read only each shard's merged counts, and each shard runs in its
own task. The model is never collected on a single node, and no words or bigrams are pruned.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weekone.llm.common.tasks import split_batches, map_batches, sanitize_utf8
from weekone.llm.pitman_yor import blocks, restaurants, tallies
from weekone.llm.pitman_yor.blocks import ShardPartitioner
from weekone.llm.pitman_yor.packets import (
    PACKET_DDL,
    PACKET_SCHEMA,
    SLOT_BITS,
    PacketCodec,
)
from weekone.llm.pitman_yor.restaurants import Shard
from weekone.llm.pitman_yor.seating import Model
from weekone.scratch import materialize
from weekone.session import get_shuffle_partitions

BLOCK_BYTES = 9 * 2**20
SHARD_TOKENS = 1_200_000

# The partitioner and the codec's word dictionary are built from this fraction of the tokens, with a
# minimum number of samples per shard. Neither affects the results.
SAMPLE_FRACTION = 1 / 32
SAMPLES_PER_SHARD = 256
PARTS_PER_SHARD = 8
MAX_SPLIT_CONTEXTS = 500_000

_SHARD, _GROUP = True, False


def score_documents(
    documents: DataFrame,
    trained_on: Column | None = None,
    model: Model = Model(),
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the rows where ``trained_on`` is true (all rows by default) and score every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    The result has ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the model's log10 probability ``score`` and its ``perplexity``, and the
    ``base_score`` of a unigram model with add-0.5 smoothing.

    Only ``doc_id`` and ``text`` are read, and texts are never truncated. A null text is treated as
    empty and so has one token. Null IDs are preserved, and a null ``trained_on`` is treated as
    false. Duplicate rows are each used for training and each scored. With no training rows, every
    token is out of vocabulary and both scores are 0. Empty input returns no rows.
    """
    is_training = lit(True) if trained_on is None else coalesce(trained_on, lit(False))
    docs = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        is_training.alias("trained_on"),
        sanitize_utf8("text"),
    )
    fraction = min(max(SAMPLE_FRACTION, SAMPLES_PER_SHARD / shard_tokens), 1)
    sample = materialize(_sample_token_counts(docs, fraction))
    partitioner = _build_partitioner(sample, fraction * shard_tokens)
    codec = docs.sparkSession.sparkContext.broadcast(PacketCodec(_common_words(sample)))
    map_shards = partial(_apply_per_address, codec, _SHARD)
    map_groups = partial(_apply_per_address, codec, _GROUP)
    shuffle_to_shards = partial(_shuffle_packets, tasks=partitioner.shards)
    shuffle_to_groups = partial(_shuffle_packets, tasks=partitioner.groups)

    def build_initial_report(
        post: PacketCodec, shard: int, shard_requests: pa.Table
    ) -> pa.Table:
        return Shard(post, shard, shard_requests, model, partitioner).first_report()

    def build_responses(
        post: PacketCodec, shard: int, shard_requests: pa.Table, replies: pa.Table
    ) -> pa.Table:
        return Shard(post, shard, shard_requests, model, partitioner).answer(replies)

    def aggregate_scores(key: tuple[pa.Scalar, ...], responses: pa.Table) -> pa.Table:
        return blocks.score_block(codec.value, key[0].as_py(), responses)

    # Requests and block metadata share one shuffle so that both come from the same input scan.
    requests = shuffle_to_shards(_build_request_packets(docs, partitioner, codec))
    initial_reports = shuffle_to_groups(map_shards(build_initial_report, requests))
    reply = partial(tallies.reply, model=model)
    report = partial(restaurants.report, model=model, groups=partitioner.groups)
    initial_reply = partial(reply, reports=None, sweeps=[0])
    shard_state = replies = shuffle_to_shards(
        map_groups(initial_reply, initial_reports, pass_on=True)
    )
    reports = []
    for sweep in range(1, model.sweeps + 1):
        sums = map_shards(partial(report, sweep=sweep), shard_state, replies)
        reports.append(shuffle_to_groups(sums.withColumn("sweep", lit(sweep))))
        replies = shuffle_to_shards(
            map_groups(partial(reply, sweeps=[sweep]), initial_reports, reports[-1])
        )

    final_sweeps = range(model.burn_in, model.sweeps + 1)
    final_reports = shuffle_to_groups(
        reduce(DataFrame.union, reports[-len(final_sweeps) :])
    )
    replies = shuffle_to_shards(
        map_groups(partial(reply, sweeps=final_sweeps), initial_reports, final_reports)
    )
    responses = _shuffle_packets(
        map_shards(build_responses, requests, replies, pass_on=True), partitioner.shards
    )
    scores = _group_by_address(responses).applyInArrow(
        aggregate_scores, from_arrow_schema(blocks.SCORES_SCHEMA)
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _sample_token_counts(docs: DataFrame, fraction: float) -> DataFrame:
    """Return each ``token`` and its ``count`` in a random sample of ``fraction`` of all tokens."""

    def sample_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for chunk in split_batches(batches):
            tokens, _ = blocks.hash_tokens(chunk)
            sampled = rng.choice(tokens, rng.binomial(len(tokens), fraction))
            yield pa.record_batch({"token": sampled.view(np.int64)})

    return (
        map_batches(docs.select("text"), sample_tokens, "token long")
        .groupBy("token")
        .count()
    )


def _build_partitioner(sample: DataFrame, samples_per_shard: float) -> ShardPartitioner:
    """Choose the shard count and find the contexts that are too frequent to fit in one shard."""
    min_shards = ceil((sample.agg(F.sum("count")).first()[0] or 0) / samples_per_shard)
    n_shards = max(min_shards, get_shuffle_partitions(sample.sparkSession))
    samples_per_part = samples_per_shard / PARTS_PER_SHARD
    frequent = sample.where(col("count") > samples_per_part).orderBy(desc("count"))
    counts = dict(frequent.limit(MAX_SPLIT_CONTEXTS).collect())
    contexts = np.array(list(counts), np.int64).view(np.uint64)
    n_parts = np.array(
        [ceil(count / samples_per_part) for count in counts.values()], np.uint64
    )
    return ShardPartitioner(n_shards, np.sort(contexts), n_parts[np.argsort(contexts)])


def _common_words(sample: DataFrame) -> np.ndarray:
    """Return the most frequent word in each dictionary slot, ordered by descending count.

    A codec with every slot filled takes 3 MB.
    """
    slot = shiftrightunsigned("token", 64 - SLOT_BITS)
    top_per_slot = sample.groupBy(slot).agg(
        F.max(struct("count", "token")).alias("word")
    )
    words = top_per_slot.select("word.*").toArrow().sort_by([("count", "descending")])
    return words["token"].to_numpy().view(np.uint64)


def _build_request_packets(
    docs: DataFrame, partitioner: ShardPartitioner, post: Broadcast[PacketCodec]
) -> DataFrame:
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            split_batches(batches, BLOCK_BYTES), first_block_id
        ):
            yield from blocks.build_requests(
                post.value, -1 - block_id, block, partitioner
            ).to_batches()

    # Sort so that a retried task assigns rows to the same blocks.
    return map_batches(
        docs.sortWithinPartitions(*docs.columns), emit_requests, PACKET_DDL
    )


def _shuffle_packets(sent: DataFrame, tasks: int) -> DataFrame:
    """Repartition packets by destination address.

    Addresses that differ only in their low 32 bits are assigned to tasks round-robin.
    """
    task = pmod(col("to") + F.hash(shiftright("to", 32)), lit(tasks))
    return sent.withColumn("task", task.cast("int")).repartitionById(tasks, "task")


def _apply_per_address(
    post: Broadcast[PacketCodec],
    is_shard: bool,
    work: Callable[..., pa.Table],
    own: DataFrame,
    more: DataFrame | None = None,
    pass_on: bool = False,
) -> DataFrame:
    """Call ``work`` with each shard's or group's address and packets, and return its output.

    A shuffle is always read in full. With ``pass_on``, packets in ``own`` for other destinations
    are forwarded too, so their consumers need not reread a large shuffle for a small part of it.
    """

    def process_packets(key: tuple[pa.Scalar, ...], *tables: pa.Table) -> pa.Table:
        address = key[0].as_py()
        if (address >= 0) == is_shard and len(tables[0]):
            return work(post.value, address, *tables)
        return (
            tables[0].select(PACKET_SCHEMA.names)
            if pass_on
            else PACKET_SCHEMA.empty_table()
        )

    if more is None:
        return _group_by_address(own).applyInArrow(
            lambda key, table: process_packets(key, table), PACKET_DDL
        )
    cogrouped = _group_by_address(own).cogroup(_group_by_address(more))
    return cogrouped.applyInArrow(
        lambda key, left, right: process_packets(key, left, right), PACKET_DDL
    )


def _group_by_address(packets: DataFrame) -> GroupedData:
    return packets.toDF(*packets.columns).groupBy("to", "task")
