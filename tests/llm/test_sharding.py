"""Tests for hash ring sharding against a sequential reference implementation."""

from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from tests.llm.corpus import EDGE_CASE_TEXTS, table, add_extra_columns
from tests.support.compare import assert_same_rows
from weekone.llm import queries
from weekone.llm.inputs import read_corpus_table
from weekone.llm.sharding import HashRing, assign_shards, write_shards


def assign_keys_sequentially(
    key_hashes: dict[int, int], ring: HashRing
) -> list[tuple[int, int, int]]:
    """Assign keys in ring order, requeuing a key for the next node when its shard is full."""
    nodes, node_shards = (array.tolist() for array in ring.nodes)
    capacities = ring.capacities(len(key_hashes))
    loads = Counter()
    assignments = []
    queue = [
        (key, bisect_left(nodes, key_hashes[key]))
        for key in sorted(key_hashes, key=key_hashes.get)
    ]
    for key, node in queue:
        shard = node_shards[node % len(nodes)]
        if loads[shard] < capacities[shard]:
            assignments.append((key, shard, loads[shard]))
            loads[shard] += 1
        else:
            queue.append((key, node + 1))
    return assignments


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    assert set(counts) <= set(range(num_shards))
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    expected_slots = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_query_balances_documents_across_forty_shards(spark, sample_dir):
    sharded_df = queries.shard_assignments(spark, sample_dir)
    documents_df = read_corpus_table(spark, sample_dir, "documents")

    assert_balanced_and_contiguous(sharded_df.collect(), 40)
    assert_same_rows(
        sharded_df.drop("shard", "slot"),
        documents_df.selectExpr(
            "doc_id", "octet_length(text) + 16", "crc32(text)", "'rows'", "NULL"
        ),
    )


def test_query_treats_null_text_as_empty(spark, tmp_path):
    table(spark, [(1, None), (2, "")]).write.parquet(f"{tmp_path}/documents.parquet")

    sharded_df = queries.shard_assignments(spark, str(tmp_path))

    assert_same_rows(
        sharded_df.select("doc_id", "size", "text_crc32"), [(1, 16, 0), (2, 16, 0)]
    )


@pytest.mark.parametrize(
    "ring", [HashRing(7), HashRing(5, virtual_nodes=1), HashRing(6, 3, slack=0.1)]
)
def test_clockwise_overflow_matches_sequential_assignment(shuffling_spark, ring):
    keys_df = shuffling_spark.range(2003).toDF("doc_id")
    key_hashes = dict(keys_df.select("doc_id", xxhash64("doc_id")).collect())

    assert_same_rows(
        assign_shards(keys_df, ring), assign_keys_sequentially(key_hashes, ring)
    )


def test_adding_a_shard_reassigns_few_keys(spark):
    keys_df = spark.range(40_000).toDF("doc_id")
    before_df, after_df = (
        assign_shards(keys_df, HashRing(num_shards)).drop("slot")
        for num_shards in (40, 41)
    )

    assert before_df.subtract(after_df).count() < 3 * 40_000 / 41


def test_balances_null_and_duplicate_keys_and_preserves_extra_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "no id")] * 40, *[(3, "again")] * 40]
    extra_columns = ("row", "point", "position", "part", "one")

    sharded_df = assign_shards(
        add_extra_columns(table(spark, rows), *extra_columns, "shard"), HashRing(4)
    )

    assert_balanced_and_contiguous(sharded_df.collect(), 4)
    assert_same_rows(
        sharded_df.drop("shard", "slot"), [(*row, *extra_columns) for row in rows]
    )


def test_duplicate_rows_are_spread_across_partitions(shuffling_spark):
    duplicates_df = shuffling_spark.range(4000, numPartitions=8).select(
        lit(3).alias("doc_id")
    )

    rows = (
        assign_shards(duplicates_df, HashRing(7))
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert_balanced_and_contiguous(rows, 7)
    assert len({row.task for row in rows}) > 1


def test_written_shards_contain_texts_sorted_by_slot(spark, tmp_path):
    ring = HashRing(3)
    output_dir = tmp_path / "shards"
    documents_df = table(spark, [(n, f"text {n}") for n in range(100)])
    key_hashes = dict(documents_df.select("doc_id", xxhash64("doc_id")).collect())

    write_shards(documents_df, ring, str(output_dir))

    assert_same_rows(
        spark.read.parquet(str(output_dir)).select("doc_id", "shard", "slot", "text"),
        [
            (*row, f"text {row[0]}")
            for row in assign_keys_sequentially(key_hashes, ring)
        ],
    )
    for file in output_dir.glob("shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert_balanced_and_contiguous(
        assign_shards(table(spark, [(1, ""), (2, "")]), HashRing(9)).collect(), 9
    )
    assert assign_shards(table(spark, []), HashRing(9)).count() == 0
