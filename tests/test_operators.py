"""Tests that join and ranking operators match built-in Spark results and stay balanced under skew."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, spark_partition_id

from tests.support.compare import assert_same_rows
from weekone.functions.dates import epoch_week
from weekone.operators import bloom, joins, ranks
from weekone.operators.changes import find_new_rows, with_change_type
from weekone.scratch import materialize
from weekone.session import clone_session

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with enough shuffle partitions to expose skew."""
    settings = {
        joins.BROADCAST_BYTES_CONF: "1000",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    return clone_session(spark, settings)


def create_skewed_df(session) -> DataFrame:
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return session.range(0, NUM_ROWS, numPartitions=24).selectExpr(key_expr)


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(cluster, how):
    left_df = create_skewed_df(cluster)
    right_df = cluster.range(900).selectExpr(
        "CAST(nullif(id % 600, 1) AS INT) AS key", "id AS tag"
    )

    assert_same_rows(
        joins.skew_safe_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )


def test_salted_join_distributes_hot_and_null_keys(cluster):
    left_df = create_skewed_df(cluster)
    right_df = cluster.range(NUM_ROWS).toDF("key")

    assert get_max_partition_fraction(left_df.join(right_df, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(
            joins.skew_safe_join(left_df, right_df, ["key"], "left")
        )
        < 1 / 10
    )


def test_salted_join_distributes_duplicates_from_single_partition(cluster):
    left_df = create_skewed_df(cluster).coalesce(1)
    right_df = cluster.range(NUM_ROWS).toDF("key")

    assert (
        get_max_partition_fraction(
            joins.salted_join(left_df, right_df, ["key"], "left")
        )
        < 1 / 10
    )


def test_salted_join_partitioning_is_deterministic_when_retry_reorders_rows(cluster):
    left_df = cluster.range(0, 3000, numPartitions=1).selectExpr(
        "7L AS key", "id % 50 AS tag"
    )
    right_df = cluster.range(10).toDF("key")

    def count_tags_by_partition(ordered_df: DataFrame) -> DataFrame:
        joined_df = joins.salted_join(
            materialize(ordered_df), right_df, ["key"], skewed_like=left_df
        )
        return joined_df.groupBy("tag", spark_partition_id()).count()

    assert_same_rows(
        count_tags_by_partition(left_df),
        count_tags_by_partition(left_df.sortWithinPartitions(desc("tag"))),
    )


def test_hot_key_can_be_salted_by_column(cluster):
    left_df = cluster.range(NUM_ROWS).withColumn("key", lit(7))
    right_df = cluster.range(9).toDF("key")

    joined_df = joins.salted_join(left_df, right_df, ["key"], spread_by="id")

    assert joined_df.count() == NUM_ROWS
    assert get_max_partition_fraction(joined_df) < 1 / 10


def test_fits_broadcast_accounts_for_row_count_and_string_size(cluster):
    assert joins.fits_broadcast(cluster.range(10))
    assert not joins.fits_broadcast(cluster.range(1000))
    assert not joins.fits_broadcast(
        cluster.range(1).selectExpr("repeat('x', 2000) AS text")
    )
    assert not joins.fits_broadcast(
        cluster.range(1).selectExpr("map(id, id) AS unmeasured")
    )


def test_fits_broadcast_measures_structs_and_numeric_arrays(cluster):
    single_row_df = cluster.range(1)

    assert joins.fits_broadcast(
        single_row_df.selectExpr("struct(id, sequence(1, 9)) AS nested")
    )
    assert not joins.fits_broadcast(
        single_row_df.selectExpr("struct(id, sequence(1, 999)) AS nested")
    )
    assert not joins.fits_broadcast(
        single_row_df.selectExpr("struct(id, array('x')) AS unmeasured")
    )


def test_prefilter_applies_only_when_keys_are_broadcastable(cluster):
    df = cluster.range(5000)

    assert joins.prefilter_if_broadcastable(cluster.range(10), df)[0].count() == 10
    assert joins.prefilter_if_broadcastable(cluster.range(1000), df)[0] is df


def test_prefilter_applies_when_many_rows_have_few_distinct_keys(cluster):
    keys_df = cluster.range(NUM_ROWS).selectExpr("id % 2 AS id")

    assert (
        joins.prefilter_if_broadcastable(keys_df, cluster.range(5000))[0].count() == 2
    )


@pytest.mark.parametrize(
    ("limit", "most_others"), [(10**6, 300), (800, 29_000), (0, 29_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(cluster, limit, most_others):
    session = clone_session(cluster, {bloom.FILTER_BYTES_CONF: str(limit)})
    keys_df = session.range(1000).selectExpr("int(id) AS number", "id % 7 AS rest")

    filtered_df = session.range(NUM_ROWS).where(
        bloom.might_contain(keys_df, col("id"), col("id") % 7)
    )

    assert filtered_df.where("id < 1000").count() == 1000
    assert filtered_df.count() <= 1000 + most_others


@pytest.mark.parametrize("weeks", [1, 12])
def test_per_period_bloom_filters_stay_selective_when_single_filter_saturates(
    spark, weeks
):
    session = clone_session(spark, {bloom.FILTER_BYTES_CONF: "1000"})
    filter_capacity = 500
    date_expr = (
        f"date_from_unix_date(int(7 * (id % {weeks} - 3) + id % 7)) AS transaction_date"
    )
    df = session.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id AS account_id", date_expr
    )
    key_columns = col("account_id"), epoch_week("transaction_date").alias("week")
    is_member = col("account_id") < 6 * filter_capacity
    keys_df = df.where(is_member).select(*key_columns)

    filtered_df = bloom.aggregate_by_period(df, keys_df, lambda period_df: period_df)

    true_positives, false_positives = filtered_df.agg(
        count_if(is_member), count_if(~is_member)
    ).first()
    assert true_positives == 6 * filter_capacity
    assert false_positives < 0.01 * NUM_ROWS
    assert df.where(bloom.might_contain(keys_df, *key_columns)).count() > 0.3 * NUM_ROWS


@pytest.mark.parametrize("share", [0.01, 0.00015])
def test_heavy_hitter_counts_are_exact(cluster, share):
    heavy_hitters = joins.find_heavy_hitters(
        create_skewed_df(cluster), col("key"), share
    )

    assert_same_rows(heavy_hitters, [(7, NUM_ROWS // 3, 2 * NUM_ROWS // 3)])


def test_running_totals_match_window_aggregation(cluster):
    df = cluster.range(3000).selectExpr(
        "CASE WHEN id % 10 > 2 THEN NULL ELSE id % 10 END AS kind",
        "id * 7919 % 3001 AS place",
        "id % 5 - 2 AS n",
    )
    window = Window.partitionBy("kind")
    expected_df = df.select(
        "*", F.sum("n").over(window.orderBy("place")), F.sum("n").over(window)
    )

    assert_same_rows(ranks.running_totals(df, ["kind"], ["place"], ["n"]), expected_df)


def test_row_numbers_are_consecutive_across_partitions(cluster):
    numbered_df = ranks.with_row_numbers(cluster.range(500), [desc("id")])

    assert_same_rows(numbered_df, [(row_id, 500 - row_id) for row_id in range(500)])


def test_top_n_returns_all_rows_of_groups_smaller_than_n(spark):
    df = spark.range(6).selectExpr("id > 0 AS kind", "id")

    assert_same_rows(
        ranks.top_n_per_group(df, "kind", [desc("id")], 2),
        [(False, 0, 1, 1), (True, 5, 1, 5), (True, 4, 2, 5)],
    )


def test_find_new_rows_treats_nulls_as_equal(spark):
    incoming_df = spark.sql(
        "VALUES (1, NULL), (2, NULL), (2, NULL), (3, 'a'), (3, 'a ')"
    )
    existing_df = spark.sql("VALUES (1, NULL), (3, 'a'), (4, 'b')")

    assert_same_rows(find_new_rows(incoming_df, existing_df), [(2, None), (3, "a ")])


def test_change_rows_use_old_values_for_deletes_and_new_values_otherwise(spark):
    old_df = spark.sql("VALUES (1, 'a'), (2, 'a'), (3, 'a')")
    new_df = spark.sql("VALUES (2, 'a'), (3, 'b'), (4, 'b')")

    assert_same_rows(
        with_change_type(old_df, new_df, "col1"),
        [
            (1, "a", "deleted"),
            (2, "a", "unchanged"),
            (3, "b", "updated"),
            (4, "b", "inserted"),
        ],
    )
