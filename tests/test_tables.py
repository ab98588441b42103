"""Tests for stored tables: atomic writes, upserts by key and date-range overwrites."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, LongType, StringType

from tests.support.compare import assert_same_rows
from tests.support.faults import stop_before_publishing
from tests.support.plans import get_plan_text
from weekone.schemas import SchemaError, build_schema
from weekone.sources.columns import create_literal_df
from weekone.sources.folders import Folder
from weekone.sources.inputs import read_table
from weekone.sources.tables import DatedTable, KeyedTable, Table, append_routed

KEYED_SCHEMA = build_schema(account_id=LongType(), label=StringType())
DATED_SCHEMA = build_schema(transaction_date=DateType(), label=StringType())
FEB_28, MAR_01, MAR_02, MAR_03 = date(2024, 2, 28), *(
    date(2024, 3, n) for n in (1, 2, 3)
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, KEYED_SCHEMA)


@pytest.fixture
def dated(spark):
    return lambda label, *days: create_literal_df(
        spark, [(day, label) for day in days], DATED_SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path, pairs) -> Table:
    seeded_table = Table(spark, tmp_path / "the table", KEYED_SCHEMA)
    seeded_table.append(pairs((1, "a")), {"step": 1, "owner": "backfill"})
    return seeded_table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = Table(spark, tmp_path / "absent", KEYED_SCHEMA).read()

    assert df.schema == KEYED_SCHEMA
    assert df.isEmpty()


def test_append_resolves_columns_by_name_and_writes_plain_parquet(spark, table, pairs):
    table.append(
        pairs((1, "a"), (2, "b")).selectExpr("label", "account_id AS ACCOUNT_ID")
    )

    expected = [(1, "a"), (1, "a"), (2, "b")]
    assert_same_rows(table.read(), expected)
    assert_same_rows(spark.read.parquet(table.folder.location).drop("load"), expected)


def test_append_rejects_missing_column(table, pairs):
    with pytest.raises(SchemaError, match="label"):
        table.append(pairs((2, "b")).drop("label"))


def test_task_failure_leaves_table_unchanged(spark, table):
    failing_expr = "IF(id = 999, raise_error('lost task'), 'x') AS label"
    df = spark.range(0, 1000, numPartitions=20).selectExpr(
        "id AS account_id", failing_expr
    )

    with pytest.raises(Exception, match="lost task"):
        table.append(df, {"step": 2})

    assert_same_rows(table.read(), [(1, "a")])
    assert table.noted("step") == 1


def test_interrupted_overwrite_preserves_existing_rows(table, pairs):
    with stop_before_publishing(table.folder.location):
        table.replace(pairs((2, "b")))

    assert_same_rows(table.read(), [(1, "a")])
    assert len(list(Path(table.folder.location).iterdir())) == 1


def test_archiving_superseded_loads_preserves_metadata(table, pairs, tmp_path):
    table.replace(pairs((2, "b")), {"step": 2})
    (superseded_path,) = table.superseded()
    Path(superseded_path).rename(tmp_path / "archive")

    assert_same_rows(table.read(), [(2, "b")])
    assert (table.noted("step"), table.noted("owner")) == (2, "backfill")


def test_concurrent_write_conflict_fails_second_commit(
    spark, table, pairs, monkeypatch
):
    def save_with_concurrent_commit(df, location):
        df.write.parquet(location)
        Table(spark, table.folder.location, KEYED_SCHEMA).append(pairs((3, "faster")))

    monkeypatch.setattr(table, "_save", save_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(pairs((2, "slower")))

    assert_same_rows(table.read(), [(1, "a"), (3, "faster")])


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path, pairs):
    (tmp_path / "report.txt").write_text("keep")

    with pytest.raises(ValueError, match="not loads"):
        Table(spark, tmp_path, KEYED_SCHEMA).replace(pairs((1, "a")))

    assert [path.name for path in tmp_path.iterdir()] == ["report.txt"]


def test_overwrite_rejects_schema_mismatch(spark, table, dated):
    with pytest.raises(SchemaError, match="another table"):
        DatedTable(spark, table.folder.location, DATED_SCHEMA).replace(
            dated("new", MAR_01)
        )

    assert_same_rows(table.read(), [(1, "a")])


def test_append_routed_handles_target_with_no_rows(spark, tmp_path, pairs):
    tables = {name: Table(spark, tmp_path / name, KEYED_SCHEMA) for name in "abc"}

    append_routed(pairs((1, "a"), (2, "b"), (3, "a")), col("label"), tables)

    assert_same_rows(tables["a"].read(), [(1, "a"), (3, "a")])
    assert_same_rows(tables["b"].read(), [(2, "b")])
    assert_same_rows(tables["c"].read(), [])
    assert spark.read.parquet(str(tmp_path / "c")).drop("load").schema == KEYED_SCHEMA


@pytest.mark.parametrize("max_loads", [1, 10])
def test_merge_upserts_and_deletes_with_or_without_compaction(
    spark, tmp_path, pairs, max_loads
):
    table = KeyedTable(spark, tmp_path, KEYED_SCHEMA)
    table.max_loads = max_loads

    table.merge(pairs((1, "a"), (2, "a"), (3, "a")))
    table.merge(pairs((2, "b"), (3, "gone"), (4, "b")), delete=col("label") == "gone")

    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (4, "b")])
    assert bool(table.superseded()) == (max_loads == 1)


def test_precedence_column_overrides_merge_order(spark, tmp_path, pairs):
    table = KeyedTable(spark, tmp_path, KEYED_SCHEMA, precedence="label")

    table.merge(pairs((1, "b"), (2, "b")))
    table.merge(pairs((1, "a"), (2, "c")))

    assert_same_rows(table.read(), [(1, "b"), (2, "c")])


def test_replace_period_overwrites_only_that_date_range(spark, tmp_path, dated):
    table = DatedTable(spark, tmp_path, DATED_SCHEMA)
    table.replace(dated("old", None, FEB_28, MAR_01, MAR_02, MAR_03))

    table.replace_period(dated("new", FEB_28, MAR_01), (MAR_01, MAR_02))

    unchanged_rows = [(None, "old"), (FEB_28, "old"), (MAR_03, "old")]
    assert_same_rows(table.read(), [*unchanged_rows, (MAR_01, "new")])
    assert_same_rows(table.read((MAR_02, MAR_03)), [(MAR_03, "old")])


def test_latest_overlapping_overwrite_takes_precedence(spark, tmp_path, dated):
    table = DatedTable(spark, tmp_path, DATED_SCHEMA)

    table.replace_period(dated("first", MAR_03), (MAR_03, MAR_03))
    table.replace_period(dated("second", MAR_01, MAR_02), (MAR_01, MAR_02))
    table.replace_period(dated("third", MAR_02), (MAR_02, MAR_03))

    assert_same_rows(table.read(), [(MAR_01, "second"), (MAR_02, "third")])
    assert len(table.superseded()) == 1


def test_date_range_read_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path, dated
):
    table = DatedTable(spark, tmp_path, DATED_SCHEMA)
    table.replace(dated("old", None, FEB_28, MAR_01))

    plan = get_plan_text(table.read((MAR_01, MAR_02)))

    assert "PartitionFilters: [isnotnull(month" in plan
    assert "GreaterThanOrEqual(transaction_date,2024-03-01)" in plan


def test_read_table_returns_only_current_rows_for_each_table_type(
    spark, tmp_path, pairs, dated
):
    plain_table = Table(spark, tmp_path / "p", KEYED_SCHEMA)
    partitioned_table = DatedTable(spark, tmp_path / "d", DATED_SCHEMA)
    keyed_table = KeyedTable(spark, tmp_path / "k", KEYED_SCHEMA, precedence="label")
    for label in ("old", "new"):
        plain_table.replace(pairs((1, label)))
    partitioned_table.replace(dated("old", FEB_28, MAR_01))
    partitioned_table.replace_period(dated("new", MAR_02), (MAR_01, MAR_03))
    keyed_table.merge(pairs((1, "b"), (2, "b"), (3, "b")))
    keyed_table.merge(
        pairs((1, "a"), (2, "c"), (3, "gone")), delete=col("label") == "gone"
    )

    def read_as_input(table: Table):
        return read_table(spark, table.folder.location, table.schema)

    assert_same_rows(read_as_input(plain_table), [(1, "new")])
    assert_same_rows(
        read_as_input(partitioned_table), [(FEB_28, "old"), (MAR_02, "new")]
    )
    assert_same_rows(read_as_input(keyed_table), [(1, "b"), (2, "c")])


def test_keyed_table_cannot_be_accessed_as_plain_table(spark, tmp_path, pairs):
    KeyedTable(spark, tmp_path, KEYED_SCHEMA).merge(pairs((1, "a")))

    with pytest.raises(SchemaError, match="KeyedTable"):
        Table(spark, tmp_path, KEYED_SCHEMA).read()
    with pytest.raises(SchemaError, match="KeyedTable"):
        Table(spark, tmp_path, KEYED_SCHEMA).append(pairs((1, "b")))


def test_append_routed_retry_after_partial_commit_adds_no_duplicates(
    spark, tmp_path, pairs
):
    def run_routed_append() -> None:
        tables = {
            name: Table(spark, tmp_path / name, KEYED_SCHEMA)
            for name in ("bad", "good")
        }
        append_routed(pairs((1, "bad"), (2, "good")), col("label"), tables)

    run_routed_append()
    for _ in range(2):
        with stop_before_publishing("good"):
            run_routed_append()
    run_routed_append()

    assert_same_rows(
        read_table(spark, tmp_path / "bad", KEYED_SCHEMA), [(1, "bad")] * 2
    )
    assert_same_rows(
        read_table(spark, tmp_path / "good", KEYED_SCHEMA), [(2, "good")] * 2
    )


def test_compaction_preserves_rows_and_reduces_loads_without_relisting(table, pairs):
    table.max_loads = 2

    with table.sole_writer(), pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "entries", None)
        for account_id in range(2, 21):
            table.append(pairs((account_id, "a")))
            table.fold()
            table.discard_superseded()

    assert_same_rows(table.read(), [(account_id, "a") for account_id in range(1, 21)])
    # Twenty appends leave two compacted loads of nine appends each and two uncompacted loads.
    assert len(list(Path(table.folder.location).iterdir())) == 4


def test_discard_superseded_deletes_only_loads_from_current_run(spark, table, pairs):
    reopened_table = Table(spark, table.folder.location, KEYED_SCHEMA)
    for label in "bc":
        reopened_table.replace(pairs((1, label)))

    reopened_table.discard_superseded()

    assert reopened_table.folder.entries() == ["load=000000001", "load=000000003"]


def test_append_any_skips_empty_input(table, pairs):
    table.append_any(pairs(), {"step": 2})

    assert (table.folder.entries(), table.noted("step")) == (["load=000000001"], 1)
