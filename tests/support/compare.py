"""Helpers for comparing results regardless of row order and for running reference SQL."""

from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from weekone.sources.dataset import TABLES
from weekone.statements import render_statement

Rows = DataFrame | pa.Table | Iterable[Sequence]


def collect_sorted_rows(rows: Rows) -> list[tuple]:
    """Collect rows as sorted tuples, excluding floating-point columns from the sort key."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    rows = list(map(tuple, rows))
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        return [
            (value is None, value)
            for i, value in enumerate(row)
            if i not in float_indices
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-12)
            if isinstance(value, float)
            else value
        )

    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            map(approx_if_float, expected_row)
        ), f"found {actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows instead of {len(expected_rows)}"


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    return run_duckdb_query(render_statement(name), data_dir)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
