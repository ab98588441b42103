"""Helpers for inspecting Spark query plans and scan metrics."""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weekone.operators.pruning import AccountFilter, narrowing


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by file scans, before filtering. The plan must have no shuffles."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def feed_reads() -> Iterator[list[int]]:
    """Record each micro-batch's input row count, summed over all its scans of the source."""
    row_counts = []
    original_stop = StreamingQuery.stop

    def record_and_stop(query: StreamingQuery) -> None:
        row_counts.extend(progress.numInputRows for progress in query.recentProgress)
        original_stop(query)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamingQuery, "stop", record_and_stop)
        yield row_counts


@contextmanager
def narrowed_scans(job: Callable, having: str = "account_id") -> Iterator[list[int]]:
    """Record ``count_scanned_rows`` for each table that ``job`` filters by account.

    Only tables containing the column named by ``having`` are measured.
    """
    row_counts = []

    def build_instrumented_filter(accounts_df: DataFrame) -> AccountFilter:
        def apply_filter(df: DataFrame) -> DataFrame:
            if having in df.columns:
                row_counts.append(count_scanned_rows(account_filter(df)))
            return account_filter(df)

        account_filter = narrowing(accounts_df)
        return apply_filter

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(f"{job.__module__}.narrowing", build_instrumented_filter)
        yield row_counts
