"""Queries must not fail or return spurious rows when the ledger has no valid records."""

import pytest

from tests.support import awkward
from tests.support.batch import started_together
from tests.support.build import write_dataset
from tests.support.compare import assert_same_rows, run_reference_sql
from weekone import statements
from weekone.queries import get_named_queries
from weekone.schemas import LEDGER

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def blank_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("blank"),
        card_transactions=[[None] * len(LEDGER)] * 2,
        lookup_lines=enumerate(awkward.LOOKUP_FILE[:2]),
    )


@pytest.fixture(scope="module")
def results(request, spark, blank_dir):
    def run_query(name: str):
        return QUERIES[name](spark, blank_dir).toArrow()

    with started_together(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_blank_tables(request, results, blank_dir, name):
    expected = run_reference_sql(name, blank_dir) if statements.exists(name) else []

    assert_same_rows(results[request.node.name].result(), expected)
