"""Compare each named query with its reference SQL.

The sample dataset uses the default plans. The edge-case ("awkward") dataset uses the large-scale
plans, to verify that salted joins and cross-partition ranking return the same rows.
"""

import pytest

from tests.support.batch import started_together
from tests.support.compare import assert_same_rows, run_reference_sql
from weekone import statements
from weekone.queries import get_named_queries

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if statements.exists(name)
}


@pytest.fixture(scope="module")
def results(request, spark, shuffling_spark, sample_dir, awkward_dir):
    setups = {"sample": (spark, sample_dir), "awkward": (shuffling_spark, awkward_dir)}

    def run_query_and_reference(name: str, data: str) -> tuple:
        session, data_dir = setups[data]
        return QUERIES[name](session, data_dir).toArrow(), run_reference_sql(
            name, data_dir
        )

    with started_together(request, run_query_and_reference) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_query_matches_reference_sql(request, results, name, data):
    actual, expected = results[request.node.name].result()

    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
