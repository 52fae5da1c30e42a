"""Tests that each built-in query with reference SQL matches that SQL's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_physical_plan, get_reference_sql
from tillwise.cli import available_queries
from tillwise.errors import ValidationError
from tillwise.session import session_settings

QUERIES = {
    name: query
    for name, query in available_queries().items()
    if get_reference_sql(query)
}
QUERIES_REQUIRING_DATE = {"date_dim_load", "date_dimension"}
UNSCALABLE_NODES = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]

# Maps each case to its data directory fixture and Spark config overrides.
CASES = {
    "sample": ("sample_dir", {}),
    "empty": ("empty_dir", {}),
    "awkward": ("awkward_dir", {}),
    "no_broadcasts": ("awkward_dir", {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
}


@pytest.fixture(scope="module", params=CASES)
def case(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, case):
    """Check the selected queries concurrently, since a single query leaves most cores idle."""
    fixture_name, settings = CASES[case]
    data_dir = request.getfixturevalue(fixture_name)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def check_query(query):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, data_dir, get_reference_sql(query))
        assert not [
            node for node in UNSCALABLE_NODES if node in get_physical_plan(result_df)
        ]

    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        query_names = {test.callspec.params["name"] for test in selected_tests}
        return {
            name: pool.submit(check_query, QUERIES[name])
            for name in sorted(query_names)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, case, name):
    if case == "empty" and name in QUERIES_REQUIRING_DATE:
        with pytest.raises(ValidationError, match="populated"):
            comparisons[name].result()
    else:
        comparisons[name].result()
