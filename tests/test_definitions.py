"""Tests of every built-in query against its SQL definition, on realistic and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lotflow import definitions
from lotflow.ready_made import get_all_queries
from tests.builders import MANY_PARTITIONS

QUERIES = get_all_queries()
PARSED = definitions.HTML_PARSED_RESULTS
QUERIES_WITH_DEFINITIONS = [
    name
    for name in QUERIES
    if name in PARSED or definitions.has_sql_definition(name, given=PARSED)
]

# Queries that report on a fixed set of fields or columns, and so return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "fallback_parser_accuracy": 5,
    "decode_evolving_schema": 13,
    "decode_all_variables": 13,
    "daily_run_log": 12,
    "export_catalog_array": 1,
}
SLOW_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def run_queries_concurrently(request, spark, data_dir):
    """Run the queries for selected tests using the calling fixture; return futures keyed by name.

    On small tables, runtime is dominated by query planning, which uses only one core per query.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        result_df.collect()
        return result_df

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        query_names = [test.callspec.params["name"] for test in selected_tests]
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_queries_concurrently(request, spark, sample_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    session = spark.newSession()
    for setting, value in MANY_PARTITIONS.items():
        session.conf.set(setting, value)
    return run_queries_concurrently(request, session, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_queries_concurrently(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(empty_results, name):
    assert len(empty_results[name].result().collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_build_sql_includes_upstream_definitions_in_dependency_order():
    statement = definitions.build_sql("top_lots_per_auction")
    assert statement.index("vehicle_keys AS") < statement.index("priced_catalog AS")


def test_html_dependent_query_has_sql_definition_only_with_parsed_inputs():
    assert not definitions.has_sql_definition("ingest_notices")
    assert definitions.has_sql_definition("ingest_notices", given=PARSED)
