"""Compare each query with its SQL definition on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from platbook.plans.catalog import discover_queries
from platbook.plans.definitions import has_sql_definition
from tests.support import assert_matches_sql_definition

QUERIES = discover_queries()
SESSION_FIXTURE_BY_DATASET = {
    "small_data": "spark",
    "awkward_data": "cramped_spark",
    "empty_data": "spark",
}

# Results of queries without a SQL definition are tested elsewhere. Here they only need to run on bad input without failing.
CASES = [
    (name, dataset)
    for dataset in SESSION_FIXTURE_BY_DATASET
    for name in QUERIES
    if has_sql_definition(name) or dataset != "small_data"
]


def check(spark, name, data_dir):
    actual_df = QUERIES[name](spark, data_dir)
    if has_sql_definition(name):
        assert_matches_sql_definition(actual_df, name, data_dir)
    else:
        actual_df.collect()


@pytest.fixture(scope="module")
def outcomes(request):
    """Run all selected cases concurrently, since one small query cannot keep the cores busy."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    get_fixture = request.getfixturevalue
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                check,
                get_fixture(SESSION_FIXTURE_BY_DATASET[case["data"]]),
                case["name"],
                get_fixture(case["data"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, data", CASES)
def test_query(outcomes, name, data):
    outcomes[name, data].result()
