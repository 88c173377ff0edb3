"""Check that every query with a SQL definition returns the same result as that definition.

Planning dominates the runtime of small queries, so queries over the same data folder run
concurrently. Each test then reports its own result.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pitchside.plans.definitions import list_defined_queries
from pitchside.plans.registry import discover_queries
from tests.builders import write_tables
from tests.compare import assert_matches_definition

QUERIES = discover_queries()
DEFINED_QUERIES = list_defined_queries()
ROW_PER_TABLE_QUERIES = {"create_match_store", "retire_old_matches"}


def run_checks_concurrently(request, check):
    """Run `check(name)` for each selected test using the fixture and return the completed futures by name."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


def comparison(spark, folder):
    return lambda name: assert_matches_definition(
        QUERIES[name](spark, folder), name, folder
    )


@pytest.fixture(scope="module")
def on_sample_data(request, spark, data_root):
    return run_checks_concurrently(
        request, comparison(spark, str(data_root / "sf0.001"))
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("empty"))
    return run_checks_concurrently(
        request, lambda name: QUERIES[name](spark, folder).collect()
    )


def test_definition_folder_matches_query_module():
    assert {
        name: QUERIES[name].__module__.rpartition(".")[2] for name in DEFINED_QUERIES
    } == DEFINED_QUERIES


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - ROW_PER_TABLE_QUERIES))
def test_empty_tables_return_no_rows(on_empty_tables, name):
    assert on_empty_tables[name].result() == []
