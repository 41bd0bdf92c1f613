"""Compare each named query with its DuckDB reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_data import write_data_folder
from tests.helpers import as_if_huge, assert_matches_reference_sql
from viewmart.cli import QUERIES
from viewmart.sql_twins import get_equivalent_sql

QUERIES_WITH_REFERENCE_SQL = [query for query in QUERIES if get_equivalent_sql(query)]


def submit_selected_checks(request, check) -> dict:
    """Run ``check`` on the query of each selected test that uses the calling fixture and return futures by query.

    Checks run concurrently because a query on a small dataset uses only one core.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(check, query)
            for query in (test.callspec.params["query"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_sample_data(request, spark, data_root):
    return submit_selected_checks(
        request,
        lambda query: assert_matches_reference_sql(spark, query, data_root / "sf0.001"),
    )


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_dir):
    with as_if_huge(spark):
        return submit_selected_checks(
            request,
            lambda query: assert_matches_reference_sql(spark, query, awkward_dir),
        )


@pytest.fixture(scope="module")
def on_no_data(request, spark, tmp_path_factory):
    empty_dir = write_data_folder(tmp_path_factory.mktemp("empty"), {})

    def check_query(query) -> None:
        if get_equivalent_sql(query):
            assert_matches_reference_sql(spark, query, empty_dir)
        else:
            assert query(spark, str(empty_dir)).collect() == []

    return submit_selected_checks(request, check_query)


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_sample_data(on_sample_data, query):
    on_sample_data[query].result()


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_edge_case_data_with_hot_keys(on_awkward_data, query):
    on_awkward_data[query].result()


@pytest.mark.parametrize("query", QUERIES)
def test_empty_data(on_no_data, query):
    on_no_data[query].result()
