"""Compare queries with their DuckDB reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_rows, run_sql
from wildclime.cli import queries_by_name

QUERIES = queries_by_name()


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since tiny Spark jobs are mostly idle."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [test.callspec.params for test in selected_tests]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(request, results, name, tables):
    expected_columns, expected = run_sql(
        request.getfixturevalue(tables), get_reference_sql(name)
    )
    columns, rows = results[name, tables].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_reference_sql_returns_no_rows_on_empty_input(
    results, name, tables
):
    _, rows = results[name, tables].result()
    assert rows == []
