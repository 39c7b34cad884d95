"""Every query with reference SQL must return exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from caseledger.plans import catalog
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    get_reference_sql,
)

QUERIES = catalog()


@pytest.fixture(scope="module")
def results(request, spark):
    """Return result futures for the selected tests, keyed by query and dataset.

    Queries run concurrently, which is faster and verifies that they do not interfere with each other.
    """

    def run_query(name, dataset_dir):
        return collect_rows(QUERIES[name](spark, dataset_dir))

    tests = [test for test in request.session.items if "results" in test.fixturenames]
    test_params = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, tables): pool.submit(
                run_query, name, request.getfixturevalue(tables)
            )
            for name, tables in test_params
        }


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_duckdb_query(
        request.getfixturevalue(tables), get_reference_sql(QUERIES[name])
    )
    assert expected
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result() == []


@pytest.mark.parametrize(
    "name",
    ["csv_to_console_end_to_end", "export_report_to_topic", "load_report_exactly_once"],
)
def test_query_on_cluster_matches_reference_sql_without_embedded_database(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("caseledger.plans.sandbox.is_local", lambda _: False)
    monkeypatch.delattr("caseledger.plans.sandbox.embedded_database")
    query = QUERIES[name]
    assert_same_rows(
        query(spark, awkward_dir),
        run_duckdb_query(awkward_dir, get_reference_sql(query)),
    )
