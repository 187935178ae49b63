"""Compare every exact query with its SQL or brute-force reference on three data sets."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

import duckdb
import pytest

from landloom import queries
from landloom.sources.tables import SCHEMAS
from tests.support.brute_force import Expected
from tests.support.compare import assert_same_rows, arrow_to_rows

MODULES = [
    import_module(f"{queries.__name__}.{module.name}")
    for module in iter_modules(queries.__path__)
    if not module.name.startswith("inputs")
]
QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
SQL = {
    name: vars(module)[name.upper()]
    for name in QUERIES
    for module in MODULES
    if name.upper() in vars(module)
}
BRUTE_FORCE_QUERIES = [name for name in QUERIES if name in vars(Expected)]

parametrize_data_sets = pytest.mark.parametrize("data_set", ["sample", "odd", "empty"])


@pytest.fixture(scope="module")
def results(request, spark, data_folders):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:

        def run_query(name, data_set):
            return QUERIES[name](spark, data_folders[data_set]).toArrow()

        yield {
            (case["name"], case["data_set"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@parametrize_data_sets
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(results, data_folders, name, data_set):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{data_folders[data_set]}/{table}.parquet'"
        )
    expected = connection.sql(SQL[name]).to_arrow_table()
    actual = results.pop((name, data_set)).result()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(arrow_to_rows(actual), arrow_to_rows(expected))
    assert len(actual) or data_set == "empty"


@parametrize_data_sets
@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force(results, expected, name, data_set):
    expected_rows = list(getattr(expected[data_set], name)())
    actual = results.pop((name, data_set)).result()
    ignored_columns = {
        "file_name",
        "package_name",
        "payload",
        "payload_bytes",
        "rings",
    } & set(actual.column_names)
    assert_same_rows(
        arrow_to_rows(actual.drop_columns(list(ignored_columns))), expected_rows
    )
    assert len(actual) or data_set == "empty"


def test_only_queries_without_exact_results_are_tested_elsewhere():
    assert QUERIES.keys() - SQL.keys() - set(BRUTE_FORCE_QUERIES) == {
        "approx_class_cover",
        "approx_feature_size_quantiles",
        "approx_tiles_per_level",
        "class_cover_fractions",
        "cluster_landscape_squares",
        "generalize_shared_borders",
        "predict_missing_labels",
        "split_layer_by_district",
    }


@pytest.mark.parametrize(
    "other",
    [[(1, 2.0)], [(1, 2.0), (1, 2.001)], [(1, 2.0), (1, None)], [(1, 2.0), (3, 2.0)]],
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0), (1, 2.0)], other)
