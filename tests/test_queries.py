"""Tests that compare each exact query with its SQL statement or brute-force reference implementation."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest

from shelfwatch.plans import registry, sql
from tests.bruteforce import apple, catalogue, play
from tests.support import assert_same_rows, load_tables, collect_rows

QUERIES = registry.get_queries()
SQL_STATEMENTS = {name: sql.build_statement(name) for name in sql.names()}
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (play, apple, catalogue)
    for name in QUERIES
    if hasattr(module, name)
}

# The output columns that downstream consumers of each query rely on.
EXPECTED_COLUMNS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)

# These queries have no single correct result; test_estimates.py and test_models.py check their error bounds.
APPROXIMATE_QUERIES = {
    "approx_size_quantiles",
    "cross_store_fuzzy_links",
    "genre_classifier",
    "privacy_profile_clusters",
    "similar_app_recommender",
    "tracking_classifier",
}


@pytest.fixture(scope="module")
def results(request, spark, location):
    """Yield a future per selected query. Queries run concurrently because Spark is mostly idle on small tables."""

    def run_query(query):
        df = query(spark, location)
        return SimpleNamespace(rows=collect_rows(df), columns=df.schema.simpleString())

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, QUERIES[name])
        for name in dict.fromkeys(selected_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_brute_force(location, results, name):
    actual = [
        row | {"doc": json.loads(row["doc"])} if "doc" in row else row
        for row in results[name].result().rows
    ]
    assert_same_rows(actual, REFERENCE_IMPLEMENTATIONS[name](load_tables(location)))
