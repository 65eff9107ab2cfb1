"""Test helpers for reading tables, comparing rows and simulating job failures."""

import itertools
import json
import math
from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq

from shelfwatch.sources import schemas
from shelfwatch.sources.files import FileSystem


@cache
def load_tables(location):
    return {
        table: pq.read_table(f"{location}/{table}.parquet").to_pylist()
        for table in schemas.SCHEMAS
    }


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_values(df, *columns):
    """Return the sorted values of a single column, or sorted tuples for multiple columns."""
    rows = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.selectExpr(*columns).collect()
    ]
    return sorted(rows)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scans_without_exchange(df):
    """Count the Parquet scans in an adaptive plan that have no Exchange among their ancestors."""

    def count_scans(node):
        if node.nodeName().endswith("Exchange"):
            return 0
        children = node.children()
        return node.nodeName().startswith("Scan parquet") + sum(
            map(count_scans, map(children.apply, range(children.size())))
        )

    return count_scans(df._jdf.queryExecution().executedPlan().initialPlan())


def count_rows_written(warehouse):
    """Count the rows per table across all batch files the warehouse has written, including inactive ones."""
    root = Path(warehouse.location.removeprefix("file:"))
    row_counts = Counter()
    for file in root.rglob("batch_no=*/*.parquet"):
        row_counts[file.parents[1].name] += pq.read_metadata(file).num_rows
    return +row_counts


def _values_equal(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_equal(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and type(right) in (int, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def _sort_rows(rows):
    def sort_key(row):
        exact_fields = [
            (name, value)
            for name, value in sorted(row.items())
            if not isinstance(value, float | dict | list)
        ]
        return repr(exact_fields), json.dumps(row, sort_keys=True, default=str)

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"(actual, expected) in the row that starts with {list(actual_row.items())[:2]}: {mismatches}"
    assert len(actual) == len(expected), (
        actual[len(expected) :] or expected[len(actual) :]
    )[0]


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(number, published=False):
    """Kill the job at its ``number``-th commit, after the data is written.

    The failure occurs just before the commit is published, or just after if ``published`` is true.
    """
    original_publish = FileSystem.publish_text
    commit_counter = itertools.count(1)

    def publish_or_stop(fs, path, text):
        if next(commit_counter) != number:
            return original_publish(fs, path, text)
        if published:
            original_publish(fs, path, text)
        raise Stopped

    with mock.patch.object(FileSystem, "publish_text", publish_or_stop):
        yield
