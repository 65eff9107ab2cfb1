"""Tests that approximate queries stay within their stated error bounds of the exact results."""

from shelfwatch.plans import reports
from tests.bruteforce.catalogue import documents
from tests.bruteforce.common import group_by
from tests.support import load_tables, collect_rows


def test_size_quantiles(spark, location):
    docs = [
        doc
        for doc in documents(load_tables(location), "apple")
        if doc["primary_genre_id"] is not None and (doc["size"] or 0) > 0
    ]
    docs_by_genre = group_by(docs, lambda doc: doc["primary_genre_id"])
    rows = collect_rows(reports.approx_size_quantiles(spark, location))
    assert sorted(row["primary_genre_id"] for row in rows) == sorted(docs_by_genre)
    for row in rows:
        sizes = sorted(doc["size"] for doc in docs_by_genre[row["primary_genre_id"]])
        assert (row["apps"], row["min_size"], row["max_size"]) == (
            len(sizes),
            sizes[0],
            sizes[-1],
        )
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            sizes_within_tolerance = [
                size
                for rank, size in enumerate(sizes, 1)
                if abs(rank - quantile * len(sizes)) <= 0.01 * len(sizes) + 1
            ]
            assert row[name] in sizes_within_tolerance
