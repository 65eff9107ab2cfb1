"""End-to-end CLI tests, from an empty directory to an export, using synthetic apps."""

import pytest

from shelfwatch.cli import main
from shelfwatch.jobs import exports
from shelfwatch.sources.warehouse import Warehouse
from tests import builders as build
from tests.support import collect_sorted_values


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main([str(tmp_path / "tables"), *map(str, args)], spark)


@pytest.fixture
def exported(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / "out" / name))


def test_play_from_import_to_export(spark, run, exported, tmp_path):
    bodies = {
        "a.first": build.app_response_body("a.second"),
        "a.second": build.app_response_body(price=2_000_000, currency="USD"),
    }
    build.append_rows(
        tmp_path / "tables",
        "play_responses",
        [
            build.play_response(response_id, *item)
            for response_id, item in enumerate(bodies.items())
        ],
    )
    (tmp_path / "ids.txt").write_text("a.first\nnot an id\n")
    assert run("play", "import", tmp_path / "ids.txt") == 0
    assert run("play", "scrape", "--strict", "--extra-countries") == 0
    assert (
        run("compact", "play_scraped") == run("play", "backfill") == run("history") == 0
    )
    assert run("play", "export", tmp_path / "out", "--level", 3) == 0
    assert run("query", "frontier_progress", "--save", tmp_path / "progress") == 0
    assert collect_sorted_values(exported(exports.PLAY_APPS), "app_id", "similar") == [
        ("a.first", ["a.second"]),
        ("a.second", []),
    ]
    assert collect_sorted_values(exported(exports.PLAY_PRICES), "app_id", "price") == [
        ("a.second", 2.0)
    ]
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "progress")), "store", "scraped"
    ) == [("apple", 0), ("play", 2)]


def test_apple_from_import_to_export(spark, run, exported, tmp_path, caplog):
    bodies = {"lookup": build.lookup(1, 2, 3), "privacy": build.privacy(1, 2, 3)}
    rows = [
        (response_id, 1, kind, [1, 2, 3], build.START_TIME, 200, body)
        for response_id, (kind, body) in enumerate(bodies.items())
    ]
    build.append_rows(tmp_path / "tables", "apple_responses", rows)
    build.append_rows(
        tmp_path / "tables", "apple_pages", [build.page(1, 1, build.listing(2))]
    )
    (tmp_path / "a.txt").write_text("1\n")
    (tmp_path / "b.txt").write_text("3\nthree\n")
    assert run("apple", "import", tmp_path / "a.txt", tmp_path / "b.txt") == 1
    assert "line 2 of" in caplog.text
    assert (
        run("apple", "spider")
        == run("apple", "scrape")
        == run("apple", "export", tmp_path / "out")
        == 0
    )
    assert "crawled 1 pages and found 1 apps" in caplog.text
    assert collect_sorted_values(exported(exports.APPLE_APPS), "title") == [
        "App 1",
        "App 2",
    ]
    assert run("apple", "refresh") == run("audit", "--strict") == 0
    assert collect_sorted_values(
        Warehouse(spark, tmp_path / "tables").read("apple_scraped"), "app_id"
    ) == [1, 2, 3]


def test_incremental_export_refetch_and_study_commands(spark, run, exported, tmp_path):
    response = build.play_response(1, "a.new", build.app_response_body("a.old"))
    output_dir = tmp_path / "out"
    build.write_tables(
        tmp_path / "tables",
        play_scraped=build.scraped({"a.old": {}}),
        play_responses=[response],
    )
    assert (
        run("play", "export", output_dir, "--level", 1)
        == run("apple", "export", output_dir, "--level", 1)
        == 0
    )
    assert (
        run("play", "publish", output_dir, "2024-06-01")
        == run("play", "merge", output_dir)
        == run("study", output_dir, output_dir)
        == 0
    )
    assert collect_sorted_values(exported(exports.STUDY_TABLE), "app_id", "rivals") == [
        ("a.new", 1),
        ("a.old", 1),
    ]
    assert (
        run("play", "refetch", "--max-age", 7, "--as-of", "2024-06-01")
        == run("play", "paths")
        == 0
    )
    assert collect_sorted_values(
        Warehouse(spark, tmp_path / "tables").read("play_refetch_requests"), "ids"
    ) == ["a.old"]


def test_reports_missing_source_table(run, caplog):
    assert run("play", "scrape") == run("stream", "rate-limits") == 1
    assert caplog.text.count("no table play_responses") == 2


def test_compact_rejects_landing_tables(run, caplog):
    assert (
        run("compact", "play_apps", "play_responses") == 1
        and "belongs to the fetchers" in caplog.text
    )


def test_reports_unreadable_id_files(run, tmp_path, caplog):
    (tmp_path / "_ids.txt").write_text("a.b\n")
    assert (
        run("play", "import", tmp_path / "missing.txt")
        == run("play", "import", tmp_path / "_ids.txt")
        == 1
    )
    assert "missing.txt" in caplog.text and "_ids.txt" in caplog.text
