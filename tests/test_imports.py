import gzip
from operator import itemgetter

import pytest

from shelfwatch.jobs import imports
from shelfwatch.plans import frontier
from shelfwatch.sources.id_files import read_id_files
from tests.bruteforce.common import group_by
from tests.support import (
    assert_same_rows,
    load_tables,
    collect_rows,
    collect_sorted_values,
)


@pytest.fixture
def files(tmp_path):
    """Return a helper that writes synthetic ID files and returns their paths."""

    def write_files(**contents):
        for name, content in contents.items():
            (tmp_path / f"{name}.txt").write_bytes(content.encode())
        return [tmp_path / f"{name}.txt" for name in contents]

    return write_files


def test_play_import_skips_invalid_lines_and_counts_duplicates(warehouse_of, files):
    warehouse = warehouse_of(play_apps=[("a.known",)])
    paths = files(
        a="a.known\n  A.New\r\nnot an id\n\nA.New",
        b="\ufeffa.marked\nb.new\rb.joined\nb.new\n",
        empty="",
    )
    for _ in range(2):
        assert imports.import_files(warehouse, "play", paths).total == 4
        assert collect_sorted_values(warehouse.read("play_apps"), "app_id") == [
            "A.New",
            "a.known",
            "b.new",
        ]


def test_apple_import_rolls_back_file_and_aborts_on_invalid_line(warehouse_of, files):
    warehouse = warehouse_of()
    result = imports.import_files(
        warehouse, "apple", files(a="1\n+1\n2\n", b="3\n\n4\n", c="5\n")
    )
    assert collect_sorted_values(warehouse.read("apple_apps"), "app_id") == [1, 2]
    assert (
        result.total,
        result.failure.file_name[-5:],
        result.failure.first_bad_line,
    ) == (3, "b.txt", 2)


def test_queries_accept_text_files_instead_of_landing_table(spark, warehouse_of, files):
    location = warehouse_of(apple_apps=[(1,)]).location
    paths = files(a="1\n2\n2\n", b="x\n")
    imported_df = frontier.apple_import_ids(spark, location, id_files=paths)
    assert collect_sorted_values(imported_df, "app_id", "is_new", "times_listed") == [
        (1, False, 1),
        (2, True, 2),
    ]
    report_df = frontier.import_file_report(spark, location, apple_files=paths)
    assert collect_sorted_values(report_df, "state", "running_total") == [
        ("committed", 3),
        ("failed", 3),
    ]


def test_line_numbers_are_continuous_across_file_splits(
    spark, configured, files, tmp_path
):
    content = "".join(f"{line_no}\n" for line_no in range(1, 5001))
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(content.encode()))
    configured({"spark.sql.files.maxPartitionBytes": "3000"})
    lines_df = read_id_files(
        spark,
        [*files(large=content, small="1\n2"), tmp_path / "packed.txt.gz"],
        "apple",
    )
    assert tuple(
        lines_df.selectExpr("count(*)", "count_if(line_text = string(line_no))").first()
    ) == (10_002, 10_002)


def test_text_files_and_landing_table_produce_same_report(spark, data_dir, tmp_path):
    location = str(data_dir / "sf0.01")
    lines = sorted(
        (row for row in load_tables(location)["id_lists"] if row["store"] == "play"),
        key=itemgetter("line_no"),
    )
    for file_index, rows in enumerate(
        group_by(lines, itemgetter("run_id", "file_name")).values()
    ):
        (tmp_path / f"{file_index}.txt").write_bytes(
            "".join(f"{row['line_text']}\n" for row in rows).encode()
        )
    from_files_df = frontier.play_import_ids(spark, location, id_files=[tmp_path])
    assert_same_rows(
        collect_rows(from_files_df),
        collect_rows(frontier.play_import_ids(spark, location)),
    )
