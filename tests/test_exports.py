"""Tests that read exports as downstream consumers do, as plain Parquet directories. The apps are synthetic."""

import random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from shelfwatch.errors import DataQualityError
from shelfwatch.jobs import exports
from shelfwatch.plans.play_extraction import play_document_assemble
from shelfwatch.sources.outputs import replacing
from shelfwatch.sources.warehouse import Warehouse
from tests import builders as build
from tests.support import collect_sorted_values

HOME = {"country": "us", "language": "en"}
ABROAD = {"country": "de", "language": "de"}


@pytest.fixture
def published(spark, tmp_path):
    """Return a function that reads one column of an output directory and asserts that Spark and Arrow agree."""

    def read_column(name, column="app_id"):
        values = sorted(pq.read_table(tmp_path / "out" / name)[column].to_pylist())
        assert (
            collect_sorted_values(
                spark.read.parquet(str(tmp_path / "out" / name)), column
            )
            == values
        )
        return values

    return read_column


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def test_exports_apps_as_zstd_and_quarantines_invalid_records(
    warehouse_of, tmp_path, published
):
    docs = {
        "a.linked": build.build_similar_apps_fields("a.alone", unknown=1),
        "a.alone": {"similar": []},
        "a.bad": {"ratings": "5"},
    }
    warehouse = warehouse_of(
        play_scraped=build.scraped(docs), apple_scraped=build.scraped({1: {}})
    )
    output_dir = tmp_path / "out"
    exported_df = exports.export_play_apps(warehouse, output_dir)
    assert collect_sorted_values(exported_df, "app_id", "similar") == [
        ("a.alone", []),
        ("a.linked", ["a.alone"]),
    ]
    metadata = max(
        map(pq.read_metadata, list_parquet_files(output_dir / "play_export")),
        key=lambda meta: meta.num_rows,
    )
    assert (
        len(metadata.schema.to_arrow_schema()),
        metadata.row_group(0).column(0).compression,
    ) == (48, "ZSTD")

    exports.export_play_apps(warehouse, output_dir, require_similar=True, level=1)
    assert published("play_export") == ["a.linked"]
    assert published("_quarantine/play_export") == ["a.bad"]
    assert published("_quarantine/play_export", "errors") == [["wrong_type"]]
    assert (
        len(
            exports.export_apple_apps(
                warehouse, output_dir, strict=True, level=1
            ).columns
        )
        == 30
    )
    with pytest.raises(DataQualityError, match="a.bad"):
        exports.export_play_apps(warehouse, output_dir, strict=True)
    assert published("play_export") == ["a.linked"]


def test_export_and_quarantine_share_single_document_scan(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(
        play_scraped=build.scraped({"a.good": {}, "a.cut": "{", "a.bad": {"title": 5}})
    )
    documents_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda doc: documents_read.add(1) or doc).asNondeterministic()
    instrumented_df = warehouse.scan("play_scraped").withColumn(
        "doc", counting_udf("doc")
    )
    with mock.patch.object(warehouse, "scan", return_value=instrumented_df):
        assert (
            exports.export_play_apps_by_market(
                warehouse, tmp_path / "out", level=1
            ).count()
            == 1
        )
    assert documents_read.value == 3


@pytest.mark.parametrize("store", ["play", "apple"])
def test_export_is_balanced_across_cores_regardless_of_input_partitioning(
    warehouse_of, tmp_path, monkeypatch, store
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    docs = {f"a.n{number}" if store == "play" else number: {} for number in range(4000)}
    export = getattr(exports, f"export_{store}_apps")
    export(
        warehouse_of(**{f"{store}_scraped": build.scraped(docs)}),
        tmp_path / "out",
        level=1,
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(tmp_path / "out" / f"{store}_export")
    ]
    assert (len(row_counts), sum(row_counts)) == (4, 4000) and max(row_counts) < 1200


def test_compression_level_is_passed_to_writer(warehouse_of, tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    prices = [
        (1, " ".join(rng.choices(words, k=30)), "us", "USD", 1.0, None)
        for _ in range(1000)
    ]
    exported_df = exports.export_play_prices(
        warehouse_of(play_prices=prices), tmp_path / "out"
    )
    exported_df.write.parquet(str(tmp_path / "plain"), compression="zstd")
    export_bytes, default_bytes = (
        sum(file.stat().st_size for file in list_parquet_files(tmp_path / name))
        for name in ("out", "plain")
    )
    assert export_bytes < 0.95 * default_bytes


def test_only_low_cardinality_text_columns_are_dictionary_encoded(
    warehouse_of, tmp_path
):
    doc = {
        "description": "Tides",
        "permissions": [{"group": "Other", "permission": "go online"}],
    }
    docs = {f"a.n{number}": doc for number in range(100)}
    exports.export_play_apps(
        warehouse_of(play_scraped=build.scraped(docs)), tmp_path / "out", level=1
    )
    (file,) = list_parquet_files(tmp_path / "out" / "play_export")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    dictionary_columns = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert dictionary_columns == {
        "permissions.list.element.group",
        "permissions.list.element.permission",
    }
    assert pq.read_table(file, columns=list(doc)).to_pylist() == [doc] * 100


def test_overwrites_only_selected_market_partitions(
    spark, warehouse_of, tmp_path, published, monkeypatch
):
    monkeypatch.setattr(exports, "APPS_PER_FILE", 1)
    export_dir = tmp_path / "out" / "play_export_by_market"
    path_unsafe_market = {"country": "../x=1", "language": "%"}
    us_apps = dict.fromkeys((f"a.us{number}" for number in range(8)), HOME)
    warehouse = warehouse_of(
        play_scraped=build.scraped(
            {**us_apps, "a.de": ABROAD, "a.odd": path_unsafe_market}
        )
    )
    exports.export_play_apps_by_market(warehouse, tmp_path / "out", level=1)
    us_files = list_parquet_files(export_dir / "country=us" / "language=en")
    assert (
        len(us_files) > 1 and len(list_parquet_files(export_dir)) == len(us_files) + 2
    )

    updated_location = build.write_tables(
        tmp_path / "later", play_scraped=build.scraped({"b.us": HOME, "b.de": ABROAD})
    )
    selected_markets = [("de", "de"), ("../x=1", "%"), ("no", "such")]
    updated_df = exports.export_play_apps_by_market(
        Warehouse(spark, updated_location), tmp_path / "out", selected_markets, level=1
    )
    assert (
        published("play_export_by_market")
        == collect_sorted_values(updated_df, "app_id")
        == [*us_apps, "b.de"]
    )
    assert list_parquet_files(export_dir / "country=us") == us_files


def test_skewed_market_is_split_across_all_cores(warehouse_of, tmp_path, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    docs = {f"a.n{number}": HOME if number % 20 else ABROAD for number in range(4000)}
    exports.export_play_apps_by_market(
        warehouse_of(play_scraped=build.scraped(docs)), tmp_path / "out", level=1
    )
    us_row_counts, de_row_counts = (
        [
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(
                tmp_path / "out" / "play_export_by_market" / partition
            )
        ]
        for partition in ("country=us", "country=de")
    )
    assert (len(us_row_counts), sum(us_row_counts), de_row_counts) == (
        4,
        3800,
        [200],
    ) and max(us_row_counts) < 1200


def test_price_export_keeps_schema_when_empty_and_is_overwritten_on_rerun(
    warehouse_of, tmp_path, published
):
    warehouse = warehouse_of()
    output_dir = tmp_path / "out"
    exports.export_play_prices(warehouse, output_dir)
    columns = [
        "scraped_when",
        "app_id",
        "country",
        "currency",
        "price",
        "original_price",
    ]
    assert pq.read_table(output_dir / "play_price_export").column_names == columns
    build.append_rows(
        tmp_path / "tables", "play_prices", [(60, "a.b", "GB", "", -1.0, None)]
    )
    for _ in range(2):
        exported_df = exports.export_play_prices(warehouse, output_dir)
        assert collect_sorted_values(exported_df, "string(scraped_when)") == [
            "1970-01-01 00:01:00"
        ]
    build.append_rows(
        tmp_path / "tables", "play_prices", [(60, "a.c", "gb", None, 1.0, None)]
    )
    with pytest.raises(DataQualityError, match="a.c"):
        exports.export_play_prices(warehouse, output_dir)
    assert (
        published("play_price_export")
        == pq.read_table(output_dir)["app_id"].to_pylist()
        == ["a.b"]
    )


def test_failed_write_preserves_output_and_overwrite_keeps_backup(
    spark, tmp_path, published
):
    def write(value_expr):
        with replacing(spark, tmp_path / "out", "result") as staging_path:
            spark.range(1).selectExpr(f"{value_expr} AS app_id").write.parquet(
                staging_path
            )

    write("'first'")
    with pytest.raises(Exception, match="made-up failure"):
        write("string(raise_error('made-up failure'))")
    assert published("result") == ["first"]
    write("'second'")
    (backup_dir,) = (tmp_path / "out" / "_replaced").iterdir()
    assert (published("result"), published(backup_dir / "result")) == (
        ["second"],
        ["first"],
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "result",
        "_replaced",
    }


def test_assembled_documents_are_overwritten_on_rerun(spark, warehouse_of, tmp_path):
    location = warehouse_of(
        play_responses=[build.play_response(1, "a.a", build.app_response_body())]
    ).location
    for _ in range(2):
        docs_df = play_document_assemble(spark, location, str(tmp_path / "out"))
    assert collect_sorted_values(
        spark.read.text(str(tmp_path / "out" / "play_documents")), "value"
    ) == collect_sorted_values(docs_df, "doc")
