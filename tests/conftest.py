import os
from pathlib import Path

import pytest

from shelfwatch.session import build_session
from shelfwatch.sources.warehouse import Warehouse
from tests import builders, odd_rows

EDGE_CASE_DATASET = "odd_rows"
EMPTY_DATASET = "no_rows"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"check whole queries on this folder of TEST_DATA_DIR, on {EDGE_CASE_DATASET}[:SEED] or on {EMPTY_DATASET}; repeatable",
    )
    parser.addoption(
        "--micro-batches",
        type=int,
        default=4,
        help="how many to count the streams' writes over",
    )
    parser.addoption(
        "--data-dir",
        help="the folder of the sample tables, instead of the variable TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "location" in metafunc.fixturenames:
        metafunc.parametrize(
            "location",
            metafunc.config.getoption("--tables") or [EDGE_CASE_DATASET, "sf0.01"],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    directory = request.config.getoption("--data-dir") or os.environ.get(
        "TEST_DATA_DIR"
    )
    if not directory:
        pytest.fail(
            "set TEST_DATA_DIR or --data-dir to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(directory)


@pytest.fixture(scope="session")
def location(request, data_dir, tmp_path_factory):
    """Return the path of a dataset directory containing all twelve tables."""
    dataset, _, seed = request.param.partition(":")
    if dataset not in (EDGE_CASE_DATASET, EMPTY_DATASET):
        return str(data_dir / dataset)
    rows_by_table = (
        odd_rows.tables(int(seed or 7)) if dataset == EDGE_CASE_DATASET else {}
    )
    return builders.write_tables(tmp_path_factory.mktemp(dataset), **rows_by_table)


@pytest.fixture
def warehouse_of(spark, tmp_path):
    """Return a factory that builds a Warehouse from lists of rows. Unspecified tables are empty."""
    return lambda **tables: Warehouse(
        spark, builders.write_tables(tmp_path / "tables", **tables)
    )


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
