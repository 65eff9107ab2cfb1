"""Tests for the daily incremental app exports. All app data is synthetic."""

from datetime import timedelta
from unittest import mock

import pytest

from shelfwatch.jobs import apple, exports, increments, play
from shelfwatch.operators import news
from shelfwatch.sources.outputs import OutputStagingArea
from shelfwatch.sources.warehouse import Warehouse
from tests import builders as build
from tests.support import (
    Stopped,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    collect_sorted_values,
)

DAYS = [build.START_TIME.date() + timedelta(offset) for offset in range(4)]


def make_play_response(day, app_id, title, minute=0):
    minute += 24 * 60 * day
    return build.play_response(
        minute,
        app_id,
        build.app_response_body(title=title) if title else build.response_body(""),
        minute,
    )


@pytest.fixture
def warehouse(warehouse_of):
    scraped_rows = build.scraped(
        {app_id: {"title": "Stored"} for app_id in ("a.kept", "a.changed", "a.gone")}
    )
    response_specs = [
        (0, "a.changed", "First", 1),
        (0, "a.gone", "Still there", 2),
        (1, "a.changed", "Second", 3),
    ]
    response_specs += [(1, "a.gone", None, 4), (2, "a.new", "New", 5)]
    return warehouse_of(
        play_scraped=scraped_rows,
        play_responses=[make_play_response(*spec) for spec in response_specs],
    )


@pytest.fixture
def publish(warehouse, tmp_path):
    def publish_days(*days, landed=None):
        landed = landed or warehouse.read("play_responses")
        return increments.publish_daily_increments(
            warehouse, "play", landed, tmp_path / "out", [DAYS[day] for day in days]
        )

    return publish_days


@pytest.fixture
def titles(spark, tmp_path):
    return lambda: dict(
        collect_sorted_values(
            increments.read_current_snapshot(spark, "play", tmp_path / "out"),
            "app_id",
            "title",
        )
    )


def test_publish_overwrites_only_its_day_partition_and_failure_leaves_output_unchanged(
    warehouse, publish, titles, tmp_path
):
    def list_output_files():
        return {
            file.relative_to(tmp_path / "out").parts
            for file in tmp_path.glob("out/play_*/**/*.parquet")
        }

    assert publish(3).isEmpty() and set(titles().values()) == {"Stored"}
    publish(0, 1)
    files_before = list_output_files()
    expected = {"a.kept": "Stored", "a.changed": "Second"}
    assert titles() == expected

    with pytest.raises(Exception, match="made-up failure"):
        publish(
            1,
            2,
            landed=warehouse.read("play_responses").filter(
                "raise_error('made-up failure') IS NULL"
            ),
        )
    assert list_output_files() == files_before and titles() == expected

    late_responses = [
        make_play_response(0, "a.changed", "Late", 9),
        make_play_response(0, "a.kept", "Late", 8),
    ]
    build.append_rows(tmp_path / "tables", "play_responses", late_responses)
    assert collect_sorted_values(publish(0).filter(f"day = '{DAYS[0]}'"), "title") == [
        "Late",
        "Late",
        "Still there",
    ]
    assert {parts[1] for parts in list_output_files() ^ files_before} == {
        f"day={DAYS[0]}"
    }
    assert titles() == expected | {"a.kept": "Late"}
    assert (
        "Exchange"
        not in get_executed_plan(
            increments.read_current_snapshot(warehouse.spark, "play", tmp_path / "out")
        ).split("FileScan")[0]
    )


def test_snapshot_is_unchanged_by_merge_or_by_republishing_a_merged_day(
    spark, publish, titles, tmp_path
):
    def put_in_place_or_fail(
        staging_area, output_name, original_put_in_place=OutputStagingArea.put_in_place
    ):
        if output_name == failing_output:
            raise Stopped
        original_put_in_place(staging_area, output_name)

    publish()
    expected = {"a.kept": "Stored", "a.changed": "Second", "a.new": "New"}
    for failing_output in ("play_export", "play_export_increments"):
        with pytest.raises(Stopped), mock.patch.object(
            OutputStagingArea, "put_in_place", put_in_place_or_fail
        ):
            increments.merge(spark, "play", tmp_path / "out", level=1)
        assert titles() == expected
    increments.merge(spark, "play", tmp_path / "out", level=1)
    assert not list(tmp_path.glob("out/play_export_increments/day=*"))
    assert (
        titles()
        == expected
        == dict(
            collect_sorted_values(
                spark.read.parquet(f"{tmp_path}/out/play_export"), "app_id", "title"
            )
        )
    )
    assert publish(0).count() == 2 and titles() == expected


def test_unexported_fields_are_validated_but_not_extracted(warehouse_of, configured):
    configured({"spark.sql.debug.maxToStringFields": "1000"})
    bodies = {
        "a.linked": build.app_response_body("a.one", "a.two", "a.one"),
        "a.alone": build.app_response_body(),
        "a.faulty": build.app_response_body(build.member("a.one", title=5)),
        "a.gone": build.response_body(""),
        "a.silent": None,
    }
    responses = [
        build.play_response(response_id, *response)
        for response_id, response in enumerate(bodies.items())
    ]
    warehouse = warehouse_of(play_responses=responses * 2)
    increments_df = news.daily(
        "play", warehouse.read("play_responses"), warehouse.read("play_scraped")
    )
    assert "score_text" not in get_executed_plan(increments_df)
    expected = {"a.linked": ["a.one", "a.two", "a.one"], "a.alone": [], "a.gone": None}
    assert (
        increments_df.count() == 3
        and dict(collect_sorted_values(increments_df, "app_id", "similar")) == expected
    )


@pytest.mark.parametrize("store, job", [("play", play), ("apple", apple)])
def test_base_plus_increments_matches_full_export_after_refresh(
    spark, data_dir, tmp_path, store, job
):
    warehouse_branch = Warehouse(spark, str(data_dir / "sf0.001")).branch()
    responses_df = warehouse_branch.read(f"{store}_responses")
    export = getattr(exports, f"export_{store}_apps")
    days = sorted(set(collect_sorted_values(responses_df, "date(fetched_at)")))
    export(warehouse_branch, tmp_path / "daily", level=1)
    for day_subset in (days[1::2], days[::2]):
        increments_df = increments.publish_daily_increments(
            warehouse_branch, store, responses_df, tmp_path / "daily", day_subset
        )
    assert set(collect_sorted_values(increments_df, "action")) == {"upsert", "delete"}
    job.refresh(warehouse_branch, responses_df)
    full_export_df = export(warehouse_branch, tmp_path / "whole", level=1)
    snapshot_df = increments.read_current_snapshot(spark, store, tmp_path / "daily")
    assert snapshot_df.schema == full_export_df.schema
    assert_same_rows(collect_rows(snapshot_df), collect_rows(full_export_df))
