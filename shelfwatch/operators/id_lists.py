"""App ID list imports. Play skips invalid lines; for Apple, an invalid line rolls back its file and aborts the run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.functions.text import decimal_integer, is_android_id, trim_whitespace
from shelfwatch.operators.relational import aggregate, with_columns_once, salted_join


def _with_app_ids(lines: DataFrame, store: str) -> DataFrame:
    """Filter lines to one store and add the parsed ``app_id``, which is null for invalid lines."""
    app_id = (
        f"IF({is_android_id('text')}, text, NULL)"
        if store == "play"
        else decimal_integer("text")
    )
    trimmed_lines = lines.filter(f"store = '{store}'").selectExpr(
        "*", f"{trim_whitespace('line_text')} AS text"
    )
    return with_columns_once(trimmed_lines, app_id=app_id)


def get_valid_lines(lines: DataFrame, store: str) -> DataFrame:
    """Return a store's lines that are valid IDs after trimming, with the parsed ``app_id``."""
    return _with_app_ids(lines, store).filter("app_id IS NOT NULL")


def build_file_report(lines: DataFrame, store: str) -> DataFrame:
    """Report each file's invalid lines, state (committed, failed or skipped) and running import total for its run."""
    file_stats = aggregate(
        _with_app_ids(lines, store),
        ["store", "run_id", "file_name"],
        line_count="count(*)",
        bad_lines="count_if(app_id IS NULL)",
        first_bad_line="min(line_no) FILTER (WHERE app_id IS NULL)",
    )
    run_window = "OVER (PARTITION BY run_id ORDER BY file_name)"
    fail_fast_state = f"CASE sum(bad_lines) {run_window} WHEN 0 THEN 'committed' WHEN bad_lines THEN 'failed' ELSE 'skipped' END"
    state = fail_fast_state if store == "apple" else "'committed'"
    return (
        file_stats.selectExpr("*", f"{state} AS state")
        .selectExpr(
            "*", "IF(state = 'committed', line_count - bad_lines, 0) AS imported"
        )
        .selectExpr("*", f"sum(imported) {run_window} AS running_total")
    )


def get_listed_apps(lines: DataFrame, file_report: DataFrame, store: str) -> DataFrame:
    """Return each app ID and its ``times_listed`` count across files that ``build_file_report`` marks as committed."""
    valid_lines = get_valid_lines(lines, store)
    if store == "apple":
        failed_files = file_report.filter("state = 'failed'").selectExpr(
            "run_id", "file_name AS failed_file"
        )
        valid_lines = salted_join(
            valid_lines, failed_files, ["run_id"], "line_no", "left"
        ).filter("failed_file IS NULL OR file_name < failed_file")
    return aggregate(valid_lines, ["app_id"], times_listed="count(*)")
