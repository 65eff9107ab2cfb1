"""Import lists of app ids into the known-apps tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from shelfwatch.jobs import catalogue
from shelfwatch.operators import id_lists
from shelfwatch.operators.relational import aggregate
from shelfwatch.session import checkpoint
from shelfwatch.sources.id_files import read_id_files
from shelfwatch.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportResult:
    """The result of an import.

    ``total`` counts imported lines, including duplicates. ``failure`` is the first file and line that aborted a run.
    """

    files: DataFrame
    listed: DataFrame
    total: int
    failure: Row | None


def import_files(
    warehouse: Warehouse, store: str, paths: Sequence[str]
) -> ImportResult:
    """Import text files with one id per line as a single run, ordered by path."""
    return import_lines(warehouse, store, read_id_files(warehouse.spark, paths, store))


def import_lines(warehouse: Warehouse, store: str, lines: DataFrame) -> ImportResult:
    """Import a store's ``lines`` from any number of runs in a single commit."""
    file_report_df = checkpoint(id_lists.build_file_report(lines, store))
    listed_apps_df = id_lists.get_listed_apps(lines, file_report_df, store)
    warehouse.commit(catalogue.new_apps(warehouse, store, listed_apps_df))
    total, failure_count, first_failure = aggregate(
        file_report_df,
        [],
        total="coalesce(sum(imported), 0)",
        failures="count_if(state = 'failed')",
        failure="min(struct(run_id, file_name, first_bad_line)) FILTER (WHERE state = 'failed')",
    ).first()
    logger.info("imported %d %s ids", total, store)
    if first_failure:
        logger.info(
            "%d runs ended early, the first at line %d of %s",
            failure_count,
            first_failure.first_bad_line,
            first_failure.file_name,
        )
    return ImportResult(file_report_df, listed_apps_df, total, first_failure)
