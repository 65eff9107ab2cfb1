"""Reports on the permissions requested by Play apps."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from shelfwatch.analytics import features
from shelfwatch.functions import sql
from shelfwatch.operators.documents import select_valid
from shelfwatch.operators.relational import aggregate
from shelfwatch.session import checkpoint

# Permission groups that have a data-safety category of the same name.
SENSITIVE_GROUPS = ("Location", "Contacts", "Calendar", "Photos", "Audio", "Messages")


def compute_permission_prevalence(play_scraped_df: DataFrame) -> DataFrame:
    """Compute the share of each genre's apps that request each permission, and its lift over the overall share."""
    apps_df = select_valid(play_scraped_df, "play", "genre_id", "permissions").filter(
        "genre_id IS NOT NULL"
    )
    permissions_df = apps_df.selectExpr(
        "genre_id",
        f"explode({sql.append_null(features.PERMISSION_TEXTS)}) AS permission",
    )
    counts_df = checkpoint(
        aggregate(permissions_df, permissions_df.columns, apps="count(*)")
    )
    genre_totals_df = counts_df.filter("permission IS NULL").selectExpr(
        "genre_id", "apps AS genre_apps"
    )
    return (
        counts_df.join(
            aggregate(counts_df, ["permission"], requesters="sum(apps)"), "permission"
        )
        .join(genre_totals_df, "genre_id")
        .withColumn("all_apps", genre_totals_df.selectExpr("sum(genre_apps)").scalar())
        .selectExpr(
            "genre_id",
            "permission",
            "apps",
            "apps / genre_apps AS share",
            "apps / genre_apps / (requesters / all_apps) AS lift",
        )
    )


def find_frequent_permission_sets(
    play_scraped_df: DataFrame, min_support: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Use FP-Growth to find the permission sets requested together by at least ``min_support`` of all apps."""
    baskets_df = checkpoint(
        select_valid(play_scraped_df, "play", "permissions").selectExpr(
            f"{features.PERMISSION_TEXTS} AS items"
        )
    )
    app_count = baskets_df.count()
    # The minimum count is ceil(support * app_count); subtract 0.5 so floating-point error cannot change it.
    adjusted_support = (
        (math.ceil(min_support * app_count) - 0.5) / app_count if app_count else 1.0
    )
    return (
        FPGrowth(minSupport=adjusted_support)
        .fit(baskets_df)
        .freqItemsets.selectExpr(
            "sort_array(items) AS permissions",
            "array_size(items) AS set_size",
            "freq AS apps",
            f"try_divide(freq, {app_count}) AS support",
        )
    )


def find_undeclared_access(
    play_scraped_df: DataFrame, groups: Sequence[str] = SENSITIVE_GROUPS
) -> DataFrame:
    """Find apps that request a sensitive permission group without declaring it in their data-safety section."""
    requested_groups = (
        f"array_intersect(permissions.group, array({sql.literals(groups)}))"
    )
    group_permissions = sql.keep(
        "permissions", lambda pair: f"{pair}.group = permission_group"
    )
    return (
        select_valid(
            play_scraped_df,
            "play",
            "data_safety",
            "permissions",
            "developer_id",
            "min_installs",
        )
        .filter("data_safety IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(array_except({requested_groups}, {features.DECLARED_CATEGORIES})) AS permission_group",
        )
        .selectExpr(
            "app_id",
            "permission_group",
            f"sort_array({sql.distinct(f'{group_permissions}.permission')}) AS permissions",
            "developer_id",
            "min_installs",
        )
    )
