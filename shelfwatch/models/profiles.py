"""K-means clustering of Play apps into data collection profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from shelfwatch.analytics import features
from shelfwatch.functions import sql
from shelfwatch.operators.documents import select_valid
from shelfwatch.operators.relational import aggregate, salted_join
from shelfwatch.sources.staging import stage

HASH_BUCKETS = 2**12


@dataclass(frozen=True)
class Profiles:
    """Clustering result. ``apps`` holds each app's profile. ``centres`` holds each profile's ``size`` and centroid:
    one row per category with a ``mean`` above 0, plus one row with a null category so that every profile is present.
    """

    apps: DataFrame
    centres: DataFrame


def _assign_clusters(patterns: DataFrame, count: int, num_runs: int) -> DataFrame:
    if patterns.count() <= count:
        return patterns.selectExpr(
            "*", "row_number() OVER (ORDER BY categories) - 1 AS profile"
        )
    hasher = HashingTF(
        inputCol="categories",
        outputCol="features",
        numFeatures=HASH_BUCKETS,
        binary=True,
    )
    vectors = hasher.transform(patterns)
    estimators = (
        KMeans(k=count, weightCol="apps", predictionCol="profile", seed=seed)
        for seed in range(num_runs)
    )
    best_model = min(
        (estimator.fit(vectors) for estimator in estimators),
        key=lambda model: model.summary.trainingCost,
    )
    return stage(best_model.transform(vectors).drop("features"))


def _compute_squared_distances(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each pattern's squared distance: its centroid's squared norm plus 1 - 2 * mean per category it has."""
    join_key = "struct(profile, category) AS cell"
    term = "coalesce(1 - 2 * mean, sum(mean * mean) OVER (PARTITION BY profile), 0) AS term"
    terms = salted_join(
        members.selectExpr("*", join_key),
        centroids.selectExpr(join_key, term),
        ["cell"],
        "categories",
    )
    return aggregate(
        terms, ["categories", "profile"], distance="greatest(sum(term), 0)"
    )


def cluster(play_scraped: DataFrame, count: int = 5, num_runs: int = 2) -> Profiles:
    """Cluster the apps that have a data-safety section by the data categories they collect.

    Most apps share a few patterns, so k-means runs on the distinct patterns, weighted by app count, and the best
    of ``num_runs`` initializations is kept. ``distance`` is the exact squared distance to the profile's centroid.
    """
    with_data_safety = select_valid(play_scraped, "play", "data_safety").filter(
        "data_safety IS NOT NULL"
    )
    apps = stage(
        with_data_safety.selectExpr(
            "app_id", f"sort_array({features.COLLECTED_CATEGORIES}) AS categories"
        )
    )
    patterns = stage(
        aggregate(apps, ["categories"], apps="count(*)").sortWithinPartitions(
            "categories"
        )
    )
    assignments = _assign_clusters(patterns, count, num_runs)
    members = assignments.selectExpr(
        "*", f"explode({sql.append_null('categories')}) AS category"
    )
    centroids = stage(
        aggregate(members, ["profile", "category"], apps="sum(apps)")
        .selectExpr(
            "profile",
            "category",
            "apps",
            "max(apps) OVER (PARTITION BY profile) AS size",
        )
        .selectExpr(
            "profile",
            "size",
            "category",
            "IF(category IS NULL, NULL, apps / size) AS mean",
        )
    )
    app_profiles = salted_join(
        apps, _compute_squared_distances(members, centroids), ["categories"], "app_id"
    )
    columns = (
        "app_id",
        "array_size(categories) AS category_count",
        "profile",
        "distance",
    )
    return Profiles(app_profiles.selectExpr(*columns), centroids)
