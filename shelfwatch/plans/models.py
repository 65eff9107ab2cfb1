"""Queries that fit a model to the stored catalogue and apply it. Holdout evaluation metrics are logged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.models import demand, genres, linkage, profiles, recommender, tracking
from shelfwatch.sources.warehouse import Warehouse, replace

logger = logging.getLogger(__name__)

PRIVACY_PROFILES = "privacy_profiles"


def genre_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Predict a Play genre for every app in both stores from its title and description."""
    tables = Warehouse(spark, location)
    predictions_df = genres.classify(
        tables.scan("play_scraped"), tables.scan("apple_scraped")
    )
    logger.info("genre accuracy on the test rows: %s", genres.accuracy(predictions_df))
    return predictions_df


def tracking_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Predict the probability that each Apple app tracks its users, including apps without a privacy label."""
    predictions_df = tracking.classify(Warehouse(spark, location).scan("apple_scraped"))
    logger.info(
        "area under the ROC curve on the test rows: %s",
        tracking.area_under_roc(predictions_df),
    )
    return predictions_df


def privacy_profile_clusters(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Assign each Play app to one of five data collection clusters, and write the cluster sizes and centroids."""
    tables = Warehouse(spark, location).branch(output)
    result = profiles.cluster(tables.scan("play_scraped"))
    tables.commit({PRIVACY_PROFILES: replace(result.centres)})
    return result.apps


def install_demand_regression(spark: SparkSession, location: str) -> DataFrame:
    """Regress installs on price, advertising, in-app purchases and data collection."""
    return demand.fit(Warehouse(spark, location).scan("play_scraped"))


def similar_app_recommender(spark: SparkSession, location: str) -> DataFrame:
    """Recommend ten likely competitors for each Play app whose similar-apps list is empty."""
    return recommender.recommend(
        recommender.build_app_lists(Warehouse(spark, location).scan("play_scraped"))
    )


def cross_store_fuzzy_links(spark: SparkSession, location: str) -> DataFrame:
    """Fuzzy-match Play and Apple listings that are the same product but have different package ids."""
    tables = Warehouse(spark, location)
    result = linkage.link(tables.scan("play_scraped"), tables.scan("apple_scraped"))
    logger.info(
        "on held-out listings: precision %s, recall %s, false link rate %s",
        *result.quality.first(),
    )
    return result.links
