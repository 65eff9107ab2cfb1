"""Queries that report on the stored catalogue: privacy, permissions, markets and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analytics import market, permissions, pricing, privacy
from shelfwatch.sources.warehouse import Warehouse


def _scan_play_apps(spark: SparkSession, location: str) -> DataFrame:
    return Warehouse(spark, location).scan("play_scraped")


def _scan_apple_apps(spark: SparkSession, location: str) -> DataFrame:
    return Warehouse(spark, location).scan("apple_scraped")


def _scan_both_stores(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame]:
    tables = Warehouse(spark, location)
    return tables.scan("play_scraped"), tables.scan("apple_scraped")


def play_safety_disclosures(spark: SparkSession, location: str) -> DataFrame:
    """Return each Play app's declared data types and whether each is collected, shared and optional."""
    return privacy.safety_disclosures(_scan_play_apps(spark, location))


def play_purpose_prevalence(spark: SparkSession, location: str) -> DataFrame:
    """Count the Play apps that collect or share data, per data category and purpose."""
    return privacy.purpose_prevalence(_scan_play_apps(spark, location))


def play_privacy_by_business_model(spark: SparkSession, location: str) -> DataFrame:
    """Compare data collection and sharing across free, paid, ad-funded and in-app-purchase apps."""
    return privacy.by_business_model(_scan_play_apps(spark, location))


def play_private_alternatives(spark: SparkSession, location: str) -> DataFrame:
    """For each Play app, return the similar app that collects the least data and the cost of switching."""
    return privacy.private_alternatives(_scan_play_apps(spark, location))


def apple_privacy_disclosures(spark: SparkSession, location: str) -> DataFrame:
    """Flatten Apple's four-level nested privacy labels into rows."""
    return privacy.label_disclosures(_scan_apple_apps(spark, location))


def apple_tracking_by_genre(spark: SparkSession, location: str) -> DataFrame:
    """Summarize tracking and data collection for free and paid Apple apps per genre."""
    return privacy.tracking_by_genre(_scan_apple_apps(spark, location))


def cross_store_privacy_agreement(spark: SparkSession, location: str) -> DataFrame:
    """Check whether apps sold in both stores declare the same data categories in each."""
    return privacy.cross_store_agreement(*_scan_both_stores(spark, location))


def play_permission_prevalence(spark: SparkSession, location: str) -> DataFrame:
    """Compare each permission's prevalence per genre with its store-wide prevalence."""
    return permissions.compute_permission_prevalence(_scan_play_apps(spark, location))


def play_permission_itemsets(spark: SparkSession, location: str) -> DataFrame:
    """Find frequent itemsets of requested permissions, with a minimum support of 5%."""
    return permissions.find_frequent_permission_sets(_scan_play_apps(spark, location))


def play_undeclared_access(spark: SparkSession, location: str) -> DataFrame:
    """Find apps that request a sensitive permission group without declaring its data category."""
    return permissions.find_undeclared_access(_scan_play_apps(spark, location))


def cross_store_matches(spark: SparkSession, location: str) -> DataFrame:
    """Match apps across both stores on package id, with their prices and scores side by side."""
    return market.cross_store_matches(*_scan_both_stores(spark, location))


def developer_portfolios(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each developer's apps per store."""
    return market.developer_portfolios(*_scan_both_stores(spark, location))


def genre_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Measure the concentration of installs among developers in each Play genre."""
    return market.genre_concentration(_scan_play_apps(spark, location))


def genre_top_apps(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten Play apps by installs in each genre, with their rating profile."""
    return market.genre_top_apps(_scan_play_apps(spark, location))


def catalogue_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up the catalogue size by store, genre and release year, with subtotals."""
    return market.catalogue_rollup(*_scan_both_stores(spark, location))


def approx_size_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute approximate quantiles of Apple download sizes per genre."""
    return market.compute_size_quantiles(_scan_apple_apps(spark, location))


def country_price_levels(spark: SparkSession, location: str) -> DataFrame:
    """Compute price levels and discounts per country relative to the home price."""
    return pricing.compute_country_price_levels(
        Warehouse(spark, location).read("play_prices")
    )


def price_country_pivot(spark: SparkSession, location: str) -> DataFrame:
    """Pivot each paid app's prices by country and list the countries where it is not sold."""
    tables = Warehouse(spark, location)
    return pricing.pivot_prices_by_country(
        tables.scan("play_scraped"), tables.read("play_prices")
    )
