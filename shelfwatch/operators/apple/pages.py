"""Parsers for landed HTML pages: app and pagination links from listings, and settings from config pages."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfwatch.functions import keyed, markup, sql, urls
from shelfwatch.functions.text import decimal_integer
from shelfwatch.operators.relational import with_columns_once
from shelfwatch.settings import APPLE_STOREFRONT

# CSS class of the next-page link, and the location of the API token in a config page.
NEXT_LINK_CLASS = "paginate-more"
CONFIG_META_NAME = "web-experience-app/config/environment"
TOKEN_PATH = ("MEDIA_API", "token")

FETCH_ORDER = ("fetched_at", "page_id")
IS_DELIVERED = "http_status = 200 AND body IS NOT NULL"


def parse_listings(pages: DataFrame, storefront: str = APPLE_STOREFRONT) -> DataFrame:
    """Parse each listing page into its ``page_no``, ``next_url``, linked ``app_ids`` and a ``usable`` flag."""
    app_link_pattern = sql.literal(
        rf"\A{re.escape(storefront)}/app/[^{markup.SPACE}]+/id([0-9]++)\z"
    )
    tags = markup.start_tags(f"IF({IS_DELIVERED}, body, NULL)", "a")
    anchors = sql.transform(tags, lambda tag: markup.attributes(tag, "href", "class"))
    is_next_link = sql.transform(
        "anchors",
        lambda anchor: f"{anchor}.href <> '' AND {anchor}.class = '{NEXT_LINK_CLASS}'",
    )

    def extract_app_id(anchor: str, index: str) -> str:
        return f"IF({index} = next_index, '', regexp_extract({anchor}.href, {app_link_pattern}, 1))"

    with_anchors = with_columns_once(pages.filter("kind = 'listing'"), anchors=anchors)
    parsed = with_columns_once(
        with_columns_once(
            with_anchors,
            next_index=f"CAST(array_position({is_next_link}, true) AS INT) - 1",
        ),
        app_ids=f"try_cast(array_remove(transform(anchors, {sql.lambda_expr(extract_app_id, 2)}), '') AS ARRAY<BIGINT>)",
        page_no=decimal_integer(urls.query_parameter("url", "page")),
    )
    has_required_fields = " AND ".join(
        f"{column} IS NOT NULL" for column in ("genre", "letter", "page_no", "app_ids")
    )
    return parsed.selectExpr(
        "page_id",
        "fetched_at",
        "genre",
        "letter",
        "page_no",
        "get(anchors, next_index).href AS next_url",
        "app_ids",
        f"{has_required_fields} AND {sql.every('app_ids', lambda app_id: f'{app_id} IS NOT NULL')} AS usable",
    )


def get_usable_listings(
    pages: DataFrame, storefront: str = APPLE_STOREFRONT
) -> DataFrame:
    """Return the successfully fetched listings that have a genre, letter and page number, and no overflowing app id."""
    return (
        parse_listings(pages.filter(IS_DELIVERED), storefront)
        .filter("usable")
        .drop("usable")
    )


def explode_app_links(usable_listings: DataFrame) -> DataFrame:
    """Return one row per app link of each fetch, numbered in page order."""
    return (
        usable_listings.dropDuplicates(["page_id"])
        .selectExpr(
            "page_id", "genre", "letter", "posexplode(app_ids) AS (link_no, app_id)"
        )
        .select("page_id", "link_no", "genre", "letter", "app_id")
    )


def get_next_pages(pages: DataFrame) -> DataFrame:
    """Return each successfully fetched listing's page number and next page: ``page_no + 1``, whatever the link's URL."""
    return (
        parse_listings(pages.filter(IS_DELIVERED))
        .selectExpr(
            "page_id",
            "page_no",
            "next_url",
            "IF(next_url IS NULL, NULL, try_add(page_no, 1)) AS next_page_no",
        )
        .dropDuplicates(["page_id"])
    )


def extract_config_setting(
    pages: DataFrame,
    meta_name: str = CONFIG_META_NAME,
    path: Sequence[str] = TOKEN_PATH,
) -> DataFrame:
    """Extract the string at ``path`` from a meta tag's URL-encoded JSON into a column named after the last key."""
    schema: keyed.Shape = keyed.STRING_OR_EMPTY
    for key in reversed(path):
        schema = {key: schema}
    tags = sql.keep(
        markup.start_tags("body", "meta"),
        lambda tag: markup.has_attribute(tag, "content"),
    )
    config_tag = sql.first(
        sql.transform(tags, lambda tag: markup.attributes(tag, "name", "content")),
        lambda meta: f"{meta}.name = {sql.literal(meta_name)}",
    )
    contents = with_columns_once(
        pages.filter("kind = 'config' AND body IS NOT NULL"),
        content=f"{config_tag}.content",
    )
    configs = with_columns_once(
        contents, config=keyed.parse(urls.percent_decode("content"), schema)
    )
    outcome = f"""CASE
        WHEN content IS NULL THEN 'no_tag'
        WHEN {urls.has_invalid_percent_escape("content")} THEN 'bad_encoding'
        WHEN {keyed.matches_schema("config", schema)} THEN 'ok'
        ELSE 'bad_json'
    END"""
    setting = keyed.STRING_OR_EMPTY.read(
        ".".join(f"`{key}`" for key in ("config", *path))
    )
    return (
        configs.selectExpr("*", f"{outcome} AS outcome")
        .selectExpr(
            "page_id", "outcome", f"IF(outcome = 'ok', {setting}, NULL) AS `{path[-1]}`"
        )
        .dropDuplicates(["page_id"])
    )
