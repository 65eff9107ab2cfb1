"""Parse lookup and privacy responses. A type mismatch in any entry invalidates the whole response."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.functions import keyed, sql, times
from shelfwatch.functions.keyed import (
    BIGINT,
    DOUBLE,
    QUOTED_BIGINT,
    REQUIRED_QUOTED_BIGINT,
    TIME,
)
from shelfwatch.functions.keyed import STRING_OR_EMPTY as TEXT
from shelfwatch.operators import documents, quarantine
from shelfwatch.operators.relational import with_derived_columns_once, latest

FETCH_ORDER = ("fetched_at", "response_id")

# Maps each app details column to (JSON key in a lookup entry, schema, default for null).
DETAIL_FIELDS = {
    "app_id": ("trackId", BIGINT, "0"),
    "bundle_id": ("bundleId", TEXT, None),
    "title": ("trackName", TEXT, None),
    "url": ("trackViewUrl", TEXT, None),
    "description": ("description", TEXT, None),
    "icon": ("artworkUrl512", TEXT, None),
    "genres": ("genres", [TEXT], None),
    "genre_ids": ("genreIds", [REQUIRED_QUOTED_BIGINT], "array()"),
    "primary_genre": ("primaryGenreName", TEXT, None),
    "primary_genre_id": ("primaryGenreId", BIGINT, "0"),
    "content_rating": ("contentAdvisoryRating", TEXT, None),
    "content_advisories": ("advisories", [TEXT], None),
    "languages": ("languageCodesISO2A", [TEXT], None),
    "size": ("fileSizeBytes", QUOTED_BIGINT, "0"),
    "required_os_version": ("minimumOsVersion", TEXT, None),
    "released": ("releaseDate", TIME, None),
    "updated": ("currentVersionReleaseDate", TIME, None),
    "release_notes": ("releaseNotes", TEXT, None),
    "version": ("version", TEXT, None),
    "price": ("price", DOUBLE, "0"),
    "currency": ("currency", TEXT, None),
    "developer_id": ("artistId", BIGINT, "0"),
    "developer": ("artistName", TEXT, None),
    "developer_url": ("artistViewUrl", TEXT, None),
    "developer_website": ("sellerUrl", TEXT, None),
    "score": ("averageUserRating", DOUBLE, "0"),
    "reviews": ("userRatingCount", BIGINT, "0"),
    "current_version_score": ("averageUserRatingForCurrentVersion", DOUBLE, None),
    "current_version_reviews": ("userRatingCountForCurrentVersion", BIGINT, "0"),
    "screenshots": ("screenshotUrls", [TEXT], None),
    "ipad_screenshots": ("ipadScreenshotUrls", [TEXT], None),
    "appletv_screenshots": ("appletvScreenshotUrls", [TEXT], None),
    "supported_devices": ("supportedDevices", [TEXT], None),
}
ICON_KEYS = ("artworkUrl512", "artworkUrl100", "artworkUrl60")

_LOOKUP_ENTRY = {
    key: schema for key, schema, _ in DETAIL_FIELDS.values()
} | dict.fromkeys(ICON_KEYS, TEXT)
_CATEGORIES = [{"identifier": TEXT, "dataTypes": [TEXT]}]
_LABEL = {
    "identifier": TEXT,
    "dataCategories": _CATEGORIES,
    "purposes": [{"identifier": TEXT, "dataCategories": _CATEGORIES}],
}

BODY_SHAPES = {
    "lookup": {"results": [_LOOKUP_ENTRY]},
    "privacy": {
        "data": [
            {
                "id": QUOTED_BIGINT,
                "attributes": {"privacyDetails": {"privacyTypes": [_LABEL]}},
            }
        ]
    },
}


def _detail_exprs(entry: str) -> dict[str, str]:
    values = keyed.read_fields(entry, _LOOKUP_ENTRY)
    columns = {
        name: values[key] if default is None else f"coalesce({values[key]}, {default})"
        for name, (key, _, default) in DETAIL_FIELDS.items()
    }
    icons = ", ".join(f"nullif({values[key]}, '')" for key in ICON_KEYS)
    return {**columns, "icon": f"coalesce({icons}, '')"}


def _label_level_expr(items: str, **field_builders: sql.Expression) -> str:
    """Build SQL that maps one level of the label tree to its stored field names. An empty level becomes null."""

    def build_node(item: str) -> str:
        fields = {name: builder(item) for name, builder in field_builders.items()}
        return sql.struct({"identifier": TEXT.read(f"{item}.identifier"), **fields})

    return f"IF(array_size({items}) > 0, {sql.transform(items, build_node)}, NULL)"


def _categories_expr(owner: str) -> str:
    return _label_level_expr(
        f"{owner}.dataCategories",
        data_types=lambda category: keyed.read(f"{category}.dataTypes", [TEXT]),
    )


def _privacy_exprs(entry: str) -> dict[str, str]:
    labels = _label_level_expr(
        f"{entry}.attributes.privacyDetails.privacyTypes",
        data_categories=_categories_expr,
        purposes=lambda label: _label_level_expr(
            f"{label}.purposes", data_categories=_categories_expr
        ),
    )
    return {
        "app_id": f"coalesce({QUOTED_BIGINT.read(f'{entry}.id')}, 0)",
        "privacy_nutrition_labels": labels,
    }


def _parsed_body_exprs(lookup: str, privacy: str) -> dict[str, str]:
    """Build column expressions from the parsed ``lookup`` and ``privacy`` bodies, at least one of which is null."""
    outcome = f"""CASE
        WHEN http_status IS NULL THEN 'network_error'
        WHEN http_status = 429 THEN 'rate_limited'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN {keyed.matches_schema(lookup, BODY_SHAPES["lookup"])} THEN 'ok'
        WHEN {keyed.matches_schema(privacy, BODY_SHAPES["privacy"])} THEN 'ok'
        ELSE 'invalid'
    END"""
    lookup_ids = sql.transform(
        f"{lookup}.results", lambda entry: _detail_exprs(entry)["app_id"]
    )
    privacy_ids = sql.transform(
        f"{privacy}.data", lambda entry: _privacy_exprs(entry)["app_id"]
    )
    return {
        "outcome": outcome,
        "entry_ids": f"coalesce({lookup_ids}, {privacy_ids}, array())",
        "details": sql.transform(
            f"{lookup}.results", lambda entry: sql.struct(_detail_exprs(entry))
        ),
        "labels": sql.transform(
            f"{privacy}.data", lambda entry: sql.struct(_privacy_exprs(entry))
        ),
    }


def decode(responses: DataFrame, *columns: str) -> DataFrame:
    """Add each response's ``outcome`` and the requested columns, which are valid only if the outcome is ``ok``.

    ``entry_ids`` holds the entries' app ids. ``details`` and ``labels`` hold the entries of lookup and privacy
    responses, respectively.
    """
    body_exprs = {
        kind: keyed.parse(
            f"IF(kind = '{kind}' AND http_status = 200, body, NULL)", schema
        )
        for kind, schema in BODY_SHAPES.items()
    }

    def select_columns(parsed: str) -> dict[str, str]:
        available_exprs = _parsed_body_exprs(f"{parsed}.lookup", f"{parsed}.privacy")
        return {name: available_exprs[name] for name in ("outcome", *columns)}

    return with_derived_columns_once(responses, sql.struct(body_exprs), select_columns)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with its outcome, retry flag and entry count.

    Rate-limited requests are retried only for the privacy service, as only it recovers from throttling.
    """
    return (
        decode(responses, "entry_ids")
        .selectExpr(
            "response_id",
            "batch_id",
            "kind",
            "outcome",
            "outcome = 'network_error' OR outcome = 'rate_limited' AND kind = 'privacy' AS retry",
            "IF(outcome = 'ok', array_size(entry_ids), NULL) AS entry_count",
        )
        .dropDuplicates(["response_id"])
    )


def entries(decoded: DataFrame, column: str) -> DataFrame:
    """Explode ``details`` or ``labels`` into one row per valid response and app, keeping the last duplicate."""
    exploded = decoded.filter("outcome = 'ok'").selectExpr(
        "response_id", f"posexplode({column}) AS (entry_no, entry)"
    )
    return latest(
        exploded.select("*", "entry.app_id"), ["response_id", "app_id"], ["entry_no"]
    ).select("response_id", "entry.*")


def build_quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Build quarantine rows for responses whose outcome is not ``ok``."""
    return quarantine.entries(
        decoded.filter("outcome <> 'ok'"),
        "apple",
        "kind",
        "array(outcome)",
        "body",
        app_id="NULL",
    )


def detect_label_changes(responses: DataFrame, scraped: DataFrame) -> DataFrame:
    """Return the privacy labels added or removed in each stored app's latest valid response.

    Only responses newer than the stored document are reported.
    """
    label_ids = sql.distinct("privacy_nutrition_labels.identifier")
    valid_responses = decode(responses.filter("kind = 'privacy'"), "labels").filter(
        "outcome = 'ok'"
    )
    fetched = (
        valid_responses.selectExpr(
            *FETCH_ORDER, "posexplode(labels) AS (entry_no, entry)"
        )
        .select(*FETCH_ORDER, "entry_no", "entry.*")
        .selectExpr("app_id", *FETCH_ORDER, "entry_no", f"{label_ids} AS fetched")
    )
    stored = documents.select_valid(
        scraped, "apple", "privacy_nutrition_labels"
    ).selectExpr("*", f"{label_ids} AS stored")
    diff_expr = "stack(2, 'added', array_except(fetched, stored), 'removed', array_except(stored, fetched))"
    return (
        stored.join(latest(fetched, ["app_id"], [*FETCH_ORDER, "entry_no"]), "app_id")
        .filter(f"{times.to_epoch_seconds('fetched_at')} > scraped_when")
        .selectExpr("app_id", "response_id", f"{diff_expr} AS (change, names)")
        .selectExpr(
            "app_id",
            "explode(array_remove(names, '')) AS label",
            "change",
            "response_id",
        )
    )
