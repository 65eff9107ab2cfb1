"""Schemas of the landing and catalogue tables. Every read uses an explicit schema rather than schema inference."""

_FETCH_COLUMNS_DDL = "fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"

# Landing tables written by the fetchers. A fetch may be delivered twice, producing exact duplicate rows.
LANDING_SCHEMAS = {
    "id_lists": "run_id BIGINT, store STRING, file_name STRING, line_no BIGINT, line_text STRING",
    "play_responses": f"response_id BIGINT, app_id STRING, kind STRING, country STRING, lang STRING, {_FETCH_COLUMNS_DDL}",
    "apple_responses": f"response_id BIGINT, batch_id BIGINT, kind STRING, app_ids ARRAY<BIGINT>, {_FETCH_COLUMNS_DDL}",
    "apple_pages": f"page_id BIGINT, kind STRING, genre BIGINT, letter STRING, url STRING, {_FETCH_COLUMNS_DDL}",
}

# Catalogue tables. scraped_when is in epoch seconds; page_reached is the next page to read, or null when finished.
CATALOGUE_SCHEMAS = {
    "play_apps": "app_id STRING",
    "play_scraped": "scrape_id BIGINT, app_id STRING, scraped_when BIGINT, doc STRING",
    "play_not_found": "not_found_id BIGINT, app_id STRING, scraped_when BIGINT",
    "play_prices": (
        "scraped_when BIGINT, app_id STRING, country STRING, currency STRING, price DOUBLE, original_price DOUBLE"
    ),
    "apple_apps": "app_id BIGINT",
    "apple_scraped": "scrape_id BIGINT, app_id BIGINT, scraped_when BIGINT, doc STRING",
    "apple_not_found": "not_found_id BIGINT, app_id BIGINT, scraped_when BIGINT",
    "spider_progress": "genre BIGINT, letter STRING, page_reached BIGINT",
}

SCHEMAS = {**LANDING_SCHEMAS, **CATALOGUE_SCHEMAS}

# Surrogate key column of each table that has one.
ROW_ID_COLUMNS = {
    "play_scraped": "scrape_id",
    "play_scraped_amendments": "scrape_id",
    "play_not_found": "not_found_id",
    "play_not_found_amendments": "not_found_id",
    "apple_scraped": "scrape_id",
    "apple_not_found": "not_found_id",
}

# Narrow tables, which are cheap to bucket from their first batch. Other tables are bucketed on compaction.
ALWAYS_BUCKETED = (
    "play_apps",
    "apple_apps",
    "play_settled",
    "play_current_prices",
    "app_discoveries",
)

# Lookup or merge keys of each table. Bucketing by them avoids shuffling stored rows in those operations.
BUCKET_KEYS = {
    **dict.fromkeys(ALWAYS_BUCKETED, ("app_id",)),
    **dict.fromkeys(
        ("play_scraped", "play_not_found", "apple_scraped", "apple_not_found"),
        ("app_id",),
    ),
    "play_prices": ("app_id", "country"),
    "play_failed_fetches": ("response_id",),
    "apple_reconciled": ("batch_id",),
    "quarantine": ("store", "stage", "source_id"),
}


def columns(table: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[table].split(", ")]
