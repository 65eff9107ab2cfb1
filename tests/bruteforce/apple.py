"""Reference implementations of the queries over Apple responses and pages, and the streams that read both stores."""

import re
import string
from collections import Counter
from datetime import datetime
from html.parser import HTMLParser
from itertools import groupby
from urllib.parse import parse_qsl, unquote_plus, urlsplit

from tests.bruteforce import catalogue, play
from tests.bruteforce.common import (
    WHITE_SPACE,
    parse_decimal_integer,
    fetches,
    fields,
    from_epoch_seconds,
    group_by,
    ids,
    load_json,
    pick,
    to_epoch_seconds,
    conform_to_schema,
)

# (JSON key, column name, data type, default for null) for each lookup field, grouped below by type and default.
LOOKUP_FIELDS = [
    (key, name, dtype, default)
    for dtype, default, mappings in [
        (
            64,
            0,
            "trackId=app_id primaryGenreId=primary_genre_id artistId=developer_id userRatingCount=reviews",
        ),
        (64, 0, "userRatingCountForCurrentVersion=current_version_reviews"),
        (float, 0.0, "price=price averageUserRating=score"),
        (float, None, "averageUserRatingForCurrentVersion=current_version_score"),
        (datetime, None, "releaseDate=released currentVersionReleaseDate=updated"),
        (
            str,
            "",
            "bundleId=bundle_id trackName=title trackViewUrl=url description=description version=version",
        ),
        (
            str,
            "",
            "primaryGenreName=primary_genre contentAdvisoryRating=content_rating releaseNotes=release_notes",
        ),
        (
            str,
            "",
            "minimumOsVersion=required_os_version currency=currency artistName=developer artworkUrl512=icon",
        ),
        (
            str,
            "",
            "artistViewUrl=developer_url sellerUrl=developer_website artworkUrl100=medium artworkUrl60=small",
        ),
        (
            [str],
            None,
            "genres=genres advisories=content_advisories languageCodesISO2A=languages",
        ),
        ([str], None, "screenshotUrls=screenshots ipadScreenshotUrls=ipad_screenshots"),
        (
            [str],
            None,
            "appletvScreenshotUrls=appletv_screenshots supportedDevices=supported_devices",
        ),
        ("quoted", 0, "fileSizeBytes=size"),
        (["quoted"], [], "genreIds=genre_ids"),
    ]
    for key, name in (mapping.split("=") for mapping in mappings.split())
]
PRIVACY_CATEGORIES_SCHEMA = {
    "identifier": str,
    "dataCategories": [{"identifier": str, "dataTypes": [str]}],
}
PRIVACY_SCHEMA = {
    "data": [
        {
            "id": "quoted",
            "attributes": {
                "privacyDetails": {
                    "privacyTypes": [
                        PRIVACY_CATEGORIES_SCHEMA
                        | {"purposes": [PRIVACY_CATEGORIES_SCHEMA]}
                    ]
                }
            },
        }
    ],
}
APP_LINK_PATTERN = re.compile(
    r"https://apps\.example\.com/us/app/[^\t\n\f\r ]+/id([0-9]+)"
)
GENRES = {*range(6000, 6025), *range(7001, 7020), *range(13001, 13031)} - {
    6019,
    7010,
    13016,
    13022,
}


def texts(items):
    return items and [item or "" for item in items]


def parse_lookup_entry(entry):
    if None in (entry.get("genreIds") or []):
        raise ValueError(entry)
    record = {
        name: (
            default
            if entry.get(key) is None
            else texts(entry[key]) if dtype == [str] else entry[key]
        )
        for key, name, dtype, default in LOOKUP_FIELDS
    }
    icons = record["icon"], record.pop("medium"), record.pop("small")
    return record | {"icon": next(filter(None, icons), "")}


def level(items, *parts):
    parsers = {
        "data_types": lambda item: texts(item.get("dataTypes")),
        "data_categories": lambda item: level(item.get("dataCategories"), "data_types"),
        "purposes": lambda item: level(item.get("purposes"), "data_categories"),
    }
    nodes = [item or {} for item in items or []]
    return [
        {"identifier": node.get("identifier") or ""}
        | {part: parsers[part](node) for part in parts}
        for node in nodes
    ] or None


def parse_privacy_entry(entry):
    labels = ((entry.get("attributes") or {}).get("privacyDetails") or {}).get(
        "privacyTypes"
    )
    return {
        "app_id": entry.get("id") or 0,
        "privacy_nutrition_labels": level(labels, "data_categories", "purposes"),
    }


def entries(row):
    """Return the parsed entries of a response, or None if the request failed or the body is invalid."""
    try:
        if row["http_status"] != 200 or (body := load_json(row["body"] or "")) is None:
            return None
        if row["kind"] == "lookup":
            results = conform_to_schema(
                body, {"results": [{key: dtype for key, _, dtype, _ in LOOKUP_FIELDS}]}
            )["results"]
            return [parse_lookup_entry(entry or {}) for entry in results or []]
        return [
            parse_privacy_entry(entry or {})
            for entry in conform_to_schema(body, PRIVACY_SCHEMA)["data"] or []
        ]
    except ValueError:
        return None


def usable(tables, kind):
    rows = (
        (row, entries(row))
        for row in fetches(tables["apple_responses"])
        if row["kind"] == kind
    )
    return [
        row | {"entries": {entry["app_id"]: entry for entry in parsed}}
        for row, parsed in rows
        if parsed is not None
    ]


def apple_response_outcomes(tables):
    for row in fetches(tables["apple_responses"]):
        parsed = entries(row)
        outcome = {None: "network_error", 429: "rate_limited", 200: "invalid"}.get(
            row["http_status"], "http_error"
        )
        yield pick(row, "response_id batch_id kind") | dict(
            outcome=outcome if parsed is None else "ok",
            retry=outcome == "network_error"
            or (outcome, row["kind"]) == ("rate_limited", "privacy"),
            entry_count=None if parsed is None else len(parsed),
        )


def apple_lookup_extract(tables, kind="lookup"):
    return [
        pick(row, "response_id") | entry
        for row in usable(tables, kind)
        for entry in row["entries"].values()
    ]


def apple_privacy_extract(tables):
    return apple_lookup_extract(tables, "privacy")


def apple_label_changes(tables):
    def get_labels(record):
        return {
            label and label["identifier"]
            for label in record["privacy_nutrition_labels"] or []
        } - {None, ""}

    latest_by_app = {entry["app_id"]: entry for entry in apple_privacy_extract(tables)}
    fetch_times = {
        row["response_id"]: to_epoch_seconds(row["fetched_at"])
        for row in tables["apple_responses"]
    }
    return [
        pick(new, "app_id response_id")
        | dict(label=label, change="added" if label in get_labels(new) else "removed")
        for old in catalogue.documents(tables, "apple")
        if (new := latest_by_app.get(old["app_id"]))
        and fetch_times[new["response_id"]] > old["scraped_when"]
        for label in get_labels(old) ^ get_labels(new)
    ]


def get_batches(tables):
    lookup_by_batch, privacy_by_batch = (
        {row["batch_id"]: row for row in reversed(usable(tables, kind))}
        for kind in ("lookup", "privacy")
    )
    return [
        (batch_id, lookup_by_batch.get(batch_id), privacy_by_batch.get(batch_id))
        for batch_id in {row["batch_id"] for row in tables["apple_responses"]}
    ]


def apple_batch_reconcile(tables):
    for batch_id, lookup, privacy in get_batches(tables):
        counts = fields(
            None, "requested in_both lookup_only privacy_only in_neither unrequested"
        )
        if lookup and privacy:
            requested = set(lookup["app_ids"]) - {None}
            in_lookup = set(lookup["entries"])
            in_privacy = set(privacy["entries"])
            id_sets = (
                requested,
                requested & in_lookup & in_privacy,
                (requested & in_lookup) - in_privacy,
                (requested & in_privacy) - in_lookup,
                requested - in_lookup - in_privacy,
                (in_lookup | in_privacy) - requested,
            )
            counts = dict(zip(counts, map(len, id_sets)))
        yield dict(
            batch_id=batch_id,
            lookup_id=lookup and lookup["response_id"],
            privacy_id=privacy and privacy["response_id"],
            **counts,
        )


def reconcile_requests(tables):
    for batch_id, lookup, privacy in get_batches(tables):
        for app_id in set((lookup or privacy or {}).get("app_ids", [])) - {None}:
            row = dict(
                batch_id=batch_id,
                app_id=app_id,
                state="awaiting_privacy" if lookup else "awaiting_lookup",
                completed_at=None,
                doc=None,
            )
            if lookup and privacy:
                row |= dict(
                    state="not_found",
                    completed_at=max(lookup["fetched_at"], privacy["fetched_at"]),
                )
                if app_id in lookup["entries"] and app_id in privacy["entries"]:
                    row |= dict(
                        state="scraped",
                        doc=lookup["entries"][app_id] | privacy["entries"][app_id],
                    )
            yield row


def stream_apple_reconcile(tables):
    return [
        pick(row, "batch_id app_id state completed_at")
        for row in reconcile_requests(tables)
    ]


def resolve_apps(tables):
    resolved_ids = ids(tables, "apple_scraped", "apple_not_found")
    completed_by_app = group_by(
        (
            row
            for row in reconcile_requests(tables)
            if row["completed_at"] and row["app_id"] not in resolved_ids
        ),
        lambda row: row["app_id"],
    )
    return [
        min(rows, key=lambda row: (row["completed_at"], row["batch_id"]))
        for rows in completed_by_app.values()
    ]


def apple_scrape_ingest(tables):
    for row in resolve_apps(tables):
        doc = row["doc"]
        yield pick(row, "app_id state batch_id") | dict(
            scraped_when=to_epoch_seconds(row["completed_at"]),
            title=doc and doc["title"],
            price=doc and doc["price"],
            label_count=doc and len(doc["privacy_nutrition_labels"] or []),
        )


def apple_refresh_merge(tables):
    completed = (row for row in reconcile_requests(tables) if row["completed_at"])
    sorted_rows = sorted(
        completed, key=lambda row: (row["completed_at"], row["batch_id"])
    )
    updates = [
        row
        | (row["doc"] or {})
        | dict(scraped_when=to_epoch_seconds(row["completed_at"]))
        for row in sorted_rows
    ]
    return catalogue.merge_updates(tables, "apple", updates, "title price")


def catalogue_history(tables):
    # Order matters: when observations of an app fall in the same second, the last one in this list takes precedence.
    observations = []
    for store in ("play", "apple"):
        observations += [
            (store, row["app_id"], row["scraped_when"], None)
            for row in tables[f"{store}_not_found"]
        ]
        raw_docs = {row["app_id"]: row["doc"] for row in tables[f"{store}_scraped"]}
        for doc in catalogue.documents(tables, store):
            version = load_json(raw_docs[doc["app_id"]]).get("version")
            listing = doc | {"version": version if isinstance(version, str) else None}
            observations.append((store, doc["app_id"], doc["scraped_when"], listing))
    for app_id, rows in play.group_responses_by_app(tables, "ok", "not_found").items():
        observations += [
            (
                "play",
                app_id,
                to_epoch_seconds(row["fetched_at"]),
                row if row["outcome"] == "ok" else None,
            )
            for row in rows
        ]
    completed = (row for row in reconcile_requests(tables) if row["completed_at"])
    for row in sorted(
        completed, key=lambda row: (row["completed_at"], row["batch_id"])
    ):
        observations.append(
            ("apple", row["app_id"], to_epoch_seconds(row["completed_at"]), row["doc"])
        )

    tracked_columns = "title version price currency"
    for (store, app_id), rows in group_by(observations, lambda row: row[:2]).items():
        states = {
            ts: pick(doc or fields(None, tracked_columns), tracked_columns)
            | {"listed": bool(doc)}
            for *_, ts, doc in rows
        }
        runs = [list(run) for _, run in groupby(sorted(states), states.get)]
        for run, next_run in zip(runs, [*runs[1:], None]):
            period = dict(
                valid_from=from_epoch_seconds(run[0]),
                valid_to=next_run and from_epoch_seconds(next_run[0]),
            )
            yield dict(
                store=store, app_id=str(app_id), observations=len(run)
            ) | period | states[run[0]]


def get_results_by_app(tables):
    """Return (store, app_id, timestamp, source_id, listing or None) tuples by store and app, earliest first."""
    results = [
        (
            "play",
            row["app_id"],
            row["fetched_at"],
            row["response_id"],
            row if row["outcome"] == "ok" else None,
        )
        for rows in play.group_responses_by_app(tables, "ok", "not_found").values()
        for row in rows
    ]
    completed = (row for row in reconcile_requests(tables) if row["completed_at"])
    results += [
        ("apple", row["app_id"], row["completed_at"], row["batch_id"], row["doc"])
        for row in completed
    ]
    return group_by(
        sorted(results, key=lambda result: result[2:4]), lambda result: result[:2]
    )


def catalogue_delta_export(tables):
    scraped = (
        (store, row)
        for store in ("play", "apple")
        for row in tables[f"{store}_scraped"]
    )
    scrape_times = {
        (store, row["app_id"]): row["scraped_when"] for store, row in scraped
    }
    for (store, app_id), results in get_results_by_app(tables).items():
        latest_by_day = {
            r[2].date(): r
            for r in results
            if to_epoch_seconds(r[2]) > scrape_times.get((store, app_id), -(2**63))
        }
        for day, (*_, timestamp, source_id, listing) in latest_by_day.items():
            yield pick(listing or fields(None, "title price"), "title price") | dict(
                store=store,
                app_id=str(app_id),
                day=day,
                action="upsert" if listing else "delete",
                source_id=source_id,
                scraped_when=from_epoch_seconds(to_epoch_seconds(timestamp)),
                is_current=day == max(latest_by_day),
            )


def refetch_plan(tables):
    results = get_results_by_app(tables)
    for store, ids_per_request in (("play", 1), ("apple", 100)):
        stored = group_by(
            tables[f"{store}_scraped"] + tables[f"{store}_not_found"],
            lambda row: row["app_id"],
        )
        last_checked = {
            app_id: max(
                [row["scraped_when"] for row in rows]
                + [to_epoch_seconds(r[2]) for r in results[store, app_id]]
            )
            for app_id, rows in stored.items()
        }
        valid_scrape_ids, now = {
            doc["scrape_id"] for doc in catalogue.documents(tables, store)
        }, max(last_checked.values(), default=0)
        invalid_rows = (
            row
            for row in tables[f"{store}_scraped"]
            if row["scrape_id"] not in valid_scrape_ids
        )
        invalid_apps = {
            row["app_id"]
            for row in invalid_rows
            if row["scraped_when"] == last_checked[row["app_id"]]
        }
        due_apps = [
            app_id
            for app_id in last_checked
            if app_id in invalid_apps or now - last_checked[app_id] > 30 * 86_400
        ]
        for index, app_id in enumerate(
            sorted(
                due_apps,
                key=lambda app: (app not in invalid_apps, last_checked[app], app),
            )
        ):
            yield dict(
                store=store,
                app_id=str(app_id),
                reason="unsound" if app_id in invalid_apps else "stale",
                last_checked=last_checked[app_id],
                queue_position=index + 1,
                request_no=index // ids_per_request,
            )


class TagCollector(HTMLParser):
    def __init__(self, source, tag_name):
        super().__init__()
        self.wanted, self.found = tag_name, []
        self.feed(source)

    def handle_starttag(self, tag, attrs):
        if tag == self.wanted:
            self.found.append({name: value or "" for name, value in reversed(attrs)})


def parse_listings(tables):
    """Parse the successfully fetched listing pages, earliest first."""
    for row in fetches(tables["apple_pages"]):
        if (
            row["kind"] == "listing"
            and row["http_status"] == 200
            and row["body"] is not None
        ):
            page_params = [
                value
                for name, value in parse_qsl(
                    urlsplit(row["url"]).query, keep_blank_values=True
                )
                if name == "page"
            ]
            next_url, links = None, []
            for tag in TagCollector(row["body"], "a").found:
                if (
                    next_url is None
                    and tag.get("class") == "paginate-more"
                    and tag.get("href")
                ):
                    next_url = tag["href"]
                elif match := APP_LINK_PATTERN.fullmatch(tag.get("href", "")):
                    links.append(int(match[1]))
            yield row | dict(
                page_no=parse_decimal_integer(page_params[0]) if page_params else None,
                next_url=next_url,
                links=links,
            )


def get_valid_listings(tables):
    return [
        row
        for row in parse_listings(tables)
        if None not in page_of(row) and all(link < 2**63 for link in row["links"])
    ]


def page_of(row):
    return row["genre"], row["letter"], row["page_no"]


def get_earliest_pages(tables):
    return {page_of(row): row for row in reversed(get_valid_listings(tables))}


def listing_app_links(tables):
    return [
        pick(row, "page_id genre letter") | dict(link_no=index, app_id=link)
        for row in get_valid_listings(tables)
        for index, link in enumerate(row["links"])
    ]


def listing_next_page(tables):
    return [
        pick(row, "page_id page_no next_url")
        | dict(
            next_page_no=(
                None
                if None in (row["page_no"], row["next_url"])
                else row["page_no"] + 1
            )
        )
        for row in parse_listings(tables)
    ]


def parse_config(body):
    contents = [
        tag["content"]
        for tag in TagCollector(body, "meta").found
        if "content" in tag
        and tag.get("name") == "web-experience-app/config/environment"
    ]
    if not contents or re.search("%(?![0-9a-fA-F]{2})", contents[0]):
        return dict(outcome="bad_encoding" if contents else "no_tag", token=None)
    try:
        config = conform_to_schema(
            load_json(unquote_plus(contents[0])), {"MEDIA_API": {"token": str}}
        )
    except ValueError:
        config = None
    return (
        dict(outcome="ok", token=(config["MEDIA_API"] or {}).get("token") or "")
        if config
        else dict(outcome="bad_json", token=None)
    )


def page_config_extract(tables):
    pages = (
        row
        for row in fetches(tables["apple_pages"])
        if row["kind"] == "config" and row["body"] is not None
    )
    return [pick(row, "page_id") | parse_config(row["body"]) for row in pages]


def spider_open_requests(tables):
    pages = get_earliest_pages(tables)
    for genre, letter, page_no in (
        row.values()
        for row in tables["spider_progress"]
        if row["page_reached"] is not None
    ):
        url = f"https://apps.example.com/us/genre/id{genre}?letter={letter}&page={page_no}"
        yield dict(
            genre=genre,
            letter=letter,
            page_no=page_no,
            url=url,
            landed=(genre, letter, page_no) in pages,
        )


def spider_crawl_stats(tables):
    fetch_counts = Counter(
        row["genre"]
        for row in fetches(tables["apple_pages"])
        if row["kind"] == "listing" and row["genre"] is not None
    )
    earliest_pages = get_earliest_pages(tables).values()
    for genre, count in [*fetch_counts.items(), (None, fetch_counts.total())]:
        pages = [row for row in earliest_pages if genre in (None, row["genre"])]
        links = [link for row in pages for link in row["links"]]
        last_page_count = sum(row["next_url"] is None for row in pages)
        yield dict(
            genre=genre,
            fetches=count,
            pages_crawled=len(pages),
            last_pages=last_page_count,
            apps_found=len(links),
            distinct_apps=len(set(links)),
        )


def crawl_position(pages, genre, letter, page_reached):
    links, count = [], 0
    while page := pages.get((genre, letter, page_reached)):
        links = links + page["links"]
        count = count + 1
        page_reached = page_reached + 1 if page["next_url"] else None
    return (
        dict(
            genre=genre, letter=letter, page_reached=page_reached, pages_crawled=count
        ),
        links,
    )


def apple_spider_crawl(tables):
    pages = get_earliest_pages(tables)
    known_ids = ids(tables, "apple_apps")
    crawls = (
        crawl_position(pages, **position) for position in tables["spider_progress"]
    )
    return [
        row | dict(apps_found=len(links), new_apps=len(set(links) - known_ids))
        for row, links in crawls
    ]


def stream_spider_progress(tables):
    pages = get_earliest_pages(tables)
    fetched_pages = group_by(pages, lambda page: page[:2])
    for row, _ in (
        crawl_position(pages, **position) for position in tables["spider_progress"]
    ):
        page_numbers = (
            []
            if row["page_reached"] is None
            else [page_no for *_, page_no in fetched_pages[row["genre"], row["letter"]]]
        )
        yield row | dict(
            pages_waiting=sum(page_no > row["page_reached"] for page_no in page_numbers)
        )


def spider_page_gaps(tables):
    pages = get_earliest_pages(tables)
    fetched_pages = group_by(sorted(pages), lambda page: page[:2])
    for row, _ in (
        crawl_position(pages, **position) for position in tables["spider_progress"]
    ):
        next_page_no = row["page_reached"]
        for page in fetched_pages[row["genre"], row["letter"]]:
            if next_page_no is not None and page[2] >= next_page_no:
                if page[2] > next_page_no:
                    gap = dict(first_missing=next_page_no, last_missing=page[2] - 1)
                    yield pick(row, "genre letter") | gap | dict(
                        blocks_position=next_page_no == row["page_reached"]
                    )
                next_page_no = page[2] + 1 if pages[page]["next_url"] else None


def get_imported_ids(tables):
    apple_rows = [row for row in tables["id_lists"] if row["store"] == "apple"]
    for run_rows in group_by(apple_rows, lambda row: row["run_id"]).values():
        for _, lines in sorted(
            group_by(run_rows, lambda row: row["file_name"]).items()
        ):
            app_ids = [
                parse_decimal_integer(row["line_text"].strip(WHITE_SPACE))
                for row in lines
            ]
            if None in app_ids:
                break
            yield from app_ids


def apple_full_run(tables):
    start_pages = {
        (genre, letter): 1
        for genre in GENRES
        for letter in string.ascii_uppercase + "*"
    }
    start_pages |= {
        (row["genre"], row["letter"]): row["page_reached"]
        for row in tables["spider_progress"]
    }
    pages = get_earliest_pages(tables)
    origins = {
        link: "crawled"
        for position, start in start_pages.items()
        for link in crawl_position(pages, *position, start)[1]
    }
    origins |= dict.fromkeys(get_imported_ids(tables), "imported") | dict.fromkeys(
        ids(tables, "apple_apps"), "stored"
    )
    new_states = {row["app_id"]: row["state"] for row in resolve_apps(tables)}
    states = (
        new_states
        | dict.fromkeys(ids(tables, "apple_not_found"), "not_found")
        | dict.fromkeys(ids(tables, "apple_scraped"), "scraped")
    )
    return [
        dict(
            app_id=app_id,
            origin=origin,
            state=states.get(app_id, "open"),
            settled_now=app_id in new_states,
        )
        for app_id, origin in origins.items()
    ]


def get_new_app_occurrences(tables):
    known_ids = ids(tables, "apple_apps")
    pairs = (
        (app_id, row)
        for row in get_valid_listings(tables)
        for app_id in set(row["links"]) - known_ids
    )
    return {
        app_id: [row for _, row in group]
        for app_id, group in group_by(pairs, lambda pair: pair[0]).items()
    }


def apple_frontier_growth(tables):
    return [
        pick(rows[0], "genre letter")
        | dict(
            app_id=app_id,
            first_seen=rows[0]["fetched_at"],
            page_count=len(set(map(page_of, rows))),
        )
        for app_id, rows in get_new_app_occurrences(tables).items()
    ]


def stream_app_discovery(tables):
    return [
        dict(
            store=store,
            app_id=str(app_id),
            first_seen=rows[0]["fetched_at"],
            sightings=len(rows),
        )
        for store, occurrences in (
            ("play", play.new_sightings(tables)),
            ("apple", get_new_app_occurrences(tables)),
        )
        for app_id, rows in occurrences.items()
    ]


def stream_fetch_health(tables):
    for feed in ("play_responses", "apple_responses", "apple_pages"):
        rows_by_hour = group_by(
            fetches(tables[feed]),
            lambda row: row["fetched_at"].replace(minute=0, second=0, microsecond=0),
        )
        for hour, rows in rows_by_hour.items():
            received = [row for row in rows if row["body"] is not None]
            unthrottled = [
                row
                for row in received
                if not (
                    play.is_throttled(row)
                    if feed == "play_responses"
                    else row["http_status"] == 429
                )
            ]
            yield dict(
                feed=feed,
                hour_start=hour,
                fetches=len(rows),
                network_errors=len(rows) - len(received),
                rate_limited=len(received) - len(unthrottled),
                http_errors=sum(
                    row["http_status"] not in (None, 200) for row in unthrottled
                ),
            )
