"""Brute-force reference implementations of the queries over Play responses."""

import math
import re
from collections import Counter
from datetime import datetime, timedelta

from tests.bruteforce import catalogue, payloads
from tests.bruteforce.common import (
    WHITE_SPACE,
    fetches,
    group_by,
    ids,
    is_valid_id,
    load_json,
    pick,
    to_epoch_seconds,
)
from tests.bruteforce.payloads import get, is_number, text

EXTRA_COUNTRIES = "gb de fr it ru jp in br".split()


def responses(tables):
    """Return deduplicated responses, earliest first, with outcomes and non-empty payloads keyed by request number."""
    if "decoded" not in tables:
        tables["decoded"] = []
        for row in fetches(tables["play_responses"]):
            last_payloads = {
                number: payload
                for _, payload, number in payloads.envelopes(row["body"]) or []
            }
            row = row | {
                "payloads": {
                    number: load_json(payload)
                    for number, payload in last_payloads.items()
                    if payload
                }
            }
            row["outcome"], row["stage"], row["errors"] = payloads.verdict(
                row["kind"], row["body"]
            )
            if row["outcome"] == "ok":
                row |= payloads.details(row["payloads"][0])[0] | {
                    "similar": payloads.similar(row["payloads"].get(1))[0],
                }
            tables["decoded"].append(row)
    return tables["decoded"]


def get_responses_with_payload(tables, number):
    return [
        (row, row["payloads"][number])
        for row in responses(tables)
        if number in row["payloads"]
    ]


def get_valid_records(tables, number, parser):
    parsed = (
        (row, *parser(payload))
        for row, payload in get_responses_with_payload(tables, number)
    )
    return [(row, record) for row, record, errors in parsed if not errors]


def group_responses_by_app(tables, *outcomes):
    rows = (
        row
        for row in responses(tables)
        if row["kind"] == "app" and row["outcome"] in outcomes
    )
    return group_by(rows, lambda row: row["app_id"])


def get_earliest_price_responses(tables):
    rows = (
        row
        for row in responses(tables)
        if row["kind"] == "price" and row["outcome"] in ("ok", "not_found")
    )
    return {
        key: group[0]
        for key, group in group_by(
            rows, lambda row: (row["app_id"], row["country"])
        ).items()
    }


def is_paid(row):
    return row["price"] > 0 or (row["original_price"] or 0) > 0


def is_offered(row):
    return row is not None and row["outcome"] == "ok" and row["available"]


def members(row):
    return {
        member["app_id"]
        for member in row.get("similar", [])
        if is_valid_id(member["app_id"])
    }


def play_envelope_decode(tables):
    section_names = {0: "details", 1: "similar", 2: "safety"}
    return [
        pick(row, "response_id app_id")
        | dict(
            envelope_no=index,
            rpc_id=rpc_id,
            request_no=number,
            section=section_names.get(number),
            payload=payload,
        )
        for row in responses(tables)
        for index, (rpc_id, payload, number) in enumerate(
            payloads.envelopes(row["body"]) or []
        )
    ]


def play_response_outcomes(tables):
    return [pick(row, "response_id app_id kind outcome") for row in responses(tables)]


def play_fault_trends(tables):
    distinct_errors = {
        (
            row["fetched_at"].date(),
            row["stage"],
            re.sub(r"^1\.1\.1\.21\.0\.\d+", "1.1.1.21.0.#", error),
            row["response_id"],
            row["app_id"],
        )
        for row in responses(tables)
        for error in row["errors"]
    }
    return [
        dict(
            fetch_day=day,
            stage=stage,
            error=error,
            responses=len(rows),
            apps=len({row[-1] for row in rows}),
        )
        for (day, stage, error), rows in group_by(
            distinct_errors, lambda row: row[:3]
        ).items()
    ]


def play_details_extract(tables):
    return [
        pick(row, "response_id app_id country") | record
        for row, record in get_valid_records(tables, 0, payloads.details)
    ]


def play_details_quarantine(tables):
    return [
        pick(row, "response_id app_id") | dict(path=path, problem=error)
        for row, payload in get_responses_with_payload(tables, 0)
        for path, error in payloads.details(payload)[1]
    ]


def play_similar_extract(tables):
    return [
        member
        | pick(row, "response_id app_id")
        | dict(member_no=index, similar_app_id=member["app_id"])
        for row, similar_apps in get_valid_records(tables, 1, payloads.similar)
        for index, member in enumerate(similar_apps)
    ]


def play_data_safety_extract(tables):
    empty_section = dict(sharing=None, collection=None, security_practices=None)
    return [
        pick(row, "response_id app_id")
        | dict(has_section=section is not None)
        | (section or empty_section)
        for row, section in get_valid_records(tables, 2, payloads.safety)
    ]


def play_permissions_extract(tables):
    return [
        pick(row, "response_id app_id")
        | dict(
            permission_no=index,
            permission_group=pair["group"],
            permission=pair["permission"],
        )
        for row, payload in get_responses_with_payload(tables, 0)
        for index, pair in enumerate(payloads.permissions(payload) or [])
    ]


def play_developer_id_parse(tables):
    link_counts = Counter(
        text(get(payload, "1.2.68.1.4.2"))
        for _, payload in get_responses_with_payload(tables, 0)
    )
    for link, count in link_counts.items():
        if link is not None:
            developer_id = payloads.developer_id(link)
            link_form = (
                "invalid"
                if developer_id is None
                else "name" if link.startswith("/store/apps/developer") else "id"
            )
            yield dict(
                developer_link=link,
                link_form=link_form,
                developer_id=developer_id,
                responses=count,
            )


def play_description_text(tables):
    return [
        pick(row, "response_id app_id")
        | dict(description=payloads.HtmlTextExtractor(html).text)
        for row, payload in get_responses_with_payload(tables, 0)
        if (html := text(get(payload, "1.2.72.0.1"))) is not None
    ]


def play_typed_path_read(tables):
    for row, payload in get_responses_with_payload(tables, 0):
        flag, score, numbers, screenshots = (
            get(payload, f"1.2.{path}")
            for path in ("20.0", "51.0.1", "21", "78.0.#.3.2")
        )
        is_list = isinstance(numbers, list)
        checks = {
            "flag": (isinstance(flag, bool), flag, False),
            "optional_flag": (isinstance(flag, bool | None), flag, None),
            "score": (is_number(score), score, 0.0),
            "numbers": (is_list and all(map(is_number, numbers)), numbers, None),
            "sparse_numbers": (
                is_list and all(item is None or is_number(item) for item in numbers),
                numbers,
                None,
            ),
            "screenshots": (
                screenshots is not None and None not in map(text, screenshots),
                list(map(text, screenshots or [])),
                None,
            ),
        }
        values = {
            name: value if is_valid else default
            for name, (is_valid, value, default) in checks.items()
        }
        yield dict(
            response_id=row["response_id"],
            **values,
            failed=[name for name in checks if not checks[name][0]],
        )


def build_document(row):
    record = payloads.details(row["payloads"][0])[0]
    serialized = {
        name: f"{value.isoformat()}Z" if isinstance(value, datetime) else value
        for name, value in record.items()
    }
    safety = payloads.safety(row["payloads"].get(2))[0]
    return (
        serialized
        | pick(row, "app_id country similar")
        | dict(language=row["lang"], size="", data_safety=safety)
    )


def play_document_assemble(tables):
    for earliest, *_ in group_responses_by_app(tables, "ok").values():
        doc = build_document(earliest)
        yield pick(earliest, "app_id response_id") | dict(
            doc=doc, null_fields=sorted(key for key in doc if doc[key] is None)
        )


def payload_layout_drift(tables):
    type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    daily_totals, slot_counts = Counter(), Counter()
    for row, payload in get_responses_with_payload(tables, 0):
        day, record = row["fetched_at"].date(), get(payload, "1.2")
        daily_totals[day] += 1
        slots = (
            enumerate(record)
            if isinstance(record, list)
            else record.items() if isinstance(record, dict) else []
        )
        slot_counts.update(
            (day, str(slot), type_names.get(type(get(value, "0")), "null"))
            for slot, value in slots
            if value is not None
        )
    return [
        dict(
            fetch_day=day,
            slot=slot,
            head_type=head_type,
            responses=count,
            share=count / daily_totals[day],
        )
        for (day, slot, head_type), count in slot_counts.items()
    ]


def iter_leaves(node, *path):
    if isinstance(node, list | dict):
        for key, child in node.items() if isinstance(node, dict) else enumerate(node):
            yield from iter_leaves(child, *path, str(key))
    elif isinstance(node, str) or is_number(node):
        yield ".".join(path), node if isinstance(node, str) else float(node)


def payload_path_discovery(tables):
    latest_payloads = {
        row["app_id"]: payload
        for row, payload in get_responses_with_payload(tables, 0)
        if row["kind"] == "app"
    }
    raw_docs = {row["scrape_id"]: row["doc"] for row in tables["play_scraped"]}
    comparison_counts = Counter()
    match_counts = Counter()
    for doc in filter(
        lambda doc: doc["app_id"] in latest_payloads,
        catalogue.documents(tables, "play"),
    ):
        leaves = list(iter_leaves(latest_payloads[doc["app_id"]]))
        for name, field_type in catalogue.DOCUMENT_SCHEMAS["play"].items():
            value = (
                load_json(raw_docs[doc["scrape_id"]]).get(name)
                if name == "app_id"
                else doc[name]
            )
            value = to_epoch_seconds(value) if isinstance(value, datetime) else value
            if value and field_type in (str, 32, 64, float, datetime):
                value = (
                    math.copysign(math.floor(abs(value) * 1e6 + 0.5), value)
                    if name.endswith("price")
                    else value
                )
                comparison_counts[name] += 1
                target = value if field_type is str else float(value)
                match_counts.update(
                    {(name, path) for path, leaf in leaves if leaf == target}
                )
    for name, group in group_by(match_counts, lambda match: match[0]).items():
        best = min(group, key=lambda match: (-match_counts[match], match))
        for match in group:
            stats = dict(
                field_name=name,
                path=match[1],
                matches=match_counts[match],
                compared=comparison_counts[name],
            )
            yield stats | dict(
                proposed=match == best
                and match_counts[best] > comparison_counts[name] / 2
            )


def settlements(tables):
    """Return the earliest conclusive app response and the price rows for each app whose scrape is complete."""
    price_responses = get_earliest_price_responses(tables)
    completed = {}
    for app_id, (app_response, *_) in group_responses_by_app(
        tables, "ok", "not_found"
    ).items():
        by_country = {}
        if app_response["outcome"] == "ok" and is_paid(app_response):
            by_country = {"us": app_response} | {
                country: price_responses.get((app_id, country))
                for country in EXTRA_COUNTRIES
            }
        offers = {
            country: row for country, row in by_country.items() if is_offered(row)
        }
        if None not in by_country.values() and all(
            row["currency"] is not None for row in offers.values()
        ):
            completed[app_id] = app_response, offers
    return completed


def state_of(row):
    return (
        "open" if row is None else "scraped" if row["outcome"] == "ok" else "not_found"
    )


def play_scrape_ingest(tables):
    completed = settlements(tables)
    requested_ids = {row["app_id"] for row in responses(tables) if row["kind"] == "app"}
    for app_id in requested_ids - ids(tables, "play_scraped", "play_not_found"):
        app_response, offers = completed.get(app_id, (None, None))
        is_scraped = state_of(app_response) == "scraped" or None
        yield dict(
            app_id=app_id,
            state=state_of(app_response),
            response_id=app_response and app_response["response_id"],
            scraped_when=app_response and to_epoch_seconds(app_response["fetched_at"]),
            title=is_scraped and app_response["title"],
            similar_count=is_scraped and len(app_response["similar"]),
            price_rows=is_scraped and len(offers),
        )


def get_imported_ids(tables):
    lines = (
        row["line_text"].strip(WHITE_SPACE)
        for row in tables["id_lists"]
        if row["store"] == "play"
    )
    return set(filter(is_valid_id, lines))


def play_full_run(tables):
    origins = dict.fromkeys(get_imported_ids(tables), "imported") | dict.fromkeys(
        ids(tables, "play_apps"), "stored"
    )
    prior_states = dict.fromkeys(
        ids(tables, "play_not_found"), "not_found"
    ) | dict.fromkeys(ids(tables, "play_scraped"), "scraped")
    completed = settlements(tables)
    queue = list(origins)
    for app_id in queue:
        app_response = (
            None if app_id in prior_states else completed.get(app_id, [None])[0]
        )
        for similar_id in members(app_response or {}) - origins.keys():
            origins[similar_id] = "discovered"
            queue.append(similar_id)
        yield dict(
            app_id=app_id,
            origin=origins[app_id],
            state=prior_states.get(app_id, state_of(app_response)),
            settled_now=bool(app_response),
        )


def play_crawl_rounds(tables):
    responses_by_app = group_responses_by_app(tables, "ok", "not_found")
    seen = ids(tables, "play_apps", "play_scraped", "play_not_found")
    frontier, round_no = seen - ids(tables, "play_scraped", "play_not_found"), 1
    while frontier:
        earliest_rows = [
            responses_by_app[app_id][0]
            for app_id in frontier
            if app_id in responses_by_app
        ]
        discovered = set().union(*map(members, earliest_rows)) - seen
        state_counts = Counter(map(state_of, earliest_rows))
        yield dict(
            round_no=round_no,
            tried=len(frontier),
            scraped=state_counts["scraped"],
            not_found=state_counts["not_found"],
            unresolved=len(frontier) - len(earliest_rows),
            discovered=len(discovered),
        )
        frontier, seen, round_no = discovered, seen | discovered, round_no + 1


def new_sightings(tables):
    known_ids = ids(tables, "play_apps")
    pairs = (
        (app_id, row)
        for row in responses(tables)
        if row["kind"] == "app"
        for app_id in members(row) - known_ids
    )
    return {
        app_id: [row for _, row in group]
        for app_id, group in group_by(pairs, lambda pair: pair[0]).items()
    }


def play_frontier_growth(tables):
    return [
        dict(
            app_id=app_id,
            first_seen=rows[0]["fetched_at"],
            found_via=rows[0]["app_id"],
            referrers=len({row["app_id"] for row in rows}),
        )
        for app_id, rows in new_sightings(tables).items()
    ]


def play_refresh_merge(tables):
    latest_rows = (
        rows[-1] for rows in group_responses_by_app(tables, "ok", "not_found").values()
    )
    updates = [
        row
        | dict(state=state_of(row), scraped_when=to_epoch_seconds(row["fetched_at"]))
        for row in latest_rows
    ]
    return catalogue.merge_updates(tables, "play", updates, "title version")


def play_listing_changes(tables):
    def format_value(value):
        return value if value is None else payloads.to_lenient_text(value)

    responses_by_app = group_responses_by_app(tables, "ok")
    return [
        pick(new, "app_id response_id")
        | dict(
            field_name=name,
            old_value=format_value(old[name]),
            new_value=format_value(new[name]),
        )
        for old in catalogue.documents(tables, "play")
        for new in responses_by_app[old["app_id"]][-1:]
        for name in "title developer_id genre_id version privacy_policy min_installs available ad_supported".split()
        if old[name] != new[name]
    ]


def is_throttled(row):
    return (row["body"] or "").startswith("<!DOCTYPE html")


def play_retry_backlog(tables):
    return [
        pick(rows[0], "app_id kind country")
        | dict(
            attempts=len(rows),
            network_errors=sum(row["body"] is None for row in rows),
            rate_limited=sum(map(is_throttled, rows)),
            first_attempt=rows[0]["fetched_at"],
            last_attempt=rows[-1]["fetched_at"],
            give_up=len(rows) > 10,
        )
        for rows in group_by(
            responses(tables), lambda row: (row["app_id"], row["kind"], row["country"])
        ).values()
        if not any(row["outcome"] in ("ok", "not_found") for row in rows)
    ]


def get_paid_app_responses(tables):
    return [
        rows[0]
        for rows in group_responses_by_app(tables, "ok").values()
        if is_paid(rows[0])
    ]


def play_price_requests(tables):
    attempts = Counter(
        (row["app_id"], row["country"])
        for row in responses(tables)
        if row["kind"] == "price"
    )
    price_responses = get_earliest_price_responses(tables)
    for key in (
        (app["app_id"], country)
        for app in get_paid_app_responses(tables)
        for country in EXTRA_COUNTRIES
    ):
        state = "failed" if attempts[key] else "unsent"
        if key in price_responses:
            state = (
                "not_found"
                if price_responses[key]["outcome"] != "ok"
                else "available" if price_responses[key]["available"] else "unavailable"
            )
        yield dict(app_id=key[0], country=key[1], attempts=attempts[key], state=state)


def play_price_matrix(tables):
    price_responses = get_earliest_price_responses(tables)
    return [
        pick(row, "app_id currency price original_price response_id")
        | dict(country=country)
        for app_response in get_paid_app_responses(tables)
        for country, row in [
            ("us", app_response),
            *(
                (country, price_responses.get((app_response["app_id"], country)))
                for country in EXTRA_COUNTRIES
            ),
        ]
        if is_offered(row) and row["currency"] is not None
    ]


def is_quote(row):
    return is_offered(row) and (row["kind"] == "price" or is_paid(row))


def play_currency_violations(tables):
    return [
        pick(row, "response_id app_id kind country price")
        for row in responses(tables)
        if is_quote(row) and row["currency"] is None
    ]


def stream_play_ingest(tables):
    processed_ids = ids(tables, "play_scraped", "play_not_found")
    return [
        pick(row, "app_id response_id fetched_at")
        | dict(
            state=state_of(row), title=row.get("title"), genre_id=row.get("genre_id")
        )
        for app_id, (row, *_) in group_responses_by_app(
            tables, "ok", "not_found"
        ).items()
        if app_id not in processed_ids
    ]


def stream_latest_prices(tables):
    latest = {
        (row["app_id"], row["country"]): row
        for row in responses(tables)
        if row["outcome"] in ("ok", "not_found")
    }
    return [
        pick(row, "app_id country currency price original_price")
        | dict(as_of=row["fetched_at"])
        for row in latest.values()
        if is_quote(row) and row["currency"] is not None
    ]


def play_price_backfill(tables):
    raw_docs = {row["app_id"]: row["doc"] for row in tables["play_scraped"]}
    apps = {
        doc["app_id"]: doc
        | {"country": load_json(raw_docs[doc["app_id"]]).get("country")}
        for doc in catalogue.documents(tables, "play")
    }
    timestamped_rows = [
        row | {"scraped_when": to_epoch_seconds(row["fetched_at"])}
        for row in responses(tables)
    ]
    conclusive_rows = [
        row for row in timestamped_rows if row["outcome"] in ("ok", "not_found")
    ]
    updates = {row["app_id"]: row for row in conclusive_rows if row["kind"] == "app"}
    apps |= {
        row["app_id"]: updates[row["app_id"]]
        for row in play_refresh_merge(tables)
        if row["action"] != "kept"
    }
    price_responses = {
        (row["app_id"], row["country"]): row
        for row in conclusive_rows
        if row["kind"] == "price"
    }

    existing_keys = {(row["app_id"], row["country"]) for row in tables["play_prices"]}
    yield from (row | {"added": False} for row in tables["play_prices"])
    for app_id, app in apps.items():
        if max(app.get("price") or 0, app.get("original_price") or 0) <= 0:
            continue
        offers = [app] * (app["country"] == "us") + [
            price_responses.get((app_id, country), {}) for country in EXTRA_COUNTRIES
        ]
        for offer in offers:
            is_valid = (
                offer.get("available")
                and offer["currency"] is not None
                and (offer["price"] or 0) >= 0
            )
            if is_valid and (app_id, offer["country"]) not in existing_keys:
                row = pick(offer, "scraped_when app_id country currency original_price")
                yield row | dict(price=offer["price"] or 0.0, added=True)


def play_price_changes(tables):
    latest = {
        (row["app_id"], row["country"]): row
        for row in responses(tables)
        if row["outcome"] in ("ok", "not_found")
    }
    for old in tables["play_prices"]:
        new = latest.get((old["app_id"], old["country"]))
        if new is None or to_epoch_seconds(new["fetched_at"]) <= old["scraped_when"]:
            continue
        currency, price = (
            (new["currency"], new["price"])
            if is_quote(new) and new["currency"] is not None
            else (None, None)
        )
        if currency != old["currency"]:
            change = "withdrawn" if currency is None else "new_currency"
        elif price != old["price"]:
            change = "raised" if price > old["price"] else "lowered"
        else:
            continue
        yield pick(old, "app_id country") | dict(
            change=change,
            old_currency=old["currency"],
            old_price=old["price"],
            new_currency=currency,
            new_price=price,
            as_of=new["fetched_at"],
        )


def stream_rate_limit_episodes(tables):
    for country, hits in group_by(
        filter(is_throttled, responses(tables)), lambda row: row["country"]
    ).items():
        episodes = [[hits[0]]]
        for previous_hit, hit in zip(hits, hits[1:]):
            episodes += [[]] * (
                hit["fetched_at"] - previous_hit["fetched_at"] > timedelta(minutes=15)
            )
            episodes[-1].append(hit)
        for rows in episodes:
            app_count = len({row["app_id"] for row in rows})
            yield dict(
                country=country,
                started_at=rows[0]["fetched_at"],
                ended_at=rows[-1]["fetched_at"],
                hits=len(rows),
                apps=app_count,
            )
