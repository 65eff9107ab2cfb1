"""Test data builders for landing and stored tables. All apps, people, addresses and tokens are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwatch.sources import schemas
from tests.bruteforce.payloads import DETAILS_LAYOUT, MEMBER_LAYOUT

START_TIME = datetime(2024, 6, 1)
RATE_LIMITED_BODY = "<!DOCTYPE html><html><body>Too many requests</body></html>"

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
}
_DETAIL_PATHS = {name: path for name, _, path in DETAILS_LAYOUT}


def at_minute(count):
    return START_TIME + timedelta(minutes=count)


def append_rows(location, table, rows):
    """Append ``rows`` (tuples or dicts) to a table's directory as a new Parquet file."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, schemas.SCHEMAS[table].split(", "))
        ]
    )
    table_dir = location / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(location, **tables):
    """Write all twelve tables, leaving unspecified ones empty."""
    for table in schemas.SCHEMAS:
        append_rows(location, table, tables.get(table, []))
    return str(location)


def build_nested_arrays(values_by_path):
    """Build nested arrays with each value placed at its dotted index path."""
    root = []
    for path, value in values_by_path.items():
        node = root
        indices = [int(segment) for segment in path.split(".")]
        for depth, index in enumerate(indices, 1):
            node.extend([None] * (index + 1 - len(node)))
            node[index] = value if depth == len(indices) else node[index] or []
            node = node[index]
    return root


def details(paths=None, **fields):
    """Build a details payload from required-field defaults, ``fields`` by name and ``paths`` relative to 1.2."""
    defaults = dict(
        title="Tide Tables",
        description_html="High and low water",
        developer="Harbour Works",
        link="/store/apps/dev?id=77",
        genre_id="WEATHER",
        updated=1_700_000_000,
        available=1,
    )
    values_by_path = {
        _DETAIL_PATHS[name]: value for name, value in (defaults | fields).items()
    }
    return build_nested_arrays(
        values_by_path | {f"1.2.{path}": value for path, value in (paths or {}).items()}
    )


def member(app_id, **fields):
    paths = {name: path for name, _, path in MEMBER_LAYOUT}
    return build_nested_arrays(
        {
            paths[name]: value
            for name, value in (
                dict(app_id=app_id, title="Other", developer="Maker") | fields
            ).items()
        }
    )


def similar(*members):
    return build_nested_arrays(
        {
            "1.1.1.21.0": [
                member(app) if isinstance(app, str) else app for app in members
            ]
        }
    )


def category(name, *data_types):
    return [
        [None, name, None],
        None,
        None,
        None,
        [list(data_type) for data_type in data_types],
    ]


def safety(sharing=None, collection=None, paths=None):
    values_by_path = {
        "4": [[sharing, "Data shared"], [collection, "Data collected"]]
    } | (paths or {})
    return build_nested_arrays(
        {f"1.2.137.{path}": value for path, value in values_by_path.items()}
    )


def envelope(request_no, payload):
    """Build an RPC envelope. String payloads are not JSON-encoded, so '' produces an empty envelope."""
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return ["wrb.fr", "rpc", text, None, None, None, str(request_no)]


def body(*items):
    return ")]}'\n\n" + json.dumps([*items, ["di", 12]])


def response_body(*payloads):
    """Build a response body with one envelope per payload, using request numbers 0, 1, ..."""
    return body(
        *(envelope(request_no, payload) for request_no, payload in enumerate(payloads))
    )


def app_response_body(*members, **fields):
    return response_body(details(**fields), similar(*members))


def play_response(response_id, app_id, body_text, minute=0, country="us"):
    kind = "app" if country == "us" else "price"
    return (
        response_id,
        app_id,
        kind,
        country,
        "en",
        at_minute(minute),
        None if body_text is None else 200,
        body_text,
    )


def lookup(*entries):
    return json.dumps(
        {
            "results": [
                (
                    {"trackId": entry, "trackName": f"App {entry}"}
                    if isinstance(entry, int)
                    else entry
                )
                for entry in entries
            ]
        }
    )


def privacy_entry(app_id, *labels):
    return {
        "id": str(app_id),
        "attributes": {"privacyDetails": {"privacyTypes": list(labels)}},
    }


def privacy(*entries):
    return json.dumps(
        {
            "data": [
                privacy_entry(entry) if isinstance(entry, int) else entry
                for entry in entries
            ]
        }
    )


def app_url(app_id):
    return f"https://apps.example.com/us/app/some-name/id{app_id}"


def listing(*app_ids, more=True):
    links = "".join(f'<li><a href="{app_url(app_id)}">App</a>' for app_id in app_ids)
    return (
        f"<!DOCTYPE html><ul>{links}</ul>"
        + '<a class="paginate-more" href="?letter=A&amp;page=9">Next</a>' * more
    )


def page(page_id, page_no, body_text, minute=0, genre=6000, letter="A", status=200):
    url = f"https://apps.example.com/us/genre/id{genre}?letter={letter}&page={page_no}"
    return page_id, "listing", genre, letter, url, at_minute(minute), status, body_text


def scraped(docs, base_timestamp=1_710_000_000):
    """Build rows for a scraped table from a mapping of app id to document."""
    return [
        (
            scrape_id,
            app_id,
            base_timestamp + scrape_id,
            doc if isinstance(doc, str) else json.dumps(doc),
        )
        for scrape_id, (app_id, doc) in enumerate(docs.items(), 1)
    ]


def build_similar_apps_fields(*similar_ids, **fields):
    return {"similar": [{"app_id": similar_id} for similar_id in similar_ids], **fields}
