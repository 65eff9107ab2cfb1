"""Reference parsers for Play response bodies and payloads, reading one value at a time."""

import json
from html.parser import HTMLParser
from urllib.parse import parse_qsl, urlsplit

from tests.bruteforce.common import (
    WHITE_SPACE,
    parse_decimal_integer,
    from_epoch_seconds,
    load_json,
)

ABSENT = object()

# Name, type and path under 1.2 of each details field. "!" marks required fields; "O" expands to the offer path.
DETAILS_LAYOUT = [
    (name, field_type, "1.2." + path.replace("O", "57.0.0.0.0"))
    for field_type, field_specs in {
        "text!": "title=0.0 description_html=72.0.1 developer=68.0 link=68.1.4.2 genre_id=79.0.0.2",
        "time!": "updated=145.0.1.0",
        "integer!": "available=42.0",
        "text": """summary=73.0.1 installs=13.0 score_text=51.0.0 currency=O.1.0.1 price_text=O.1.0.2
            original_price_text=O.1.1.2 in_app_purchases_range=19.0 min_android_version=140.1.1.0.0.1
            developer_email=69.1.0 developer_website=69.0.5.2 developer_address=69.2.0 privacy_policy=99.0.5.2
            teacher_approved_age=111.1 icon=95.0.3.2 header_image=96.0.3.2 video=100.0.0.3.2 video_image=100.0.1.3.2
            content_rating=9.0 content_rating_description=9.6.1 version=140.0.0.0 recent_changes=144.1.1""",
        "integer": """min_installs=13.1 max_installs=13.2 ratings=51.2.1 reviews=51.3.1 bar1=51.1.1.1 bar2=51.1.2.1
            bar3=51.1.3.1 bar4=51.1.4.1 bar5=51.1.5.1 min_api=140.1.1.0.0.0 target_api=140.1.0.0.0""",
        "number": "score=51.0.1 price=O.1.0.0 original_price=O.1.1.0",
        "time": "released=10.1.0 sale_end_time=O.14.0.0 recent_changes_time=144.2.0",
        "texts": "additional_genre_ids=118.#.0.0.2 screenshots=78.0.#.3.2",
    }.items()
    for name, path in (spec.split("=") for spec in field_specs.split())
]
MEMBER_LAYOUT = [
    ("app_id", "text!", "0.0"),
    ("title", "text!", "3"),
    ("developer", "text!", "14"),
    ("score", "number", "4.1"),
    ("score_text", "text", "4.0"),
    ("price", "number", "8.1.0.0"),
    ("currency", "text", "8.1.0.1"),
]


def find_by_path(node, path):
    if not path:
        return node
    segment, _, rest = path.partition(".")
    if segment == "#" and isinstance(node, list):
        return [
            value for item in node if (value := find_by_path(item, rest)) is not ABSENT
        ]
    if segment != "#" and isinstance(node, list) and int(segment) < len(node):
        return find_by_path(node[int(segment)], rest)
    return (
        find_by_path(node[segment], rest)
        if isinstance(node, dict) and segment in node
        else ABSENT
    )


def get(node, path):
    value = find_by_path(node, path)
    return None if value is ABSENT else value


def text(value):
    return value.replace("\0", "") if isinstance(value, str) else None


def is_number(value):
    return type(value) in (int, float)


def convert(value, field_type):
    """Cast a value to ``field_type`` and return it with an error code, which is None if the value is valid."""
    if value is None:
        return None, "missing" if field_type.endswith("!") else None
    if field_type == "texts":
        non_null_items = [item for item in value if item is not None]
        return (
            [text(item) for item in non_null_items],
            (
                None
                if all(isinstance(item, str) for item in non_null_items)
                else "wrong_type"
            ),
        )
    if field_type.startswith("text"):
        return text(value), None if isinstance(value, str) else "wrong_type"
    if not is_number(value):
        return None, "wrong_type"
    if field_type == "number":
        return float(value), None
    if value != int(value):
        return None, "not_integer"
    if field_type.startswith("integer"):
        return (
            (int(value), None) if -(2**63) <= value < 2**63 else (None, "out_of_range")
        )
    try:
        return from_epoch_seconds(int(value)), None
    except OverflowError:
        return None, "out_of_range"


def read_record(node, layout):
    record, errors = {}, []
    for name, field_type, path in layout:
        record[name], error = convert(get(node, path), field_type)
        errors += [(path, error)] if error else []
    return record, errors


def developer_id(link):
    if link.startswith("/store/apps/developer?id="):
        return link.split("=", 1)[1]
    url = urlsplit(link)
    values = [
        value
        for name, value in parse_qsl(url.query, keep_blank_values=True)
        if name == "id"
    ]
    return values[0] if url.path == "/store/apps/dev" and values and values[0] else None


def permissions(payload):
    """Flatten the permission tree into group/permission pairs, or return None if it is malformed."""
    tree, pairs = get(payload, "1.2.74.2"), []
    if not isinstance(tree, list | None) or not all(
        isinstance(block, list | None) for block in tree or []
    ):
        return None
    for entry in (entry for block in tree or [] for entry in block or []):
        if not isinstance(entry, list) or len(entry) not in (0, 2, 4):
            return None
        names = get(entry, "2.#.1") or []
        if len(entry) == 2:
            pairs.append({"group": "Other", "permission": text(entry[1]) or ""})
        elif all(isinstance(name, str) for name in names):
            pairs += [
                {"group": text(entry[0]) or "", "permission": text(name)}
                for name in names
            ]
    return pairs


class HtmlTextExtractor(HTMLParser):
    """Extract plain text from app descriptions. Implements a subset of HTML5; tables are not supported."""

    BLOCKS = ("p", "div", "ul", "ol", "li", "h1", "h2", "h3", "blockquote")

    def __init__(self, source):
        super().__init__()
        self.text, self.open, self.begun = "", [], False
        self.feed(source.replace("\r\n", "\n").replace("\r", "\n"))
        self.close()
        self.text += "\n" * self.open.count("p")

    def end(self, tag):
        while tag in self.open:
            closed_tag = self.open.pop()
            self.text += "\n" * (closed_tag == "p")
            if closed_tag == tag:
                break

    def handle_starttag(self, tag, attrs):
        self.begun = True
        self.text += "\n" * (tag == "br")
        if tag in self.BLOCKS:
            self.end("p")
            self.open.append(tag)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self.text += "\n" * (tag == "p" and self.begun and "p" not in self.open)
        self.end(tag)

    def handle_data(self, data):
        self.text += data if self.begun else data.lstrip("\t\n\f\r ")
        self.begun = self.begun or bool(self.text)


def micros_to_units(micros):
    return None if micros is None else micros / 1e6


def details(payload):
    record, errors = read_record(payload, DETAILS_LAYOUT)
    permission_pairs = permissions(payload)
    record |= {
        "developer_id": developer_id(record.pop("link") or ""),
        "histogram": {
            str(stars): record.pop(f"bar{stars}") or 0 for stars in range(1, 6)
        },
        "description": HtmlTextExtractor(record["description_html"] or "").text,
        "ratings": record["ratings"] or 0,
        "reviews": record["reviews"] or 0,
        "price": micros_to_units(record["price"] or 0),
        "original_price": micros_to_units(record["original_price"]),
        "price_text": record["price_text"] or "Free",
        "sale_text": None,
        "available": record["available"] == 1,
        "in_app_purchases": bool(record["in_app_purchases_range"]),
        "ad_supported": get(payload, "1.2.48.0") is not None,
        "permissions": permission_pairs or None,
    }
    errors += [("1.2.68.1.4.2", "bad_link")] * (record["developer_id"] is None)
    return record, errors + [("1.2.74.2", "bad_permissions")] * (
        permission_pairs is None
    )


def similar(payload):
    raw_members = get(payload, "1.1.1.21.0")
    if not isinstance(raw_members, list | None):
        return None, [("1.1.1.21.0", "not_a_list")]
    parsed = [read_record(member, MEMBER_LAYOUT) for member in raw_members or []]
    errors = [
        (f"1.1.1.21.0.{i}.{path}", error)
        for i, (_, field_errors) in enumerate(parsed)
        for path, error in field_errors
    ]
    return [
        member | {"price": micros_to_units(member["price"])} for member, _ in parsed
    ], errors


def require_type(value, expected_type, length=None):
    if (
        not isinstance(value, expected_type)
        or length is not None
        and len(value) != length
    ):
        raise ValueError(value)
    return value


def data_type(item):
    name, optional, purposes = require_type(item, list, 3)
    return {
        "data_type": require_type(name, str | None) or "",
        "optional": bool(require_type(optional, bool | None)),
        "purposes": require_type(purposes, str | None) or "",
    }


def category(item):
    heading, *_, data_types = require_type(item, list, 5)
    return {
        "category": require_type(require_type(heading, list, 3)[1], str | None) or "",
        "data_types": (
            None
            if data_types is None
            else [data_type(entry) for entry in require_type(data_types, list)]
        ),
    }


def safety(payload):
    section = get(payload, "1.2.137.4")
    practices = find_by_path(payload, "1.2.137.9")
    if section is None:
        return None, []
    title_checks = {
        "4.0.1": str(get(section, "0.1")).strip(WHITE_SPACE)
        in ("Data shared", "No data shared with third parties"),
        "4.1.1": get(section, "1.1") in ("Data collected", "No data collected"),
        "9": practices is ABSENT or get(practices, "1") == "Security practices",
    }
    errors = [
        (f"1.2.137.{path}", "unknown_title")
        for path, is_valid in title_checks.items()
        if not is_valid
    ]
    practice_texts = [to_lenient_text(item) for item in get(practices, "2.#.1") or []]
    result = {
        "security_practices": [] if practices is ABSENT else practice_texts or None
    }
    for name, path in (("collection", "1.2.137.4.1.0"), ("sharing", "1.2.137.4.0.0")):
        items = find_by_path(payload, path)
        try:
            result[name] = (
                None
                if items is ABSENT
                else [category(item) for item in require_type(items, list | None) or []]
            )
        except ValueError:
            errors.append((path, "bad_shape"))
    return result, errors


def to_lenient_text(value):
    return (
        value or ""
        if isinstance(value, str | None)
        else json.dumps(value, separators=(",", ":"))
    )


def envelopes(body):
    """Return (RPC id, payload text, request number) for each envelope, or None if the body is malformed."""
    if body is None or not body.startswith(")]}'\n\n"):
        return None
    parsed = []
    try:
        for item in require_type(load_json(body[6:]), list):
            if (
                len(require_type(item, list | None) or []) == 7
                and require_type(item[0], str | None) == "wrb.fr"
            ):
                load_json(require_type(item[2], str | None) or "null")
                parsed.append(
                    (
                        require_type(item[1], str | None) or "",
                        item[2] or "",
                        require_type(parse_decimal_integer(item[6]), int),
                    )
                )
    except ValueError:
        return None
    return parsed


def verdict(kind, body):
    """Classify a response as (outcome, failed stage, errors). The last two are set only for invalid responses."""
    if body is None or body.startswith("<!DOCTYPE html"):
        return "retry", None, []
    parsed = envelopes(body)
    if parsed is None:
        return "fatal", "envelope", ["malformed body"]
    for _, payload, request_no in parsed:
        if request_no not in (0, 1, 2):
            return "fatal", "envelope", [f"unknown request number {request_no}"]
        if not payload:
            return "not_found", None, []
        parser = (details, similar, safety)[request_no]
        if errors := [": ".join(error) for error in parser(load_json(payload))[1]]:
            return (
                (
                    "fatal"
                    if parser is safety or "not_a_list" in errors[0]
                    else "quarantine"
                ),
                parser.__name__,
                errors,
            )
    required = {0, 1} if kind == "app" else {0}
    return (
        ("ok", None, [])
        if required <= {request_no for *_, request_no in parsed}
        else ("fatal", "envelope", ["missing section"])
    )
