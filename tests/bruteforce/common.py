import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1)
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)


def load_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def is_valid_id(text):
    segments = text.lower().split(".")
    return len(segments) > 1 and all(
        re.fullmatch("[a-z][a-z0-9_]*", segment) for segment in segments
    )


def parse_decimal_integer(text):
    if (
        isinstance(text, str)
        and re.fullmatch("[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def to_epoch_seconds(timestamp):
    return (timestamp - EPOCH) // timedelta(seconds=1)


def from_epoch_seconds(count):
    return EPOCH + timedelta(seconds=count)


def fetches(rows):
    """Deduplicate fetches by ID (the first column) and sort them by fetch time, then ID."""
    by_id = {next(iter(row.values())): row for row in rows}
    return [
        row
        for _, row in sorted(
            by_id.items(), key=lambda item: (item[1]["fetched_at"], item[0])
        )
    ]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def pick(row, columns):
    return {column: row[column] for column in columns.split()}


def ids(tables, *table_names):
    return {row["app_id"] for table_name in table_names for row in tables[table_name]}


def conform_to_schema(value, schema):
    """Recursively project ``value`` onto ``schema``, raising ValueError on a type mismatch."""
    if value is None:
        return None
    if isinstance(schema, dict) and isinstance(value, dict):
        return {
            key: conform_to_schema(value.get(key), field_schema)
            for key, field_schema in schema.items()
        }
    if isinstance(schema, list) and isinstance(value, list):
        return [conform_to_schema(item, schema[0]) for item in value]
    if schema in (str, bool) and type(value) is schema:
        return value
    if schema is float and type(value) in (int, float):
        return float(value)
    if (
        schema in (32, 64)
        and type(value) is int
        and -(2 ** (schema - 1)) <= value < 2 ** (schema - 1)
    ):
        return value
    if schema == "quoted" and parse_decimal_integer(value) is not None:
        return int(value)
    if (
        schema is datetime
        and isinstance(value, str)
        and re.fullmatch(r"\d{4}-..-..T..:..:[\d.]+(Z|[+-]..:..)", value)
    ):
        return (
            datetime.fromisoformat(value).astimezone(timezone.utc).replace(tzinfo=None)
        )
    raise ValueError(f"{value!r} is no {schema}")


def fields(dtype, names):
    return dict.fromkeys(names.split(), dtype)
