"""Conversions to and from UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from shelfwatch.functions.sql import let, literal

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Epoch seconds of 0001-01-01T00:00:00 and 9999-12-31T23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
RFC_3339 = rf"\A\d{{4}}-\d\d-\d\d[Tt]{_HOUR_MINUTE}:(?:[0-5]\d|60)(?:\.\d++)?(?:[Zz]|[+-]{_HOUR_MINUTE})\z"


def from_epoch_seconds(seconds: str) -> str:
    return f"timestampadd(SECOND, {seconds}, {EPOCH})"


def to_epoch_seconds(ts: str) -> str:
    """Convert a timestamp to epoch seconds, rounding down even before 1970."""
    return f"(unix_date(date({ts})) * 86400L + hour({ts}) * 3600 + minute({ts}) * 60 + second({ts}))"


def from_rfc_3339(text: str) -> str:
    """Parse an RFC 3339 string as a UTC timestamp, or null if invalid. A leap second rolls over to the next minute.

    Spark's cast supports neither leap seconds nor offsets beyond 18 hours, so both are applied arithmetically.
    """

    def to_utc(ts: str) -> str:
        minute_start = f"try_cast(concat(left({ts}, 16), ':00') AS TIMESTAMP_NTZ)"
        seconds = f"try_cast(left(regexp_substr(substr({ts}, 18), '[0-9.]+'), 9) AS DECIMAL(8, 6))"
        offset_minutes = f"int(try_cast(IF(endswith({ts}, 'Z'), '00:00', right({ts}, 6)) AS INTERVAL HOUR TO MINUTE))"
        return f"timestampadd(MICROSECOND, bigint(({seconds} - 60 * {offset_minutes}) * 1000000), {minute_start})"

    return let(f"upper(regexp_substr({text}, {literal(RFC_3339)}))", to_utc)
