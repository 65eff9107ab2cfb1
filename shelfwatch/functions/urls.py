"""Parse URL query strings and the two formats of Google Play developer link."""

from __future__ import annotations

import re

from shelfwatch.functions.sql import literal

INVALID_PERCENT_ESCAPE = r"%(?![0-9A-Fa-f]{2})"

# A developer link either contains the developer's name, which is kept undecoded, or is a URL with an id parameter.
NAME_LINK_PREFIX = "/store/apps/developer?id="
ID_LINK = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*+:)?(?://[^/?#]*+)?/store/apps/dev\?"


def has_invalid_percent_escape(text: str) -> str:
    return f"({text} RLIKE {literal(INVALID_PERCENT_ESCAPE)})"


def percent_decode(text: str) -> str:
    """Decode percent escapes as UTF-8 and ``+`` as a space, leaving invalid escapes unchanged."""
    return (
        f"url_decode(regexp_replace({text}, {literal(INVALID_PERCENT_ESCAPE)}, '%25'))"
    )


def _parameter_prefix_pattern(name: str) -> str:
    """Return a regex matching from the start of a query string up to the value of the first ``name`` parameter."""
    name_pattern = re.escape(name) + r"(?=[=&#]|\z)"
    return rf"(?:(?!{name_pattern})[^&#]*+&)*+{name_pattern}="


def query_parameter(url: str, name: str) -> str:
    """Return the decoded value of the first ``name`` parameter, or '' if there is none.

    ``parse_url`` rejects an entire URL over a single space or bracket, and both occur in scraped links.
    """
    pattern = rf"\A[^?#]*+\?{_parameter_prefix_pattern(name)}([^&#]*+)"
    return percent_decode(f"regexp_extract({url}, {literal(pattern)}, 1)")


def developer_link_form(link: str) -> str:
    """Classify a developer link as 'name', 'id' or 'invalid'."""
    return f"""CASE
        WHEN startswith({link}, {literal(NAME_LINK_PREFIX)}) THEN 'name'
        WHEN {link} RLIKE {literal(ID_LINK + _parameter_prefix_pattern("id") + "[^&#]")} THEN 'id'
        ELSE 'invalid'
    END"""


def developer_id(link: str) -> str:
    """Extract the developer id from either link format; return null if the link matches neither."""
    return f"""CASE {developer_link_form(link)}
        WHEN 'name' THEN substr({link}, {len(NAME_LINK_PREFIX) + 1})
        WHEN 'id' THEN {query_parameter(link, "id")}
    END"""
