"""Extract HTML start tags and attributes according to HTML5 rules, without leaving the JVM."""

from __future__ import annotations

import re
from collections.abc import Iterable
from html.entities import html5 as NAMED_CHARACTERS

from shelfwatch.functions import sql
from shelfwatch.functions.sql import literal

# The patterns below behave the same in Java and Python when compiled with the "is" flags.
SPACE = r"\t\n\f\r "
_NAME_END = rf"(?=[{SPACE}/>])"
_ATTRIBUTE = (
    rf"[^{SPACE}/>][^{SPACE}/>=]*+"
    rf"""(?:[{SPACE}]*+=[{SPACE}]*+(?:"[^"]*+"?|'[^']*+'?|[^{SPACE}>]*+))?+"""
)
ATTRIBUTES = rf"(?:[{SPACE}/]++|{_ATTRIBUTE})*+"
COMMENT = r"<!--(?:-?>|.*?--!?>|.*+)|<(?:[!?]|/(?=[^a-z]))[^>]*+>?"

# Elements whose content is text even if it looks like markup.
RAW_TEXT_ELEMENTS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "plaintext",
    "script",
    "style",
    "textarea",
    "title",
    "xmp",
)


def raw_text(element: str) -> str:
    """Return a regex matching the content of a raw-text element, excluding its end tag."""
    end_tag = rf"</{element}{_NAME_END}"
    if element == "plaintext":
        return ".*+"
    if element != "script":
        return rf"(?:[^<]++|(?!{end_tag})<)*+"
    # Inside "<!-- -->" a script may contain a nested script, whose end tag does not close the outer one.
    nested_script = rf"<script{_NAME_END}(?:(?!-->|{end_tag}).)*+(?:</script)?"
    comment_block = rf"<!(?=--)(?:{nested_script}|(?!-->|{end_tag}).)*+"
    return rf"(?:[^<]++|{comment_block}|(?!{end_tag})<)*+"


_LEADING_ENTITY = r"\A&(#[xX][0-9a-fA-F]++;?|#[0-9]++;?|[A-Za-z0-9]++(?:;|(?!=)))"

# HTML decodes the numeric entities 128 to 159 as Windows-1252.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)
# UTF-32 decoding strips a leading BOM, so one is prepended to preserve an entity that encodes U+FEFF itself.
_BYTE_ORDER_MARK = "0000FEFF"


def start_tags(html: str, element: str) -> str:
    """Extract the attribute text of each ``element`` start tag that has attributes, in document order.

    Comments, raw text and all other tags are matched too, so that nothing inside them is mistaken for a tag.
    """
    target_tag = rf"<{re.escape(element)}{_NAME_END}({ATTRIBUTES})>"
    raw_elements = "|".join(
        rf"{name}{_NAME_END}{ATTRIBUTES}>{raw_text(name)}" for name in RAW_TEXT_ELEMENTS
    )
    other_tag = rf"</?[a-z][^{SPACE}/>]*+{ATTRIBUTES}>?"
    pattern = f"(?is)(?=<)(?:{target_tag}|{COMMENT}|<(?:{raw_elements})|{other_tag})"
    return f"array_remove(regexp_extract_all({html}, {literal(pattern)}, 1), '')"


def _attribute_prefix_pattern(name: str) -> str:
    name_pattern = rf"{re.escape(name)}(?=[{SPACE}/=]|\z)"
    return rf"(?is)\A(?:[{SPACE}/]++|(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"


def has_attribute(tag: str, name: str) -> str:
    return f"({tag} RLIKE {literal(_attribute_prefix_pattern(name))})"


def attributes(tag: str, *names: str) -> str:
    """Return a struct of the named attributes' decoded values: '' if missing, the first value if repeated."""
    value = (
        rf"""[{SPACE}]*+=[{SPACE}]*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^{SPACE}]*+)"""
    )
    raw_values = (
        f"regexp_extract({tag}, {literal(_attribute_prefix_pattern(name) + value)}, 1)"
        for name in names
    )
    # Decode all values in one lambda so that the entity lookup table appears in the query plan only once.
    return sql.let(
        sql.transform(sql.array(raw_values), decoded),
        lambda values: sql.struct(
            {name: f"{values}[{index}]" for index, name in enumerate(names)}
        ),
    )


def decoded(value: str, names: Iterable[str] = NAMED_CHARACTERS) -> str:
    """Normalize line endings to LF, and decode numeric entities and the named entities in ``names``."""
    entity_map = sql.constant(
        {name: NAMED_CHARACTERS[name] for name in names}, "MAP<STRING, STRING>"
    )
    segments = rf"split(regexp_replace({value}, '\r\n?', '\n'), '(?=&)')"
    return rf"""IF(contains(replace({value}, '&amp;', ''), '&') OR contains({value}, '\r'),
                   array_join({sql.transform(segments, lambda segment: _decode_leading_entity(segment, entity_map))}, ''),
                   replace({value}, '&amp;', '&'))"""


def _decode_leading_entity(segment: str, entity_map: str) -> str:
    def replace_entity(name: str) -> str:
        named_char = f"try_element_at({entity_map}, {name})"
        char = f"IF(startswith({name}, '#'), {sql.let(_parse_code_point(name), _code_point_to_char)}, {named_char})"
        return f"IF({name} = '', {segment}, coalesce(concat({char}, substr({segment}, length({name}) + 2)), {segment}))"

    return sql.let(
        f"regexp_extract({segment}, {literal(_LEADING_ENTITY)}, 1)", replace_entity
    )


def _parse_code_point(entity: str) -> str:
    """Parse the number in ``#38;`` or ``#x26;``; return null if it is zero or too long to be a code point."""
    digits = f"regexp_extract({entity}, '^#[xX]?0*+([0-9a-fA-F]{{1,7}});?$', 1)"
    return f"try_cast(IF({entity} RLIKE '^#[xX]', conv({digits}, 16, 10), {digits}) AS INT)"


def _code_point_to_char(code: str) -> str:
    return f"""CASE
        WHEN {code} IS NULL OR {code} > {0x10FFFF} OR {code} >= {0xD800} AND {code} <= {0xDFFF} THEN '\\uFFFD'
        WHEN {code} >= 128 AND {code} < 160 THEN substr({literal(_WINDOWS_1252)}, {code} - 127, 1)
        ELSE decode(unhex('{_BYTE_ORDER_MARK}' || lpad(hex({code}), 8, '0')), 'UTF-32')
    END"""
