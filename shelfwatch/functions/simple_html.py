"""Convert simple HTML to plain text using Spark's built-in regex functions.

Most descriptions contain only inline tags, line breaks, paragraphs, lists, headings and common entities. A paragraph
ends at its end tag or at the start of any block. Another block's end tag closes it only if that block is open, which
requires a stack to track, so a paragraph that reaches such a tag is not considered simple. All patterns are
possessive, so they run in linear time and cannot overflow the stack on long input.
"""

from __future__ import annotations

from shelfwatch.functions import markup, sql
from shelfwatch.functions.markup import SPACE

# Elements that neither add text nor change how it is parsed, and the entities that are common in prose.
_INLINE = "a|b|big|br|code|em|font|i|img|s|small|span|strike|strong|sub|sup|tt|u"
_BLOCKS = "blockquote|center|div|h[1-6]|hr|li|ol|ul"
_REFERENCES = "amp apos bull copy euro gt hellip ldquo lsquo lt mdash middot nbsp ndash quot rdquo reg rsquo trade"

_ATTRIBUTES = rf"""(?:[{SPACE}]++[\w-]++(?:=(?:"[^"<]*+"|'[^'<]*+'|[\w#.-]++))?+)*+[{SPACE}]*+/?>"""
# Whitespace entities may be dropped at the start of the input, so they are not considered simple.
_NUMERIC_REFERENCE = r"#(?!0*+(?:9|1[023]|32);|x0*+(?:[9acd]|20);)(?:\d++|x[\da-f]++)"
_TEXT = rf"[^<&]++|<(?![a-z/!?<])|&(?:(?-i:{_REFERENCES.replace(' ', '|')})|{_NUMERIC_REFERENCE});|&(?![^{SPACE}])"


def _tag_pattern(names: str, slash: str = "/?") -> str:
    return f"<{slash}(?:{names}){_ATTRIBUTES}"


_REWRITES = (
    (r"\r\n?", "\n"),
    (rf"\A(?:[{SPACE}]++|{_tag_pattern(r'(?!br)[a-z1-6]++', '/')})++", ""),
    (
        rf"{_tag_pattern('p', '')}((?:[^<]++|(?!{_tag_pattern(f'p|{_BLOCKS}')})<)*+)(?:{_tag_pattern('p', '/')})?",
        "$1\n",
    ),
    (_tag_pattern("p|br"), "\n"),
    (_tag_pattern("[a-z][a-z1-6]*+"), ""),
)


def is_simple(html: str) -> str:
    """Check whether ``html`` uses only the subset of HTML that ``text`` supports."""
    inline = f"{_TEXT}|{_tag_pattern(_INLINE)}"
    paragraph = f"{_tag_pattern('p', '')}(?:{inline})*+(?!{_tag_pattern(_BLOCKS, '/')})"
    pattern = rf"(?i)^(?:{inline}|{paragraph}|{_tag_pattern('p', '/')}|{_tag_pattern(_BLOCKS)})*+\z"
    return f"({html} RLIKE {sql.literal(pattern)})"


def text(html: str) -> str:
    """Extract the text of simple HTML, with a newline at each ``br`` and at the end of each ``p``."""
    for pattern, replacement in _REWRITES:
        html = f"regexp_replace({html}, {sql.literal(f'(?i){pattern}')}, {sql.literal(replacement)})"
    return sql.let(
        html,
        lambda stripped: markup.decoded(
            stripped, [f"{name};" for name in _REFERENCES.split()]
        ),
    )
