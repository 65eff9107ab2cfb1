"""Convert HTML app descriptions to plain text in document order, with a newline at each ``br`` and ``p`` end.

Simple descriptions are converted in the JVM. The rest need a stack of open elements, because HTML5 implicitly closes
a paragraph in many places besides ``</p>``. Only those are sent to Python, in Arrow batches.
"""

from __future__ import annotations

import html
import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions import markup, simple_html

_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
_MARKUP = re.compile(
    rf"{markup.COMMENT}|<(/?)([a-z][^{markup.SPACE}/>]*+){markup.ATTRIBUTES}(>?)",
    _FLAGS,
)
_RAW_TEXT = {
    name: re.compile(markup.raw_text(name), _FLAGS) for name in markup.RAW_TEXT_ELEMENTS
}
_CDATA = re.compile(r"<!\[CDATA\[(.*?)(?:]]>|\Z)", re.DOTALL)
_SPACE = "\t\n\f\r "

# Element categories from the HTML5 parsing rules.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCKS = _HEADINGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li listing main menu nav ol p plaintext pre search section summary ul xmp".split()
)
_HEAD_CONTENT = set(
    "base basefont bgsound head link meta noframes noscript script style template title".split()
)
_CELLS = {"caption", "td", "th"}
_TABLE_PARTS = _CELLS | {"col", "colgroup", "tbody", "tfoot", "thead", "tr"}
_INTEGRATION_POINTS_BY_ROOT = {
    "math": {"mi", "mn", "mo", "ms", "mtext"},
    "svg": {"desc", "foreignobject", "title"},
}
_INTEGRATION_POINTS = (
    _INTEGRATION_POINTS_BY_ROOT["math"] | _INTEGRATION_POINTS_BY_ROOT["svg"]
)
_SCOPES = (
    _CELLS | _INTEGRATION_POINTS | {"applet", "marquee", "object", "table", "template"}
)
_PARAGRAPH_SCOPES = _SCOPES | {"button"}
_TRACKED_ELEMENTS = (_BLOCKS | _PARAGRAPH_SCOPES) - _INTEGRATION_POINTS - {"hr"}
_ITEM_SIBLINGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
_ITEM_SCOPES = (_BLOCKS | _PARAGRAPH_SCOPES) - {"address", "div", "p"}
_FOREIGN_BREAKOUT_TAGS = _HEADINGS | set(
    "b big blockquote body br center code dd div dl dt em embed head hr i img li listing menu meta nobr ol p pre ruby "
    "s small span strike strong sub sup table tt u ul var".split()
)

# Capture at most eight digits: Python rejects very long integer strings, and eight already exceed the Unicode range.
_CHAR_REFERENCE = re.compile(
    r"&#(?:0*([0-9]{1,8})[0-9]*|[xX]0*([0-9a-fA-F]{1,8})[0-9a-fA-F]*);?|&[^&]*"
)


def _decode_reference(reference: re.Match[str]) -> str:
    """Decode one reference. Like HTML5, keep the control characters and noncharacters ``html.unescape`` drops."""
    if not reference.lastindex:
        return html.unescape(reference[0])
    code_point = int(reference[1]) if reference[1] else int(reference[2], 16)
    return html.unescape(f"&#{code_point};") or chr(code_point)


def decode_references(text: str) -> str:
    """Decode the character references in ``text`` according to the HTML5 rules."""
    return _CHAR_REFERENCE.sub(_decode_reference, text)


def _tokenize(source: str, is_foreign: Callable[[], bool]) -> Iterator[tuple[str, str]]:
    """Yield ("text" or "raw", text), ("start", element) and ("end", element) tokens, skipping comments.

    In foreign content (``svg`` and ``math``) there are no raw text elements, tags may be self-closing, and CDATA
    sections are treated as text.
    """
    position = 0
    while match := _MARKUP.search(source, position):
        yield "text", decode_references(source[position : match.start()])
        position = match.end()
        end_tag_slash, name, closing_bracket = match.groups()
        if is_foreign() and (cdata_match := _CDATA.match(source, match.start())):
            position = cdata_match.end()
            yield "text", cdata_match[1]
        if not closing_bracket:
            continue
        name = name.lower()
        is_html = name not in _INTEGRATION_POINTS_BY_ROOT and (
            name in _FOREIGN_BREAKOUT_TAGS or not is_foreign()
        )
        yield ("end" if end_tag_slash else "start"), name
        if not (end_tag_slash or is_html) and match[0].endswith("/>"):
            yield "end", name
        if end_tag_slash or not is_html:
            continue
        if name in ("listing", "pre", "textarea") and source.startswith("\n", position):
            position += 1
        if name in _RAW_TEXT:
            content = _RAW_TEXT[name].match(source, position).group()
            position += len(content)
            yield "raw", (
                decode_references(content) if name in ("textarea", "title") else content
            )
    yield "text", decode_references(source[position:])


class _TextBuilder:
    """Accumulates text and tracks the open elements that can close a paragraph.

    Each open table buffers its text until it closes, because content misplaced between its cells is moved before the
    table (HTML5 foster parenting).
    """

    def __init__(self) -> None:
        self._stack: list[str] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[list[str]] = [[]]

    def _innermost(self, names: set[str]) -> int:
        return max(
            (
                depths[-1]
                for name, depths in self._depths.items()
                if depths and name in names
            ),
            default=-1,
        )

    def is_foreign(self) -> bool:
        return bool(self._stack) and self._stack[-1] in _INTEGRATION_POINTS_BY_ROOT

    def _is_between_cells(self) -> bool:
        return len(self._texts) > 1 and self._innermost({"table"}) > self._innermost(
            _CELLS
        )

    def write(self, text: str, fits_table: bool = False) -> None:
        is_misplaced = self._is_between_cells() and not (
            fits_table and self._stack[-1] == "table"
        )
        self._texts[-2 if is_misplaced else -1].append(text)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            name = self._stack.pop()
            self._depths[name].pop()
            if name in ("p", "table"):
                self.write("\n" if name == "p" else "".join(self._texts.pop()))

    def _close(self, names: set[str], scope_boundaries: set[str]) -> bool:
        depth = self._innermost(names)
        if is_in_scope := depth >= max(self._innermost(scope_boundaries), 0):
            self._close_from(depth)
        return is_in_scope

    def _open(self, name: str) -> None:
        self._depths[name].append(len(self._stack))
        self._stack.append(name)

    def _leave_foreign(self, name: str) -> None:
        while name in _FOREIGN_BREAKOUT_TAGS and self.is_foreign():
            self._close_from(len(self._stack) - 1)

    def start(self, name: str) -> None:
        self._leave_foreign(name)
        if name in _INTEGRATION_POINTS_BY_ROOT or self.is_foreign():
            if (
                name in _INTEGRATION_POINTS_BY_ROOT
                or name in _INTEGRATION_POINTS_BY_ROOT[self._stack[-1]]
            ):
                self._open(name)
            return
        if name in _TABLE_PARTS:
            if not self._depths["table"]:
                return
            self._close_from(self._innermost({"table"}) + 1)
        if name == "table":
            if self._is_between_cells():
                self.end("table")
            self._texts.append([])
        if name in _ITEM_SIBLINGS:
            self._close(_ITEM_SIBLINGS[name], _ITEM_SCOPES)
        if name in _BLOCKS:
            self._close({"p"}, _PARAGRAPH_SCOPES)
        if name in _HEADINGS and self._stack and self._stack[-1] in _HEADINGS:
            self._close(_HEADINGS, set())
        if name in _TRACKED_ELEMENTS:
            self._open(name)

    def end(self, name: str) -> None:
        self._leave_foreign(name)
        if (
            name in _INTEGRATION_POINTS_BY_ROOT
            or name in _INTEGRATION_POINTS
            or name == "template"
        ):
            self._close({name}, set() if name == "template" else _TRACKED_ELEMENTS)
        elif name == "p":
            if not self._close({"p"}, _PARAGRAPH_SCOPES):
                self.write("\n")
        elif name == "table" or name in _TABLE_PARTS:
            self._close({name} if name in _SCOPES else _CELLS, {"table"})
        else:
            self._close(
                _HEADINGS if name in _HEADINGS else {name},
                _SCOPES | {"ol", "ul"} if name == "li" else _SCOPES,
            )

    def finish(self) -> str:
        self._close_from(0)
        return "".join(self._texts[0])


def text_of(source: str) -> str:
    """Extract the plain text from one HTML description."""
    builder, last_start_tag = _TextBuilder(), ""
    in_head = in_body = False
    for token_type, value in _tokenize(
        source.replace("\r\n", "\n").replace("\r", "\n"), builder.is_foreign
    ):
        if token_type == "raw":
            builder.write(value, fits_table=last_start_tag in ("script", "style"))
        elif token_type == "text":
            stripped = value.lstrip(_SPACE)
            builder.write(
                value if in_head or in_body else stripped, fits_table=not stripped
            )
            in_body = in_body or bool(stripped)
        elif value == "br":
            builder.start("br")
            builder.write("\n")
            in_body = True
        elif token_type == "start":
            in_head = in_head or value in _HEAD_CONTENT
            in_body = in_body or not (value in _HEAD_CONTENT or value == "html")
            builder.start(last_start_tag := value)
        elif in_body or value in ("body", "html"):
            builder.end(value)
            in_body = True
    return builder.finish()


def _extract_text_batch(sources: pa.Array) -> pa.Array:
    return pa.array(
        [None if source is None else text_of(source) for source in sources.to_pylist()],
        sources.type,
    )


def plain_text(source: str) -> Column:
    """Apply ``text_of`` to a SQL expression. The module is pickled by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    complex_html = F.expr(f"IF({simple_html.is_simple(source)}, NULL, {source})")
    return F.coalesce(
        F.arrow_udf(_extract_text_batch, "string")(complex_html),
        F.expr(simple_html.text(source)),
    )
