import html
import itertools
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.functions import html_text, simple_html
from shelfwatch.functions.html_text import plain_text, text_of

CASES = {
    "": "",
    "plain": "plain",
    "a<br>b<BR/>c</br>d": "a\nb\nc\nd",
    "<p>a<p>b": "a\nb\n",
    "<p>a</p></p>b": "a\n\nb",
    "</p>a": "a",
    " \n<!-- note -->\t a ": "a ",
    "<b> a</b>": " a",
    "<style>x</style> a": "x a",
    "a\r\nb\rc": "a\nb\nc",
    "&amp;amp; &lt;br&gt; &#9733;&#x2714;&copy 1 &unknown; &#150;": "&amp; <br> ★✔© 1 &unknown; –",
    "&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";": "A\ufffd",
    "1 <3 2 < 4 </ 5> 6": "1 <3 2 < 4  6",
    '<font title="1>0">a</font>': "a",
    "a<!-- <br> -->b<!-->c<?x?>d<!-- never closed <p>": "abcd",
    'a<b title="never closed>b': "a",
    '<script>s="</p>&amp;"</script><textarea>\n<b>&amp;</textarea>': 's="</p>&amp;"<b>&',
    "<script><!--<script>a</script>b--></script>c": "<!--<script>a</script>b-->c",
    "<p>a<ul><li>b<li>c</ul>d": "a\nbcd",
    "<ul><li><p>a<li>b</ul>": "a\nb",
    "<div><p>a</div>b": "a\nb",
    "<p>a</div>b</span>c": "abc\n",
    "<b><p>a</b>b": "ab\n",
    "<p>a<hr>b<h2>c</h3>d": "a\nbcd",
    "<p>a<button><p>b</button>c": "ab\nc\n",
    "<p>a<table><tr><td><p>b<td>c</table>d": "ab\ncd\n",
    "<pre>\n\na</pre>": "\na",
    "<table><tr><td>a</td></tr>b</table>": "ba",
    "<table> <tr><td>a<table>b<td>c</td>d</table></td><p>e<tr><td>f": "e\n abdcf",
    "<table><td>a</td><style>b</style><br><table>c": "\nabc",
    "<svg><title/></svg>a<br>b": "a\nb",
    "<svg><![CDATA[a<b>&amp;]]></svg><![CDATA[c]]>d": "a<b>&amp;d",
    "<math>a<p><title>b<i></title>": "ab<i>\n",
    "&#1;&#x7f;&#xFFFF;&#0;&#xD800;": "\x01\x7f\uffff\ufffd\ufffd",
    "<p>a<svg><foreignObject><p>b</p></foreignObject></svg>c</p>d": "ab\nc\nd",
    "<p>a<svg><foreignObject><p>b</foreignObject></svg>c</p>d": "abc\nd\n",
    "<p>a<svg><desc/><section>b</section><p>c": "ab\nc\n",
    "<svg><foreignObject><style><b></style></foreignObject><style><b>a": "<b>a",
    "<p>a<math><mtext><div>b</div></mtext></math>c<desc><p>d": "abc\nd\n",
    "<p>a<template><p>b</p></template>c</p>d": "ab\nc\nd",
    "<p>a<template><div><p>b</template>c<p>d": "ab\nc\nd\n",
}

# Synthetic description fragments: simple HTML, plus edge cases that only appear to be simple.
SIMPLE_FRAGMENTS = [
    *[
        "a",
        "Text 😀",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\f",
        ">",
        "b>",
        '"',
        "$1",
        "\\",
        "amp;",
        "#65;",
        "<3",
        "& ",
    ],
    *[
        "<b>",
        "</b>",
        "<I >",
        "</i>",
        "<br>",
        "<BR/>",
        "<br />",
        "</br>",
        '<font color="#a03" title="1>0">',
        "</font>",
    ],
    *[
        "<a href='x' rel=no/>",
        "<img alt>",
        "&amp;",
        "&lt;",
        "&gt;",
        "&nbsp;",
        "&trade;",
        "&#9733;",
        "&#X2714;",
    ],
    *[
        "&#38;",
        "&#0;",
        "&#1;",
        "&#150;",
        "&#129;",
        "&#xFEFF;",
        "&#xD800;",
        "&#x1F600;",
        "&#99999999999;",
    ],
]
PARAGRAPHS = ["<p>", "</p>", "<P class=x>", "<p/>"]
BLOCKS = ["<div>", "</div>", "<li>", "</ul>", "<h2>", "<hr>"]
CLOSED_PARAGRAPHS = ["<p>a</p>", "<p><b>a<ul>", "<P> <li>", "<p>a<br><HR>", "</p>"]
EDGE_CASE_FRAGMENTS = [
    "<",
    "&",
    "&#32;",
    "&#xd;",
    "&AMP;",
    "&lt",
    "</",
    "<b",
    '<b a"',
    '<b a="<br>">',
    "<pre>",
    "<brx>",
    "<!--",
]


def html_strategy(*fragments):
    return st.lists(st.sampled_from(fragments), max_size=12).map("".join)


def extract_text_in_spark(spark, sources):
    """Return an ``(is_simple, text)`` row for each source, computed in the JVM without a Python UDF."""
    sources_df = spark.createDataFrame(
        pa.table({"source": pa.array(sources, pa.string())})
    ).coalesce(1)
    return sources_df.selectExpr(
        simple_html.is_simple("source"), simple_html.text("source")
    ).collect()


@pytest.mark.parametrize("source", CASES, ids=lambda source: source[:30])
def test_text_extraction_follows_html5(source):
    assert text_of(source) == CASES[source]


@given(
    st.lists(st.text(st.characters(exclude_characters="\r", exclude_categories=["Cs"])))
)
def test_escaped_paragraphs_round_trip(paragraphs):
    assert text_of(
        "".join(f"<p>{html.escape(text)}" for text in paragraphs)
    ) == "".join(f"{text}\n" for text in paragraphs)


@pytest.mark.parametrize(
    "piece, text",
    [("<div>a", "a"), ("<p><button>a", "a"), ("<div></li>a", "a"), ("a<br>", "a")],
)
def test_long_and_deeply_nested_html_is_not_truncated(piece, text):
    assert text_of(piece * 100_000).replace("\n", "") == text * 100_000


def test_plain_text_column_preserves_nulls(spark):
    sources_df = spark.createDataFrame(
        [(source,) for source in [*CASES, None]], "source STRING"
    )
    assert [row[0] for row in sources_df.select(plain_text("source")).collect()] == [
        *CASES.values(),
        None,
    ]


@settings(deadline=None, max_examples=25)
@given(
    st.lists(
        html_strategy(*SIMPLE_FRAGMENTS, *PARAGRAPHS * 3)
        | html_strategy(*SIMPLE_FRAGMENTS, *BLOCKS, *CLOSED_PARAGRAPHS),
        min_size=20,
    )
)
def test_jvm_extraction_matches_python_for_simple_html(spark, sources):
    assert extract_text_in_spark(spark, sources) == [
        (True, text_of(source)) for source in sources
    ]


def test_jvm_extraction_matches_python_for_random_html_classified_as_simple(spark):
    rng = random.Random(0)
    fragments = SIMPLE_FRAGMENTS + PARAGRAPHS * 3 + BLOCKS + EDGE_CASE_FRAGMENTS
    sources = [
        "".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(30_000)
    ]
    simple_results = [
        (source, text)
        for source, (is_simple, text) in zip(
            sources, extract_text_in_spark(spark, sources)
        )
        if is_simple
    ]
    assert 0.3 < len(simple_results) / len(sources) < 0.7
    assert [
        (source, text) for source, text in simple_results if text != text_of(source)
    ] == []


def test_short_tag_sequences_are_simple_unless_open_paragraph_precedes_block_end_tag(
    spark,
):
    fragments = ("a", " ", "<p>", "</p>", "<ul>", "</ul>", "<li>", "</li>", "<h2>")
    sources = [
        "".join(sequence)
        for length in range(6)
        for sequence in itertools.product(fragments, repeat=length)
    ]
    for source, (is_simple, text) in zip(
        sources, extract_text_in_spark(spark, sources), strict=True
    ):
        assert is_simple == (not re.search("<p>[a ]*</[ul]", source))
        assert not is_simple or text == text_of(source)


def test_long_simple_html_does_not_overflow_stack(spark):
    sources = [
        fragment * 100_000
        for fragment in ("a<br>", "<p><b>a</b>", "</i> ", "&lt;&#65;")
    ] + ["<p>" + "<b>a" * 100_000]
    assert extract_text_in_spark(spark, sources) == [
        (True, text_of(source)) for source in sources
    ]


def test_only_complex_html_falls_back_to_python(spark, monkeypatch):
    monkeypatch.setattr(html_text, "text_of", str.upper)
    sources_df = spark.sql("SELECT explode(array('a<br>b', '<table>c')) AS source")
    assert [row[0] for row in sources_df.select(plain_text("source")).collect()] == [
        "a\nb",
        "<TABLE>C",
    ]
