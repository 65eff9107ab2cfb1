"""Table-driven tests for the scalar SQL expression helpers."""

import json
from datetime import datetime

import pytest

from shelfwatch.functions import (
    json_values,
    keyed,
    markup,
    positional,
    sql,
    text,
    times,
    urls,
)
from shelfwatch.functions.positional import (
    BOOLEAN,
    INTEGER,
    NUMBER,
    RAW_JSON,
    TEXT,
    TIME,
    Field,
    RecordLayout,
    list_of,
)


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_expression(expression, cases, input_type="STRING"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {input_type}"
        ).coalesce(1)
        assert (
            dict(
                zip(
                    cases,
                    input_df.selectExpr(f"{expression} AS y")
                    .toArrow()["y"]
                    .to_pylist(),
                )
            )
            == cases
        )

    return assert_expression


def test_sql_literals_round_trip(spark):
    values = [
        "",
        "it's",
        'say "a"',
        "back\\slash\\",
        "\\n\n\t",
        "${spark.app.name}",
        "100%_\\%",
        "é𝔊",
        "'); --",
    ]
    assert list(spark.sql(f"SELECT {sql.literals(values)}").first()) == values


def test_trim_removes_only_unicode_whitespace(check):
    long_inner_whitespace = "a" + " " * 200_000 + "b"
    check(
        text.trim_whitespace("x"),
        {
            "\t\x85\xa0a b\u3000\r\n": "a b",
            "\ufeffa\x1f": "\ufeffa\x1f",
            "  ": "",
            long_inner_whitespace: long_inner_whitespace,
        },
    )


def test_parses_decimal_integers(check):
    valid = {"+5": 5, "005": 5, "-9223372036854775808": -(2**63), "0" * 40 + "7": 7}
    invalid = [
        "",
        "+",
        "5.0",
        "1e3",
        " 5",
        "5\n",
        "9223372036854775808",
        "١٢",
        "0x10",
        None,
    ]
    check(text.decimal_integer("x"), valid | dict.fromkeys(invalid))


def test_android_id_validation_is_callable_from_sql(spark, check):
    text.register_sql_functions(spark)
    valid = ["a.b", "Com.Example.App_2", ".".join(["a"] * 50_000)]
    invalid = ["", "a", "a.", "a..b", "a.1b", "_a.b", "a.b\n", " a.b", "a.é", "a-b.c"]
    check(
        "valid_android_app_id(x)",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False) | {None: None},
    )


def test_timestamp_conversions_ignore_session_time_zone(check, configured):
    configured({"spark.sql.session.timeZone": "America/St_Johns"})
    check(
        times.from_epoch_seconds("x"),
        {
            -1: datetime(1969, 12, 31, 23, 59, 59),
            1710037800: datetime(2024, 3, 10, 2, 30),
        },
        "BIGINT",
    )
    check(
        times.to_epoch_seconds("CAST(x AS TIMESTAMP_NTZ)"),
        {"1969-12-31 23:59:59.5": -1, "2024-03-10 02:30:00.999": 1710037800},
    )
    valid = {
        "2020-12-31T23:30:00.25-02:00": datetime(2021, 1, 1, 1, 30, 0, 250000),
        "0001-01-01T00:00:00Z": datetime(1, 1, 1),
        "2020-06-01t12:00:59.9999999z": datetime(2020, 6, 1, 12, 0, 59, 999999),
        "2016-12-31T23:59:60Z": datetime(2017, 1, 1),
        "2020-06-01T12:00:00+19:00": datetime(2020, 5, 31, 17),
        "2020-06-01T12:00:00-00:30": datetime(2020, 6, 1, 12, 30),
    }
    invalid = ["2020-12-31", "2020-12-31T23:30:00", "2021-02-29T00:00:00Z", "now"]
    invalid += [
        "2020-12-31T24:00:00Z",
        "2020-12-31T23:30:61Z",
        "2020-12-31T23:30:00+24:00",
    ]
    check(times.from_rfc_3339("x"), valid | dict.fromkeys(invalid))


def test_query_parameter_returns_first_exact_name_match(check):
    cases = {
        "/a?subpage=1&page=2&page=3#page=4": "2",
        "/a b[]?page=%35+x": "5 x",
        "/a?page&page=2": "",
        "/a#?page=2": "",
    }
    check(urls.query_parameter("x", "page"), cases)


def test_extracts_developer_id_from_url(check):
    cases = {
        "/store/apps/dev?id=5509": "5509",
        "https://play.example.com/store/apps/dev?hl=en&id=A+B%21#top": "A B!",
        "/store/apps/developer?id=Pro;+My+%26+Apps&hl=en": "Pro;+My+%26+Apps&hl=en",
    }
    check(
        urls.developer_id("x"),
        cases
        | dict.fromkeys(
            [
                "",
                "/store/apps/dev?id=",
                "/store/apps/dev/?id=1",
                "/store/apps/devs?id=1",
            ]
        ),
    )


def test_json_must_be_exactly_one_value(check):
    invalid = [
        "",
        "[1] x",
        "[1],[2]",
        "[1]]",
        '[1]],"x":[[2]',
        "[1",
        '["1"]',
        "[1.0]",
        "null",
    ]
    check(
        json_values.parse_as("x", "ARRAY<INT>"),
        {" [1] \n": [1]} | dict.fromkeys(invalid),
    )
    is_single_value = json_values.wraps_single_value(json_values.parse_wrapped("x"))
    check(
        is_single_value,
        {"null": True, '{"a":1,"a":2}': True}
        | dict.fromkeys(["", " ", "1,2", "1]", "[1] x", "NaN", "'a'"], False),
    )


def test_get_path_traverses_arrays_and_objects(check):
    def build_path_expr(path):
        return f"to_json({positional.get_path('parse_json(x)', path)})"

    check(
        build_path_expr("1.0.2"),
        {
            "[0,[[0,0,7]]]": "7",
            '{"1":[{"2":7}]}': "7",
            "[0,[[0,0,null]]]": "null",
            "[0,[5]]": None,
            "[]": None,
        },
    )
    check(
        build_path_expr("0.#.1"),
        {
            '[[[0,"a"],[0],{"1":null},5]]': '["a",null]',
            "[[]]": "[]",
            '[{"0":[0,1]}]': None,
        },
    )


@pytest.mark.parametrize(
    "kind, values, problems",
    [
        (
            TEXT,
            {'"a\\u0000b"': "ab", '""': ""},
            {"5": "wrong_type", '["a"]': "wrong_type"},
        ),
        (BOOLEAN, {"false": False}, {"1": "wrong_type", '"true"': "wrong_type"}),
        (
            NUMBER,
            {"5": 5.0, "-2.5": -2.5, "1e3": 1000.0},
            {'"7"': "wrong_type", "true": "wrong_type"},
        ),
        (
            INTEGER,
            {
                "5": 5,
                "5.0": 5,
                "1e3": 1000,
                str(2**63 - 1): 2**63 - 1,
                str(2**53 + 1): 2**53 + 1,
            },
            {"5.5": "not_integer", '"7"': "wrong_type"}
            | dict.fromkeys(
                [str(2**63), repr(2.0**63), "1e30", "1e999"], "out_of_range"
            ),
        ),
        (
            TIME,
            {"86400": datetime(1970, 1, 2)},
            {
                "0.5": "not_integer",
                "253402300800": "out_of_range",
                "1e18": "out_of_range",
            },
        ),
        (RAW_JSON, {'[1, {"a": null}]': '[1,{"a":null}]'}, {}),
        (
            list_of(NUMBER),
            {"[1,2.5]": [1.0, 2.5], "[]": []},
            {"[1,null]": "wrong_type", "1": "wrong_type"},
        ),
        (list_of(NUMBER, "keep"), {"[1,null]": [1.0, None]}, {'[1,"2"]': "wrong_type"}),
        (list_of(TEXT, "skip"), {'[null,"a"]': ["a"]}, {"[1]": "wrong_type"}),
    ],
)
def test_field_types_are_validated_without_coercion(check, kind, values, problems):
    layout = RecordLayout([Field("value", "0", kind, required=True)])
    nodes_expr = layout.locate("parse_json(concat('[', x, ']'))")
    check(sql.let(nodes_expr, lambda nodes: layout.values(nodes)["value"]), values)
    expected_errors = {
        source: [{"path": "0", "problem": problem}]
        for source, problem in (problems | {"": "missing", "null": "missing"}).items()
    }
    check(
        sql.let(nodes_expr, layout.faults),
        expected_errors | {source: [] for source in values},
    )


def test_keyed_schema_distinguishes_null_from_empty_and_rejects_wrong_types(check):
    schema = {
        "name": keyed.STRING,
        "parts": [{"size": keyed.QUOTED_BIGINT}],
        "count": keyed.INT,
    }
    read_expr = sql.let(
        keyed.parse("x", schema),
        lambda parsed: f"IF({keyed.matches_schema(parsed, schema)}, {keyed.read(parsed, schema)}, NULL)",
    )
    null_record = dict.fromkeys(schema)
    valid = {
        '{"other": [1], "Name": 5}': null_record,
        '{"name": "5", "parts": []}': null_record | {"name": "5", "parts": []},
        '{"parts": [null, {}, {"size": "+7"}]}': null_record
        | {"parts": [None, {"size": None}, {"size": 7}]},
    }
    invalid = [
        {"name": 5},
        {"parts": {}},
        {"parts": [{"size": 7}]},
        {"parts": [{"size": "7.0"}]},
        {"count": 1.0},
        {"count": 2**31},
        [],
    ]
    check(read_expr, valid | dict.fromkeys(map(json.dumps, invalid)))


def test_tag_and_attribute_parsing_follows_html5(check):
    hrefs = sql.transform(
        markup.start_tags("x", "a"),
        lambda tag: f"{markup.attributes(tag, 'href')}.href",
    )
    cases = {
        "<A HREF=1><a\nhref = '2'/><a/href=\"3\"><a x='>' href=4 href=5><a hreflang=6>": [
            "1",
            "2",
            "3",
            "4",
            "",
        ],
        "<!-- <a href=1> --!><a href=2><!--><a href=3><!-- <a href=4>": ["2", "3"],
        "<title><a href=1></title ><style><a href=2></style><a href=3><script><a href=4>": [
            "3"
        ],
        "<script><!--<script></script><a href=1>--></script><a href=2>": ["2"],
        "<p title='<a href=1>'></p x='<a href=2>'><abbr href=3><a href='4": [],
        '<a href="?a=1&amp;b=2&copy=3&copy;&notit&not">': ["?a=1&b=2&copy=3©&notit¬"],
        '<a href="&#47;&#x1F600;&#150;&#0;&#xD800;&#99999999999;&#;&amp;amp;\r\n">': [
            "/😀–\ufffd\ufffd\ufffd&#;&amp;\n",
        ],
        "<a " + "x=y " * 100_000 + "href=1>" + "<script>" + "<" * 200_000: ["1"],
    }
    check(hrefs, cases)
