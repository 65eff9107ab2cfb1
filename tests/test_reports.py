"""Tests for the report queries on a few synthetic apps, with hand-computed expected values."""

from datetime import datetime

import pytest

from shelfwatch.operators.documents import SHAPES
from shelfwatch.plans import registry
from tests import builders as build
from tests.support import assert_same_rows, collect_rows

TRACKING = "DATA_USED_TO_TRACK_YOU"
LINKED = "DATA_LINKED_TO_YOU"
NOT_COLLECTED = "DATA_NOT_COLLECTED"


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that asserts a query's rows, in any order, given documents by app id and any other tables."""

    def assert_query_result(name, expected, play=None, apple=None, **tables):
        scraped_tables = dict(
            play_scraped=build.scraped(play or {}),
            apple_scraped=build.scraped(apple or {}),
        )
        result_df = registry.get_queries()[name](
            spark, build.write_tables(tmp_path, **scraped_tables | tables)
        )
        assert_same_rows(
            collect_rows(result_df),
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def category(name, *data_types, **fields):
    return {
        "category": name,
        "data_types": [{"data_type": data_type, **fields} for data_type in data_types],
    }


def safety(collection=None, sharing=None, **fields):
    return {"data_safety": {"collection": collection, "sharing": sharing}, **fields}


def make_permissions(*pairs):
    return [{"group": group, "permission": permission} for group, permission in pairs]


def branch(name, purposes=None, **categories):
    data_categories = [
        {"identifier": identifier, "data_types": data_types}
        for identifier, data_types in categories.items()
    ]
    return {
        "identifier": name,
        "data_categories": data_categories,
        "purposes": purposes,
    }


def labels(*branches, **fields):
    return {"privacy_nutrition_labels": list(branches), **fields}


def test_apple_privacy_disclosures(check):
    linked = branch(
        LINKED,
        [branch("ADS", USAGE=["Taps", "Taps"]), branch("OTHER")],
        LOCATION=[],
        CONTACT=["Mail"],
    )
    expected = [
        (1, LINKED, "ADS", "USAGE", "Taps"),
        (1, LINKED, "OTHER", None, None),
        (1, LINKED, None, "LOCATION", None),
        (1, LINKED, None, "CONTACT", "Mail"),
        (1, NOT_COLLECTED, None, None, None),
    ]
    check(
        "apple_privacy_disclosures",
        expected,
        apple={1: labels(linked, branch(NOT_COLLECTED)), 2: labels(), 3: {}},
    )


def test_apple_tracking_by_genre(check):
    apple = {
        1: labels(
            branch(TRACKING),
            branch(TRACKING),
            branch(LINKED),
            primary_genre_id=7,
            price=0,
        ),
        2: labels(branch(NOT_COLLECTED), branch(TRACKING.lower()), primary_genre_id=7),
        3: labels(primary_genre_id=7),
        4: {"price": 1},
    }
    check(
        "apple_tracking_by_genre",
        [(7, False, 3, 2, 1, 1, 1, 0.5), (0, True, 1, 0, 0, 0, 0, None)],
        apple=apple,
    )


def test_catalogue_rollup(check):
    # The first row was scraped exactly 730 days after this timestamp, and the second row one second later.
    updated = "2022-03-10T16:00:01Z"
    play = {
        "a.fresh": safety(
            genre_id="G", released="2019-12-31T23:30:00-02:00", updated=updated, price=1
        ),
        "a.stale": {"genre_id": "G", "updated": updated},
    }
    expected = [
        (3, "play", "G", "2020", 1, 1, 0, 1),
        (3, "play", "G", "unknown", 1, 0, 1, 0),
        (2, "play", "G", "all", 2, 1, 1, 1),
        (1, "play", "all", "all", 2, 1, 1, 1),
        (3, "apple", "unknown", "unknown", 1, 0, 0, 0),
        (2, "apple", "unknown", "all", 1, 0, 0, 0),
        (1, "apple", "all", "all", 1, 0, 0, 0),
        (0, "all", "all", "all", 3, 1, 1, 1),
    ]
    check("catalogue_rollup", expected, play, {1: labels(), 2: "cut {"})


def test_country_price_levels(check):
    prices = [
        ("a.a", "us", "USD", 2.0, None),
        ("a.b", "us", "USD", 1.0, 4.0),
        ("a.c", "us", "USD", 0.0, None),
        ("a.a", "gb", "GBP", 3.0, 3.0),
        ("a.b", "gb", "GBP", 0.0, 2.0),
        ("a.c", "gb", "GBP", 5.0, None),
        ("a.d", "gb", "EUR", 5.0, None),
        ("a.a", "DE", "EUR", 1.0, None),
        ("a.a", "fr", "", 1.0, None),
        ("a.a", "it", "EUR", -1.0, None),
    ]
    expected = [
        ("us", "USD", 3, 1, 2, 1.0, 0.75),
        ("gb", "GBP", 3, 1, 2, 1.0, 1.0),
        ("gb", "EUR", 1, 0, 0, None, None),
    ]
    check(
        "country_price_levels", expected, play_prices=[(1, *price) for price in prices]
    )


def test_cross_store_matches(check):
    play = {
        "a.b": {
            "price": 1,
            "currency": "USD",
            "score": 4,
            "released": "2020-01-01T00:30:00+02:00",
        },
        "A.b": {},
    }
    apple = {
        1: {"bundle_id": "a.b", "released": "2020-01-02T00:00:00Z", "price": 0},
        2: {"bundle_id": "a.b "},
        3: {},
    }
    expected = [
        ("a.b", 1, True, 1, "USD", 4, 0, None, None, -2),
        ("A.b", 1, False, *[None] * 3, 0, *[None] * 3),
    ]
    check("cross_store_matches", expected, play, apple)


def test_cross_store_privacy_agreement(check):
    play = {
        "a.a": safety([category("Usage data"), category(None)], [category("Audio")]),
        "a.b": safety(),
        "a.c": {},
    }
    apple = {
        1: labels(
            branch(LINKED, [branch("ADS", USAGE_DATA=[])], USAGE_DATA=[]),
            bundle_id="A.A",
        ),
        2: labels(branch(LINKED, USAGE_DATA=[]), bundle_id="a.b"),
        3: labels(branch(LINKED, HEALTH=[]), bundle_id="a.c"),
        4: labels(bundle_id="a.a"),
    }
    check(
        "cross_store_privacy_agreement",
        [("USAGE_DATA", 1, 0, 1, 0, 0.5), ("AUDIO", 0, 1, 0, 1, 0)],
        play,
        apple,
    )


def test_developer_portfolios(check):
    play = {
        "a.a": dict(
            developer_id="d", developer="Old", genre_id="G", price=1, ratings=1, score=5
        ),
        "a.b": dict(
            developer_id="d",
            genre_id="G",
            ratings=3,
            score=1,
            updated="2021-01-01T01:00:00Z",
        ),
        "a.c": dict(developer_id="d", ratings=10),
        "a.d": dict(developer="Nobody"),
    }
    apple_rows = build.scraped(
        {
            1: dict(developer_id=7, developer="Z", score=3),
            2: dict(developer_id=7, developer="Last"),
        }
    )
    expected = [
        ("play", "d", None, 3, 1, 1, 14, 2.0, datetime(2021, 1, 1, 1)),
        ("apple", "7", "Last", 2, 0, 0, 0, None, None),
    ]
    check(
        "developer_portfolios",
        expected,
        play,
        apple_scraped=[(*row[:2], 5, row[3]) for row in apple_rows],
    )


def test_document_schema_drift(check):
    complete_doc = dict.fromkeys(SHAPES["play"])
    miscased_title_doc = {name: None for name in complete_doc if name != "title"} | {
        "Title": None
    }
    play = {
        "a.a": complete_doc,
        "a.b": miscased_title_doc,
        "a.c": miscased_title_doc | {"histogram": {"1": "many"}},
        "a.d": "[]",
    }
    expected = [
        ("play", "title", "absent", 2, 2),
        ("play", "Title", "not_exported", 2, 2),
        ("play", "histogram", "wrong_type", 1, 3),
        ("play", "", "unreadable", 1, 4),
        ("apple", "", "unreadable", 1, 1),
    ]
    check("document_schema_drift", expected, play, {1: "cut {"})


def test_genre_concentration(check):
    apps = [
        ("G", "b", 1),
        ("G", "b", 2),
        ("G", "B", 3),
        ("G", "c", 2),
        ("G", "d", 1),
        ("G", "e", 1),
        ("H", "b", 5),
    ]
    apps += [("G", "f", 0), ("G", None, 9), (None, "b", 9), ("I", "b", None)]
    play = {
        f"a.n{n}": dict(zip(("genre_id", "developer_id", "min_installs"), app))
        for n, app in enumerate(apps)
    }
    check(
        "genre_concentration",
        [("G", 6, 5, 10, 0.24, 0.9, "B"), ("H", 1, 1, 5, 1, 1, "b")],
        play,
    )


def test_genre_top_apps(check):
    app = dict(genre_id="G", available=True, min_installs=5)
    play = {f"a.n{number}": app for number in range(10)} | {
        "a.rated": app | dict(ratings=1, title="Rated", histogram={"1": 1, "5": 3}),
        "a.top": app | dict(min_installs=6, histogram={"1": 0}),
        "a.gone": app | dict(min_installs=9, available=None),
        "a.unknown": app | dict(genre_id="H", min_installs=None),
    }
    expected = [
        ("G", 1, "a.top", None, 6, None, None),
        ("G", 2, "a.rated", "Rated", 5, 4, 0.25),
    ]
    check(
        "genre_top_apps",
        expected + [("G", n + 3, f"a.n{n}", None, 5, None, None) for n in range(8)],
        play,
    )


def test_play_next_queue(check):
    pending_ids = ["Z.z", "a b", *(f"b.n{number:04d}" for number in range(1000))]
    expected = [
        (app_id, position, "us", "en")
        for position, app_id in enumerate(pending_ids[:1000], 1)
    ]
    known_apps = [(app_id,) for app_id in ["a.done", "a.gone", *reversed(pending_ids)]]
    play = {"a.done": "cut {", "z.z": {}}
    not_found = [(1, "a.gone", 1)]
    check(
        "play_next_queue",
        expected,
        play,
        play_apps=known_apps,
        play_not_found=not_found,
    )


def test_play_permission_prevalence(check):
    play = {
        "a.a": dict(
            genre_id="G",
            permissions=make_permissions(("X", "camera"), ("Y", "camera"), ("X", None)),
        ),
        "a.b": dict(
            genre_id="H",
            permissions=make_permissions((None, "camera"), ("X", "Camera")),
        ),
        "a.c": dict(genre_id="H", permissions=[]),
        "a.d": dict(genre_id="H"),
        "a.e": dict(permissions=make_permissions(("X", "camera"))),
    }
    expected = [
        ("G", "camera", 1, 1, 2),
        ("H", "camera", 1, 1 / 3, 2 / 3),
        ("H", "Camera", 1, 1 / 3, 4 / 3),
    ]
    check("play_permission_prevalence", expected, play)


def test_play_privacy_by_business_model(check):
    collected = [
        category("A", "x", "x", "y", None),
        category("B", "x"),
        category(None, "z"),
    ]
    play = {
        "a.a": safety(collected, [category("A", "x")], price=0, original_price=1),
        "a.b": safety(
            price=2,
            ad_supported=False,
            permissions=make_permissions(("X", "p"), ("Y", "p"), ("X", None)),
        ),
        "a.c": {"price": 2},
        "a.d": {"ad_supported": True},
    }
    expected = [
        (True, False, False, 3, 2, 1.5, 0.5, 0.5, 1 / 3),
        (False, True, False, 1, 0, None, None, None, 0),
    ]
    check("play_privacy_by_business_model", expected, play)


def test_play_private_alternatives(check):
    one_data_type = [category("A", "x", "x")]
    two_data_types = [category("A", "x", "y")]
    play = {
        "a.a": safety(two_data_types, price=1, currency="USD")
        | build.build_similar_apps_fields("a.c", "a.b", "a.gone", "a.silent"),
        "a.b": safety(one_data_type, available=True, price=3)
        | build.build_similar_apps_fields("a.c"),
        "a.c": safety(one_data_type, available=True, price=0, currency="EUR"),
        "a.d": safety(two_data_types, price=1, currency="USD")
        | build.build_similar_apps_fields("a.c"),
        "a.gone": safety(),
        "a.silent": {"available": True},
    }
    check(
        "play_private_alternatives",
        [("a.a", 2, "a.b", 1, 2), ("a.d", 2, "a.c", 1, None)],
        play,
    )


def test_play_purpose_prevalence(check):
    purpose_with_commas = "Abuse checks, safety, and audits"
    play = {
        "a.a": safety(
            [
                category(
                    "A", "x", "y", purposes=f"Ads, {purpose_with_commas}, , Ads,Tips"
                )
            ],
            [category("A", "x")],
        ),
        "a.b": safety(
            [category("A", None, purposes="Ads")], [category(None, "x", purposes="Ads")]
        ),
        "a.c": safety(None, [category("A", "x", purposes="ads")]),
        "a.d": safety(),
        "a.e": {},
    }
    expected = [
        ("collected", "A", "Ads", 2, 0.5),
        ("collected", "A", purpose_with_commas, 1, 0.25),
    ]
    expected += [
        ("collected", "A", "Ads,Tips", 1, 0.25),
        ("shared", "A", "ads", 1, 0.25),
    ]
    check("play_purpose_prevalence", expected, play)


def test_play_safety_disclosures(check):
    collected = [category("A", "x", "x", "y", None, optional=True), category(None, "x")]
    play = {
        "a.a": safety(
            collected, [category("A", "y"), category("B", "x", optional=False)]
        ),
        "a.b": safety([]),
    }
    expected = [
        ("A", "x", True, False, True),
        ("A", "y", True, True, False),
        ("B", "x", False, True, False),
    ]
    check("play_safety_disclosures", [("a.a", *row) for row in expected], play)


def test_play_undeclared_access(check):
    permissions = make_permissions(
        ("Location", "b"),
        ("Location", "B"),
        ("Location", "b"),
        ("Audio", None),
        ("Photos", "p"),
    )
    permissions += make_permissions(("contacts", "c"), ("Storage", "s"))
    play = {
        "a.a": safety(
            [category("audio")],
            [category("Photos")],
            permissions=permissions,
            developer_id="d",
        ),
        "a.b": {"permissions": permissions},
    }
    expected = [
        ("a.a", "Location", ["B", "b"], "d", None),
        ("a.a", "Audio", [], "d", None),
    ]
    check("play_undeclared_access", expected, play)


def test_price_country_pivot(check):
    countries = "us gb de fr it ru jp in br".split()
    prices = [
        ("a.all", country, float(index)) for index, country in enumerate(countries)
    ]
    prices += [
        ("a.sale", "GB", 1.0),
        ("a.sale", "ca", 1.0),
        ("a.sale", "br", -1.0),
        ("a.free", "us", 1.0),
    ]
    play = {
        "a.all": {"price": 1},
        "a.sale": {"price": 0, "original_price": 1},
        "a.none": {"price": 1},
        "a.free": {},
    }
    expected = [("a.all", *range(9), []), ("a.sale", *[None] * 8, -1, countries[:8])]
    expected.append(("a.none", *[None] * 9, countries))
    price_rows = [
        (1, app_id, country, "X", price, None) for app_id, country, price in prices
    ]
    check("price_country_pivot", expected, play, play_prices=price_rows)
