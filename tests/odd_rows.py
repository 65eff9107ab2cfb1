"""A small synthetic test dataset covering all twelve tables, with deliberately malformed records.

Combines hand-written edge cases with valid records in which random nodes are replaced, dropped or converted
to objects. The output is deterministic for a given seed.
"""

import copy
import json
import random
from urllib.parse import quote_plus

from tests import builders as build
from tests.bruteforce.payloads import DETAILS_LAYOUT
from tests.bruteforce.play import EXTRA_COUNTRIES

PLAY_IDS = [f"com.example.app{number}" for number in range(150)] + [
    "Com.Example.App1",
    "bad id",
    "one",
    "é.é",
    "a.b\n",
]
APPLE_IDS = [0, -5, 2**63 - 1, *range(100, 220)]
SIMPLE_VALUES = [
    None,
    None,
    "",
    "text",
    "7",
    7,
    0,
    -1,
    2.5,
    True,
    False,
    [],
    [None],
    ["a", 1],
    {},
    {"0": "a", "1": "b"},
]
EDGE_CASE_VALUES = SIMPLE_VALUES + [
    "a\0b",
    "NaN",
    "2024-02-30T00:00:00Z",
    5.0,
    1e30,
    2**31,
    2**63,
    253_402_300_800,
    2.0**63,
]
CATEGORIES = ["Location", "Photos", "Personal details", "Audio"]
PURPOSES = [
    "Core features",
    "Promotions",
    "Abuse checks, safety, and audits",
    "",
    " padded",
]
LINKS = [
    "/store/apps/dev?id=12345",
    "/store/apps/developer?id=Tiny;+Apps%21&hl=en",
    "/store/apps/developer?id=",
    "https://play.example.com/store/apps/dev?hl=en&id=Lone+Works%21&id=2#top",
    "//play.example.com/store/apps/dev?id=caf%C3%A9 au lait",
    "/store/apps/dev?id=&id=5",
    "/store/apps/dev?id&id=5",
    "/store/apps/dev?xid=5#id=6",
    "/store/apps/dev?id=100%",
    "/Store/apps/dev?id=5",
    "/x/store/apps/dev?id=5",
    "",
]
DESCRIPTIONS = [
    "",
    " \n lead<BR/>x &amp;amp; &#x2714;&nbsp;<3",
    "<p>one<p>two</p></p><ul><li>a<li><p>b</ul>c<p>left open",
    '<b title="1>0">a\0b</b>\r\n<!-- <br> --><script>"</p>&amp;"</script><div><p>x</div> ',
]


def mutate_random_node(value, rng, choices=EDGE_CASE_VALUES):
    """Return a copy with one random node replaced, removed, or converted from an array to an object."""
    value, candidates = copy.deepcopy(value), []
    queue = [value]
    for node in queue:
        for key, child in node.items() if isinstance(node, dict) else enumerate(node):
            candidates += [(node, key)] * (child is not None)
            queue += [child] * isinstance(child, dict | list)
    parent, key = rng.choice(candidates)
    if isinstance(parent[key], list) and rng.random() < 0.5:
        parent[key] = {
            str(index): child
            for index, child in enumerate(parent[key])
            if child is not None
        }
    elif rng.random() < 0.2 and (isinstance(parent, dict) or key == len(parent) - 1):
        del parent[key]
    else:
        parent[key] = copy.deepcopy(rng.choice(choices))
    return value


def maybe_mutate(probability, value, rng, choices=EDGE_CASE_VALUES):
    return (
        mutate_random_node(value, rng, choices) if rng.random() < probability else value
    )


def generate_details(rng, is_paid):
    samples = {"text": "words", "integer": 21, "number": 4.25, "time": 1_600_000_000}
    values = {
        name: samples[kind]
        for name, kind, _ in DETAILS_LAYOUT
        if kind in samples and rng.random() < 0.8
    } | dict(
        title=rng.choice(["Alpha", "Beta\0", "𝔊amma"]),
        description_html=rng.choice(DESCRIPTIONS),
        link=rng.choice(LINKS[:5]),
        available=rng.choice([1, 1, 1, 1.0, 2]),
        price=rng.choice([1_990_000, 0, None]) if is_paid else 0,
        original_price=2_990_000 if is_paid else None,
        currency=rng.choice(["USD"] * 30 + ["", None]),
    )
    permissions = [
        [["Photos", None, [[None, "read"], [None], [None, "write"]], None], []],
        None,
        [[None, "go online"]],
    ]
    screenshots = [
        [None, None, None, [None, None, "https://img.example.net/1"]],
        [None, None, None, [0, 0, None]],
        [1],
    ]
    extras = {
        "20": [True],
        "21": [1, 2.5],
        "48": [0],
        "74.2": permissions,
        "78.0": screenshots,
        "118": [[[[0, 0, "FAMILY"]]]],
    }
    return build.details(
        {path: value for path, value in extras.items() if rng.random() < 0.8}, **values
    )


def generate_data_safety(rng):
    categories = [
        build.category("Location", ("Rough", True, "Promotions"), (None, None, None)),
        build.category("Photos"),
    ]
    practices = rng.choice(
        [
            {},
            {"9": [None, "Security practices"]},
            {"9": [0, "Security practices", [[0, "Encrypted"], [0, None], [0]]]},
        ]
    )
    return build.safety(rng.choice([None, [], categories]), categories, practices)


def generate_edge_case_bodies():
    details = build.envelope(0, build.details())
    similar = build.envelope(1, build.similar())
    invalid_details = build.envelope(0, build.details(title=5))
    valid_body = build.body(details, similar)
    yield from (
        None,
        "",
        build.RATE_LIMITED_BODY,
        build.RATE_LIMITED_BODY.lower(),
        valid_body[1:],
        valid_body[:-9],
        valid_body + "x",
        valid_body + ",[]",
        valid_body + " \n",
    )
    yield from (
        ")]}'\n\n" + text
        for text in (
            "",
            "null",
            "{}",
            "[]",
            "[null]",
            "[1]",
            '[""]',
            "[{}]",
            "[['a']]",
            "[[NaN]]",
        )
    )
    edge_cases_by_index = {
        0: [None, 5, "er"],
        1: [None, 5],
        2: [5, [], " ", "[1] x", "1,2", "[", "null", '{"1":1,"1":2}'],
        6: [None, 2, "x", "+2", "7", "-1", "2.0"],
    }
    for index, values in edge_cases_by_index.items():
        for value in values:
            safety = build.envelope(2, build.safety())
            yield build.body(
                details, None, similar, [*safety[:index], value, *safety[index + 1 :]]
            )
    empty_similar = build.envelope(1, "")
    invalid_similar = build.envelope(1, build.build_nested_arrays({"1.1.1.21.0": "x"}))
    sequences = [
        [details],
        [similar],
        [similar, details],
        [details, similar[:6]],
        [invalid_details, empty_similar],
        [empty_similar, invalid_details],
    ]
    sequences += [
        [invalid_details, details, similar],
        [details, invalid_details, similar],
        [details, invalid_similar, empty_similar],
        [details, build.envelope(0, None)],
    ]
    yield from (build.body(*envelopes) for envelopes in sequences)
    yield from (build.app_response_body(link=link) for link in [*LINKS, None, 5])
    yield from (
        build.app_response_body(ratings=value, updated=value)
        for value in EDGE_CASE_VALUES + [2**63 - 1, -(2**63), -62_135_596_800]
    )
    yield from (
        build.response_body(build.details({"74.2": tree, "21": tree}))
        for tree in ("x", [5], [[None]], [[[1]]], [[[0, 5]]], [None], [])
    )
    title_overrides = [
        {"4.0.1": "\u2003Data shared\n"},
        {"4.1.1": "Data collected "},
        {"4.0": {"1": "Data shared"}},
    ]
    for paths in ({"4": None, "9": 5}, {"9": None}, *title_overrides):
        yield build.response_body(
            build.details(), build.similar(), build.safety(paths=paths)
        )


def play_responses(rng):
    requests = [
        (f"org.corner.case{index}", "us", body)
        for index, body in enumerate(generate_edge_case_bodies())
    ]
    for index, app_id in enumerate(PLAY_IDS[40:]):
        is_paid = index % 5 == 0
        for country in ["us"] * rng.randint(1, 4) + (
            EXTRA_COUNTRIES * 2 + ["ca", "GB"]
        ) * is_paid:
            similar_apps = [
                build.member(similar_id, score=4, price=990_000, currency="USD")
                for similar_id in rng.choices(PLAY_IDS, k=rng.randint(0, 3))
            ]
            payloads = [
                maybe_mutate(
                    0.4 if country == "us" else 0.05,
                    generate_details(rng, is_paid),
                    rng,
                )
            ]
            if country == "us":
                payloads += [
                    maybe_mutate(0.2, build.similar(*similar_apps), rng),
                    maybe_mutate(0.3, generate_data_safety(rng), rng, SIMPLE_VALUES),
                ]
            requests.append(
                (
                    app_id,
                    country,
                    rng.choice(
                        [build.response_body(*payloads)] * 20
                        + [build.response_body(""), build.RATE_LIMITED_BODY, None]
                    ),
                )
            )
    requests += [("org.corner.throttled", "us", build.RATE_LIMITED_BODY)] * 11 + [
        ("org.corner.offline", "us", None)
    ] * 10
    return [
        build.play_response(
            response_id,
            app_id,
            body,
            rng.randrange(-40, 100) * 7.5 + rng.choice([0, 0, 0.01]),
            country,
        )
        for response_id, (app_id, country, body) in enumerate(requests, 1)
    ]


def generate_lookup_entry(app_id, rng):
    entry = dict(
        trackId=app_id,
        trackName=rng.choice(["Alpha", "Beta"]),
        artworkUrl512=rng.choice(["", "large"]),
        artworkUrl100="medium",
        artworkUrl60="small",
        genres=["Weather", None],
        genreIds=["6001", "+7"],
        fileSizeBytes="1024",
        releaseDate="2020-12-31T23:30:00.25-02:00",
        price=rng.choice([0, 0.99]),
        userRatingCount=3,
        averageUserRatingForCurrentVersion=4.5,
        screenshotUrls=[],
        unknown={"trackId": "x"},
    )
    return {key: value for key, value in entry.items() if rng.random() < 0.9}


def apple_responses(rng):
    data_categories = [
        {"identifier": "LOCATION", "dataTypes": ["Rough", None]},
        {"dataTypes": []},
    ]
    label = {
        "identifier": "DATA_LINKED_TO_YOU",
        "dataCategories": [],
        "purposes": [{"identifier": "ADS", "dataCategories": data_categories}],
    }
    edge_case_bodies = [
        "",
        "null",
        "[]",
        "{}",
        "{} x",
        '{"results":null,"data":null}',
        '{"results":[null],"data":[null]}',
        '{"results":{},"data":""}',
    ]
    requests = [
        (900 + index, kind, [1, None], 200, body)
        for index, body in enumerate([*edge_case_bodies, None])
        for kind in ("lookup", "privacy")
    ]
    for batch in range(60):
        requested_ids = rng.choices(APPLE_IDS, k=4)
        for kind in ["lookup"] * rng.randint(0, 3) + ["privacy"] * rng.randint(0, 3):
            returned_ids = rng.choices(requested_ids, k=6) + [rng.choice(APPLE_IDS)]
            entries = [
                (
                    generate_lookup_entry(app_id, rng)
                    if kind == "lookup"
                    else build.privacy_entry(app_id, *[label] * rng.randint(0, 2))
                )
                for app_id in returned_ids
            ]
            body = json.dumps(
                maybe_mutate(
                    0.4, {"results" if kind == "lookup" else "data": entries}, rng
                )
            )
            requests.append(
                (
                    batch,
                    kind,
                    requested_ids + rng.choice([[], [None], [100]]),
                    rng.choice([200] * 12 + [None, 429, 500]),
                    body,
                )
            )
    return [
        (
            response_id,
            *request[:3],
            build.at_minute(rng.randrange(6) * 25.01),
            *request[3:],
        )
        for response_id, request in enumerate(requests, 1)
    ]


def apple_pages(rng):
    url = build.app_url
    anchors = [
        f"<A CLASS='x' HREF='{url(301)}'><a href={url(302)} rel=next><a title='1 > 0'\n href = \"{url('0303')}\"/>",
        f'<a href="{url(304)}?x=1"><a href="{url(305)}/"><a href="{url(306)} ">'
        f'<area href="{url(307)}"><a data-href="{url(308)}">',
        f"<!-- <a href='{url(309)}'> --><script>'<a href=\"{url(310)}\">'</script><p title='<a href=\"{url(311)}\">'>",
        f'<a href="{url(312).replace("/us/", "&#47;us&sol;")}">'
        f'<a href="{url(313)}" href="{url(314)}"><a title=" href={url(315)} ">',
        f'<a class="paginate-more" href=""><a class=paginate-more href="{url(316)}">'
        f'<a class=paginate-more href="{url(317)}">',
        '<a class="paginate-more off" href="no">'
        '<a href="?a=1&amp;b=&#x32;&eacute;&#128;&#0;&nope;" class="paginate&#45;more">',
        f'<a href="{url(2**63)}"><a href="{url(318)}">',
        f'<a href="{url(2**63 - 1)}"><a><a href><a href="{url(319)}',
    ]
    rows = [
        build.page(0, 1, html, genre=7001, letter=letter)
        for letter, html in zip("ABCDEFGH", anchors)
    ]
    rows += [
        build.page(0, page_number, build.listing(320))
        for page_number in ("x", "", "1.0", "0&page=3", "-1#page=2", 2**63)
    ]
    rows += [
        build.page(0, 1, build.listing(321), genre=None),
        build.page(0, 1, build.listing(322), letter=None),
    ]
    for _ in range(90):
        html = build.listing(
            *rng.choices(APPLE_IDS[2:], k=rng.randint(0, 4)), more=rng.random() < 0.8
        )
        genre_and_letter = rng.choice([6000, 6001, 6002, 99]), rng.choice("AB*")
        rows.append(
            build.page(
                0,
                rng.randint(1, 5),
                rng.choice([html] * 15 + [None]),
                rng.randrange(5) * 20,
                *genre_and_letter,
                rng.choice([200] * 9 + [429, None]),
            ),
        )
    configs = [
        '{"MEDIA_API":{"token":"made-up a+b é"}}',
        "{}",
        '{"MEDIA_API":null}',
        '{"MEDIA_API":{"token":7}}',
        '{"MEDIA_API":[]}',
        "[]",
        "null",
        "{} x",
        "",
    ]
    name = "web-experience-app/config/environment"
    meta_tags = [
        f"<meta name='{name}'><META CONTENT='{quote_plus(config)}' NAME='{name}'><meta name='{name}' content='x'>"
        for config in configs
    ]
    meta_tags += [
        f"<meta name='{name}' content='%7B%7D%+1'>",
        f"<!-- <meta name='{name}' content='%7B%7D'> -->",
        "",
        None,
    ]
    rows += [
        (
            0,
            "config",
            None,
            None,
            "https://apps.example.com/us/",
            build.START_TIME,
            500,
            html,
        )
        for html in meta_tags
    ]
    return [(row_id, *row[1:]) for row_id, row in enumerate(rows, 1)]


def play_document(rng):
    def generate_categories():
        data_types = [
            dict(
                data_type=rng.choice("ab"),
                optional=rng.random() < 0.7,
                purposes=", ".join(rng.choices(PURPOSES, k=2)),
            )
            for _ in range(2)
        ]
        return [
            dict(category=name, data_types=data_types[: rng.randint(0, 2)])
            for name in rng.choices(CATEGORIES, k=rng.randint(0, 3))
        ]

    developer = rng.randrange(30)
    return dict(
        app_id="not.the.row",
        country=rng.choice(["us", "us", "GB", "", 5, "01", "a/b=c"]),
        language=rng.choice(["en", "en", None]),
        title=rng.choice(["Alpha", "Beta", "Tide Tables"]),
        genre_id=rng.choice(["WEATHER", "TOOLS", "all"]),
        developer=f"Maker {developer % 7}",
        developer_id=rng.choice([f"dev{developer}"] * 5 + ["\uffff", "𝔊"]),
        developer_email=rng.choice(
            [
                f"Maker{developer // 2}@example.com ",
                f"\u3000maker{developer // 2}@example.com",
                " ",
                None,
                None,
                None,
            ]
        ),
        developer_website=rng.choice(
            [f"https://{developer}.example", "maker1@example.com", "", None, None, None]
        ),
        price=rng.choice([0, 0, 1.99]),
        original_price=rng.choice([None, None, 2.99]),
        currency=rng.choice(["USD", "USD", "EUR", None]),
        score=rng.choice([4.5, 3]),
        ratings=rng.choice([0, 10, 25, -3]),
        min_installs=rng.choice([0, 100, 100, 5000]),
        min_api=21,
        histogram={str(stars): rng.choice([0, 0, 3]) for stars in range(1, 6)},
        available=rng.random() < 0.8,
        ad_supported=rng.random() < 0.5,
        in_app_purchases=rng.random() < 0.5,
        released=rng.choice(["2019-12-31T23:30:00-02:00", "2021-05-01T00:00:00.5Z"]),
        updated=rng.choice(["2022-03-10T16:00:40Z", "2024-01-01T00:00:00Z"]),
        screenshots=["a", None],
        permissions=[
            dict(group=rng.choice(CATEGORIES), permission=rng.choice("pqrs"))
            for _ in range(rng.randint(0, 4))
        ],
        similar=[
            dict(app_id=similar_id, title=5)
            for similar_id in rng.choices(
                PLAY_IDS[:110] + PLAY_IDS[-5:], k=rng.choice([0, 1, 1, 2, 3])
            )
        ],
        data_safety=dict(
            collection=generate_categories(),
            sharing=generate_categories(),
            security_practices=[],
        ),
    )


def apple_document(rng):
    def generate_categories():
        return [
            dict(
                identifier=name.upper().replace(" ", "_"),
                data_types=["x", "y"][: rng.randint(0, 2)],
            )
            for name in rng.choices(CATEGORIES, k=rng.randint(0, 2))
        ]

    label_names = ["DATA_USED_TO_TRACK_YOU", "DATA_LINKED_TO_YOU", "DATA_NOT_COLLECTED"]
    return dict(
        bundle_id=rng.choice([str.lower, str.upper])(rng.choice(PLAY_IDS[:60])),
        title=rng.choice(["Alpha", "Beta"]),
        developer="Maker 1",
        developer_id=rng.randrange(9),
        primary_genre_id=rng.choice([6000, 6001, 0]),
        genre_ids=[6000],
        size=rng.randrange(-1, 50),
        price=rng.choice([0, 0.99]),
        currency="USD",
        score=4,
        reviews=rng.randrange(5),
        released="2020-01-01T01:00:00+05:30",
        updated="2021-01-01T00:00:00Z",
        scraped_when=rng.choice([None, "2024-03-03T03:03:03Z"]),
        version=5,
        privacy_nutrition_labels=[
            dict(
                identifier=name,
                data_categories=generate_categories(),
                purposes=[
                    dict(identifier="ADS", data_categories=generate_categories())
                ][: rng.randint(0, 1)],
            )
            for name in rng.choices(label_names, k=rng.randint(0, 3))
        ],
    )


def generate_scraped_rows(app_ids, make_document, rng):
    edge_case_docs = [
        "",
        "null",
        "[]",
        "[{}]",
        "{}",
        " {} ",
        "{} x",
        "{},{}",
        '{"title":"cut',
        "{'title':'a'}",
        '{"price":NaN}',
        '{"Title":5}',
        '{"price":""}',
    ]
    docs = [
        maybe_mutate(
            0.3,
            mutate_random_node(
                mutate_random_node(make_document(rng), rng, [None]), rng, [None]
            ),
            rng,
        )
        for _ in app_ids[len(edge_case_docs) :]
    ]
    return build.scraped(dict(zip(app_ids, docs + edge_case_docs)))


def id_lists():
    files = {
        (1, "play", "b.txt"): [
            " com.example.app149\u3000",
            "com.example.app149\r",
            "\ufeffcom.example.marked",
            "",
            "a.b\x1f",
            "a.1b",
            "a..b",
        ],
        (1, "play", "a.txt"): [
            "com.example.app1",
            "COM.example.app1",
            "\x85com.example.app7",
            ".".join(["long"] * 4000),
            "\u212a.b",
        ],
        (2, "apple", "a.txt"): ["+5", "005", "\t-7\xa0", "100", str(2**63 - 1)],
        (2, "apple", "b.txt"): ["11", "5.0", ""],
        (2, "apple", "c.txt"): ["12"],
        (2, "apple", "d.txt"): ["x"],
        (3, "apple", "B.txt"): ["210", "211"],
        (3, "apple", "a.txt"): ["13", str(2**63)],
        (4, "apple", "a.txt"): ["\ufeff14", "١٢"],
    }
    return [
        (*file_key, line_number, line)
        for file_key, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def tables(seed=7):
    rng = random.Random(seed)
    landing_tables = dict(
        play_responses=play_responses(rng),
        apple_responses=apple_responses(rng),
        apple_pages=apple_pages(rng),
    )
    for rows in landing_tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    prices = [
        (
            -1 + index,
            app_id,
            country,
            rng.choice(["USD", "USD", "EUR", ""]),
            rng.choice([0, 1, 1.5, 2, -1]),
            rng.choice([None, None, 0.5, 3]),
        )
        for index, app_id in enumerate(
            PLAY_IDS[:20] + PLAY_IDS[40:85:5] + ["org.orphan.priced", "bad orphan"]
        )
        for country in rng.sample(["us", "gb", "de", "GB", "ca"], 4)
    ]
    return landing_tables | dict(
        id_lists=id_lists(),
        play_apps=[(app_id,) for app_id in PLAY_IDS[3:105] + PLAY_IDS[-5:]],
        play_scraped=generate_scraped_rows(
            PLAY_IDS[-5:-3] + PLAY_IDS[:85], play_document, rng
        ),
        play_not_found=[
            (row_id, app_id, 5)
            for row_id, app_id in enumerate([*PLAY_IDS[83:88], PLAY_IDS[140]])
        ],
        play_prices=prices,
        apple_apps=[(app_id,) for app_id in APPLE_IDS[1:100]],
        apple_scraped=generate_scraped_rows(
            APPLE_IDS[3:70] + [999], apple_document, rng
        ),
        apple_not_found=[
            (row_id, app_id, 5)
            for row_id, app_id in enumerate([*APPLE_IDS[68:73], 998])
        ],
        spider_progress=[
            (6000, "A", 1),
            (6000, "B", 3),
            (6000, "*", None),
            (6001, "A", 2),
            (6001, "B", 1),
            (6001, "a", 1),
            (99, "A", 1),
            (7001, "E", 1),
        ],
    )
