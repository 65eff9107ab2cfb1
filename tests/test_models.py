"""Tests for the ML models: quality on held-out data and behaviour on tables too small to train on."""

import json
import random
from collections import Counter

import numpy as np
import pytest

from shelfwatch.models import genres, linkage, tracking
from shelfwatch.plans import models
from shelfwatch.sources.schemas import CATALOGUE_SCHEMAS
from shelfwatch.sources.staging import stage
from shelfwatch.sources.warehouse import Warehouse
from tests import builders as build
from tests.bruteforce.catalogue import (
    get_collected_categories,
    documents,
    links,
    member_ids,
)
from tests.bruteforce.common import group_by
from tests.support import load_tables, collect_rows, collect_sorted_values


def get_expected_split(doc, label):
    return (
        "unlabelled" if label is None else "train" if doc["scrape_id"] % 5 else "test"
    )


def replace_document_fields(rows, app_ids, **fields):
    """Return the scraped rows with the given fields overwritten in the documents of `app_ids`."""
    return [
        (
            row | {"doc": json.dumps(json.loads(row["doc"]) | fields)}
            if row["app_id"] in app_ids
            else row
        )
        for row in rows
    ]


@pytest.fixture
def large(data_dir):
    return str(data_dir / "sf0.1")


def test_genre_classifier_predicts_a_training_genre_for_every_document(spark, location):
    tables = load_tables(location)
    rows = collect_rows(models.genre_classifier(spark, location))
    expected = {
        ("play", doc["app_id"]): (
            get_expected_split(doc, doc["genre_id"]),
            doc["genre_id"],
        )
        for doc in documents(tables, "play")
    }
    expected |= {
        ("apple", str(doc["app_id"])): ("unlabelled", None)
        for doc in documents(tables, "apple")
    }
    assert len(rows) == len(expected)
    assert {
        (row["store"], row["app_id"]): (row["data_role"], row["genre_id"])
        for row in rows
    } == expected
    assert {row["predicted_genre"] for row in rows} <= {
        row["genre_id"] for row in rows if row["data_role"] == "train"
    }


def test_genre_classifier_beats_majority_class_baseline(spark, large):
    predictions_df = models.genre_classifier(spark, large)
    test_rows = collect_rows(predictions_df.filter("data_role = 'test'"))
    accuracy = sum(
        row["predicted_genre"] == row["genre_id"] for row in test_rows
    ) / len(test_rows)
    assert genres.accuracy(predictions_df) == pytest.approx(accuracy)
    assert (
        accuracy
        > max(Counter(row["genre_id"] for row in test_rows).values()) / len(test_rows)
        + 0.6
    )


def test_genre_classifier_supports_many_classes(spark, warehouse_of):
    docs = {
        f"a.n{n}": {"genre_id": f"G{n // 3}", "title": f"the w{n // 3} v{n // 3} app"}
        for n in range(3 * 700)
    }
    predictions_df = models.genre_classifier(
        spark, warehouse_of(play_scraped=build.scraped(docs)).location
    )
    assert (
        len(set(collect_sorted_values(predictions_df, "predicted_genre"))) == 700
        and genres.accuracy(predictions_df) == 1
    )


def test_tracking_classifier_scores_every_apple_app(spark, location):
    rows = {
        row["app_id"]: row
        for row in collect_rows(models.tracking_classifier(spark, location))
    }
    docs = documents(load_tables(location), "apple")
    assert len(rows) == len(docs)
    for doc in docs:
        label_ids, row = (
            [
                label and label["identifier"]
                for label in doc["privacy_nutrition_labels"] or []
            ],
            rows[doc["app_id"]],
        )
        tracks = "DATA_USED_TO_TRACK_YOU" in label_ids if label_ids else None
        assert (row["tracks"], row["data_role"]) == (
            tracks,
            get_expected_split(doc, tracks),
        ) and 0 <= row["probability"] <= 1


def test_tracking_classifier_meets_auc_threshold(spark, large):
    predictions_df = models.tracking_classifier(spark, large)
    rows_by_label = group_by(
        collect_rows(predictions_df.filter("data_role = 'test'")),
        lambda row: row["tracks"],
    )
    margins = np.subtract.outer(
        *(
            [row["probability"] for row in rows_by_label[tracks]]
            for tracks in (True, False)
        )
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert tracking.area_under_roc(predictions_df) == pytest.approx(auc, rel=1e-12)
    assert auc > 0.72


def test_privacy_clusters_explain_variance_in_collected_categories(
    spark, location, tmp_path
):
    rows = collect_rows(models.privacy_profile_clusters(spark, location, str(tmp_path)))
    categories_by_app = {
        doc["app_id"]: get_collected_categories(doc)
        for doc in documents(load_tables(location), "play")
        if doc["data_safety"]
    }
    names = sorted(set().union(*categories_by_app.values()))
    vectors = {
        app_id: np.array([name in categories for name in names], float)
        for app_id, categories in categories_by_app.items()
    }
    assert sorted((row["app_id"], row["category_count"]) for row in rows) == sorted(
        (app_id, len(categories)) for app_id, categories in categories_by_app.items()
    )
    assert len(
        {(frozenset(categories_by_app[row["app_id"]]), row["profile"]) for row in rows}
    ) == len(set(map(frozenset, categories_by_app.values())))
    saved_profiles = group_by(
        Warehouse(spark, tmp_path).read(models.PRIVACY_PROFILES).collect(),
        lambda row: row.profile,
    )
    for profile, members in group_by(rows, lambda row: row["profile"]).items():
        points = np.array([vectors[row["app_id"]] for row in members])
        means = {row.category: row.mean for row in saved_profiles[profile]}
        assert profile in range(5) and {
            row.size for row in saved_profiles[profile]
        } == {len(members)}
        assert [means.get(name, 0) for name in names] == pytest.approx(
            points.mean(axis=0)
        )
        assert [row["distance"] for row in members] == pytest.approx(
            ((points - points.mean(axis=0)) ** 2).sum(axis=1)
        )
    total_sum_of_squares = sum(
        np.var(column) * len(column) for column in zip(*vectors.values())
    )
    assert sum(row["distance"] for row in rows) <= 0.7 * total_sum_of_squares


def test_recommender_beats_popularity_baseline_on_held_out_lists(
    spark, large, tmp_path
):
    tables = load_tables(large)
    similar_apps = {
        doc["app_id"]: set(member_ids(doc)) - {doc["app_id"]}
        for doc in documents(tables, "play")
    }
    held_out = {
        app_id: similar_ids
        for app_id, similar_ids in sorted(similar_apps.items())[::11]
        if similar_ids
    }
    location = build.write_tables(
        tmp_path,
        play_scraped=replace_document_fields(
            tables["play_scraped"], held_out, similar=[]
        ),
    )
    recommendations = group_by(
        collect_rows(models.similar_app_recommender(spark, location)),
        lambda row: row["app_id"],
    )
    assert (
        held_out.keys()
        <= recommendations.keys()
        <= {
            app_id
            for app_id in similar_apps
            if app_id in held_out or not similar_apps[app_id]
        }
    )
    for app_id, rows in recommendations.items():
        assert sorted(row["place"] for row in rows) == list(range(1, len(rows) + 1))
        assert (
            len({row["suggested_app_id"] for row in rows} - {app_id}) == len(rows) <= 10
        )
    most_popular = Counter(
        member
        for app_id in similar_apps.keys() - held_out.keys()
        for member in similar_apps[app_id]
    ).most_common(10)
    baseline_hits = sum(
        member in similar_ids
        for similar_ids in held_out.values()
        for member, _ in most_popular
    )
    assert (
        sum(
            row["suggested_app_id"] in held_out[app_id]
            for app_id in held_out
            for row in recommendations[app_id]
        )
        > 2 * baseline_hits
    )


def test_linkage_recovers_pairs_with_masked_bundle_ids(spark, large, tmp_path):
    tables = load_tables(large)
    packages = {
        doc["app_id"].lower(): doc["app_id"] for doc in documents(tables, "play")
    }
    matches = {
        doc["app_id"]: packages.get((doc["bundle_id"] or "").lower())
        for doc in documents(tables, "apple")
    }
    held_out = dict([pair for pair in matches.items() if pair[1]][::3])
    apple_rows = replace_document_fields(
        tables["apple_scraped"], held_out, bundle_id=None
    )
    location = build.write_tables(
        tmp_path, play_scraped=tables["play_scraped"], apple_scraped=apple_rows
    )
    pairs = collect_sorted_values(
        models.cross_store_fuzzy_links(spark, location), "apple_app_id", "play_app_id"
    )
    assert len(pairs) == len(dict(pairs))
    assert all(
        apple_id in held_out or matches[apple_id] is None for apple_id, _ in pairs
    )
    is_correct = [
        held_out[apple_id] == play_id
        for apple_id, play_id in pairs
        if apple_id in held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) and sum(is_correct) >= 0.9 * len(
        held_out
    )


def test_linkage_tolerates_typos_and_rejects_title_only_or_developer_only_matches(
    warehouse_of,
):
    rng = random.Random(5)
    play = {}
    apple = {}
    expected_links = {}

    def generate_name():
        return " ".join(
            "".join(rng.choices("abdefgiklmnoprstu", k=rng.randint(4, 7)))
            for _ in range(2)
        )

    for number in range(1500):
        # Synthetic apps; a third of them share one developer.
        developer = generate_name() if number % 3 else "Giant Works"
        app = dict(
            title=generate_name(),
            developer=developer,
            developer_website=f"https://{developer[:4]}.example",
        )
        play[f"a.n{number}"], typo_pos = app, rng.randrange(len(app["title"]))
        matching_app = app | dict(
            title=rng.choice(
                [
                    app["title"],
                    f"{app['title'][:typo_pos]}x{app['title'][typo_pos + 1 :]}",
                ]
            )
        )
        apple[number] = [
            matching_app | dict(bundle_id=f"a.n{number}"),
            matching_app,
            dict(title=app["title"], developer=generate_name()),
            app | dict(title=generate_name()),
        ][number % 4]
        if number % 4 == 1:
            expected_links[number] = f"a.n{number}"
        if number % 7 == 0:
            play[f"z.namesake{number}"] = dict(
                title=app["title"], developer=generate_name()
            )
    warehouse = warehouse_of(
        play_scraped=build.scraped(play), apple_scraped=build.scraped(apple)
    )
    result = linkage.link(
        warehouse.read("play_scraped"), warehouse.read("apple_scraped")
    )
    pairs = set(collect_sorted_values(result.links, "apple_app_id", "play_app_id"))
    assert len(pairs & expected_links.items()) >= 0.98 * len(expected_links) and len(
        pairs - expected_links.items()
    ) <= 0.01 * len(pairs)
    quality = result.quality.first()
    assert (
        quality.precision >= 0.97
        and quality.recall >= 0.97
        and quality.false_link_rate <= 0.02
    )


def test_linkage_finds_matches_among_thousands_of_near_identical_titles(warehouse_of):
    # Synthetic apps from one developer. Only the Play listings have a website, so no pair matches on every field.
    title_prefix = "Pocket Field Guide to the Coastal Birds and Wild Flowers of Northern Europe, Volume"
    apps = {
        number: dict(title=f"{title_prefix} {number}", developer="Giant Works")
        for number in range(1000, 4000)
    }
    play = {
        f"a.n{number}": app | dict(developer_website="https://giant.example")
        for number, app in apps.items()
    }
    expected_links = {number: f"a.n{number}" for number in list(apps)[::60]}
    labelled_apps = {
        number: apps[number] | dict(bundle_id=f"a.n{number}")
        for number in list(apps)[7::200]
    }
    apple = {number: apps[number] for number in expected_links} | labelled_apps
    warehouse = warehouse_of(
        play_scraped=build.scraped(play), apple_scraped=build.scraped(apple)
    )
    result = linkage.link(
        warehouse.read("play_scraped"), warehouse.read("apple_scraped")
    )
    pairs = set(collect_sorted_values(result.links, "apple_app_id", "play_app_id"))
    assert (
        len(pairs & expected_links.items()),
        len(pairs - expected_links.items()),
    ) == (len(expected_links), 0)


def get_candidate_pairs(spark, play, apple):
    """Return the candidate (Play index, Apple index) pairs for two lists of (title, developer, host) tuples."""
    stores = dict(play=play, apple=apple)
    rows = [
        (store, str(index), *fields)
        for store in stores
        for index, fields in enumerate(stores[store])
    ]
    listings_df = spark.createDataFrame(
        rows, ["store", "app_id", "title", "developer", "host"]
    )
    candidates_df = linkage._generate_candidates(
        linkage._build_block_members(listings_df)
    )
    return set(
        collect_sorted_values(
            candidates_df,
            "explode(CAST(plays.app_id AS ARRAY<INT>))",
            "int(apple.app_id)",
        )
    )


def test_blocking_keeps_all_similar_titles_with_same_developer_or_host(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abdeilnor", k=rng.randint(2, 6))) for _ in range(12)]
    titles = sorted(
        {" ".join(rng.choices(words, k=rng.randint(0, 5))) for _ in range(3000)}
    )
    trigrams = {
        title: {f" {title} "[pos : pos + 3] for pos in range(len(title) + 1)}
        for title in titles
    }
    play = [(title, "giant", "giant.example") for title in titles]
    apple = [
        (title, *rng.choice([("giant", ""), ("other", "giant.example")]))
        for title in titles[::4]
    ]
    similar_pairs = {
        (play_index, apple_index)
        for play_index, play_title in enumerate(titles)
        for apple_index, (apple_title, *_) in enumerate(apple)
        if 2 * len(trigrams[play_title] & trigrams[apple_title])
        >= len(trigrams[play_title] | trigrams[apple_title])
    }
    assert (
        len(similar_pairs & get_candidate_pairs(spark, play, apple))
        == len(similar_pairs)
        > len(apple)
    )


def test_blocking_keeps_all_candidates_for_title_shared_by_many_developers(spark):
    play, apple = (
        [("torch", f"maker {number}{suffix}", "") for number in range(300)]
        for suffix in ("", " ltd")
    )
    assert len(get_candidate_pairs(spark, play, apple)) == len(play) * len(apple)


def test_blocking_finds_misspelled_titles_with_different_developer_and_host_in_large_catalogue(
    spark,
):
    rng = random.Random(4)
    words = [
        "".join(rng.choices("abdefgiklmnoprstu", k=rng.randint(4, 8)))
        for _ in range(300)
    ]
    titles = sorted(
        {" ".join(rng.sample(words, rng.randint(2, 3))) for _ in range(10_000)}
    )
    typos = {
        index: (titles[index], rng.randrange(len(titles[index])))
        for index in range(0, len(titles), 20)
    }
    play = [
        (title, f"maker {index}", f"{index}.example")
        for index, title in enumerate(titles)
    ]
    apple = [
        (f"{title[:pos]}x{title[pos + 1 :]}", f"maker {index} ltd", "")
        for index, (title, pos) in typos.items()
    ]
    assert len(
        get_candidate_pairs(spark, play, apple) & set(zip(typos, range(len(typos))))
    ) >= 0.9 * len(typos)


def test_staged_row_count_for_common_title_grows_linearly_with_listings(
    spark, monkeypatch
):
    def stage_and_count(df):
        row_counts.append((staged_df := stage(df)).count())
        return staged_df

    totals = []
    monkeypatch.setattr(linkage, "stage", stage_and_count)
    for num_apps in (250, 1000):
        row_counts, apps = [], {
            number: dict(title="Calculator", developer=f"Maker {number}")
            for number in range(num_apps)
        }
        play_df = spark.createDataFrame(
            build.scraped({f"a.n{app_id}": apps[app_id] for app_id in apps}),
            CATALOGUE_SCHEMAS["play_scraped"],
        )
        result = linkage.link(
            play_df,
            spark.createDataFrame(
                build.scraped(apps), CATALOGUE_SCHEMAS["apple_scraped"]
            ),
        )
        assert collect_sorted_values(result.links, "apple_app_id", "play_app_id") == [
            (app_id, f"a.n{app_id}") for app_id in apps
        ]
        totals.append(sum(row_counts))
    assert totals[1] == 4 * totals[0]


def test_listings_are_not_staged_once_per_block(spark, monkeypatch):
    def stage_and_count(df):
        row_counts.append((staged_df := stage(df)).count())
        return staged_df

    row_counts = []
    listings = [
        (f"tide table {number}", f"maker {number % 5}", "a.example")
        for number in range(100)
    ]
    monkeypatch.setattr(linkage, "stage", stage_and_count)
    assert get_candidate_pairs(spark, listings, listings) >= {
        (index, index) for index in range(100)
    }
    assert row_counts == [200, 200]


def test_blocking_keeps_all_candidates_with_many_tiles_per_band(spark, monkeypatch):
    monkeypatch.setattr(linkage, "_TILE_SIZE", 1)
    play, apple = (
        [("torch", f"maker {number}{suffix}", "") for number in range(150)]
        for suffix in ("", " ltd")
    )
    assert len(get_candidate_pairs(spark, play, apple[:20])) == 150 * 20


def test_models_handle_single_training_example(spark, warehouse_of):
    play = {
        "genre_id": "TOOLS",
        "title": "Tide",
        "developer": "Harbour",
        "data_safety": {},
    }
    apple = {
        "title": "TIDE!",
        "developer": "Harbour",
        "privacy_nutrition_labels": [{"identifier": "DATA_USED_TO_TRACK_YOU"}],
    }
    tables = dict(
        play_scraped=build.scraped({"a.a": play, "a.b": {}}),
        apple_scraped=build.scraped({1: apple, 2: {}}),
    )
    location = warehouse_of(**tables).location
    assert set(
        collect_sorted_values(
            models.genre_classifier(spark, location), "predicted_genre"
        )
    ) == {"TOOLS"}
    assert all(
        0.5 <= value <= 1
        for value in collect_sorted_values(
            models.tracking_classifier(spark, location), "probability"
        )
    )
    assert collect_sorted_values(
        models.privacy_profile_clusters(spark, location), "profile", "distance"
    ) == [(0, 0.0)]
    assert collect_sorted_values(
        models.cross_store_fuzzy_links(spark, location), "play_app_id", "apple_app_id"
    ) == [("a.a", 1)]


def test_regression_returns_null_coefficients_for_collinear_features(
    spark, warehouse_of
):
    docs = {
        f"a.app{number}": {
            "min_installs": number,
            "price": number % 2,
            "ad_supported": number % 2 == 0,
            "in_app_purchases": number % 3 == 0,
            "data_safety": {
                "collection": [{"category": str(name)} for name in range(number % 5)]
            },
        }
        for number in range(20)
    }
    coefficients_df = models.install_demand_regression(
        spark, warehouse_of(play_scraped=build.scraped(docs)).location
    )
    assert [tuple(row)[1:] for row in coefficients_df.collect()] == [
        (None, None, 20)
    ] * 5
