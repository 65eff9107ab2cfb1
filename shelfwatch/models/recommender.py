"""Competitor recommendations for Play apps without a similar-apps list, learned from other apps' lists.

An app belongs to several contexts, such as its developer or the list of an app that recommends it, and each
context ranks its candidates. The precision at each rank of each context type is estimated on apps whose own
lists are held out. A candidate takes its best score across contexts, and scores never increase with rank. The
top candidates of each context therefore contain the exact best recommendations, with no self-join of contexts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.analytics import features
from shelfwatch.operators.documents import select_valid
from shelfwatch.operators.relational import (
    aggregate,
    salted_join,
    top_n_per_group,
    union,
)
from shelfwatch.session import checkpoint
from shelfwatch.sources.staging import stage

_CONTEXT_KEY = ["reason", "context"]
_DEVELOPER_AND_GENRE = "concat(developer_id, '/', genre_id)"


def build_app_lists(play_scraped: DataFrame) -> DataFrame:
    """Return each app's model inputs: genre, developer and the ``linked`` apps on its similar-apps list."""
    apps = select_valid(play_scraped, "play", "genre_id", "developer_id", "similar")
    return stage(
        apps.selectExpr(
            "app_id",
            "genre_id",
            "developer_id",
            f"{features.SIMILAR_APP_IDS} AS linked",
        )
    )


def _select_context_rows(
    df: DataFrame, reason: str, context: str, app_id: str, support: str = "1"
) -> DataFrame:
    columns = (
        f"'{reason}' AS reason",
        f"{context} AS context",
        f"{app_id} AS app_id",
        f"{support} AS support",
    )
    return df.selectExpr(*columns).filter("context IS NOT NULL")


def _rank_candidates(apps: DataFrame, links: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` candidates of each context, with their rank in ``standing``."""
    with_mentions = apps.join(
        aggregate(links, ["app_id"], mentions="count(*)"), "app_id", "left"
    )
    candidates = union(
        [
            _select_context_rows(
                links, "lists_it", "app_id", "referrer", support="-place"
            ),
            _select_context_rows(
                links, "listed_beside", "referrer", "app_id", support="-place"
            ),
            _select_context_rows(
                with_mentions,
                "developer_and_genre",
                _DEVELOPER_AND_GENRE,
                "app_id",
                support="mentions",
            ),
            _select_context_rows(
                with_mentions, "developer", "developer_id", "app_id", support="mentions"
            ),
            _select_context_rows(links, "genre", "referrer_genre", "app_id"),
        ]
    )
    support_totals = aggregate(
        candidates, [*_CONTEXT_KEY, "app_id"], support="sum(support)"
    )
    ranked = top_n_per_group(
        support_totals, _CONTEXT_KEY, "support DESC, app_id", top_n, "standing"
    )
    return ranked.selectExpr(*_CONTEXT_KEY, "app_id AS candidate", "standing")


def _get_query_contexts(query_apps: DataFrame, links: DataFrame) -> DataFrame:
    """Return the contexts that each of the ``query_apps`` belongs to."""
    mentions = salted_join(links, query_apps.select("app_id"), ["app_id"], "referrer")
    memberships = [
        _select_context_rows(query_apps, "lists_it", "app_id", "app_id"),
        _select_context_rows(mentions, "listed_beside", "referrer", "app_id"),
        _select_context_rows(
            query_apps, "developer_and_genre", _DEVELOPER_AND_GENRE, "app_id"
        ),
        _select_context_rows(query_apps, "developer", "developer_id", "app_id"),
        _select_context_rows(query_apps, "genre", "genre_id", "app_id"),
    ]
    return checkpoint(union(memberships).drop("support"))


def _generate_candidates(apps: DataFrame, query_filter: str, count: int) -> DataFrame:
    """Generate candidates for the apps matching ``query_filter``, using only the other apps' lists."""
    links = apps.filter(f"NOT ({query_filter})").selectExpr(
        "app_id AS referrer",
        "genre_id AS referrer_genre",
        "posexplode(linked) AS (place, app_id)",
    )
    # Take one extra candidate, since an app may rank at the top of its own context.
    candidates = salted_join(
        _get_query_contexts(apps.filter(query_filter), links),
        _rank_candidates(apps, links, count + 1),
        _CONTEXT_KEY,
        "app_id",
    )
    return candidates.filter("candidate <> app_id").select(
        "app_id", "candidate", "reason", "standing"
    )


def estimate_precision(apps: DataFrame, count: int = 10) -> DataFrame:
    """Estimate precision@k for each reason and rank (``standing``) against held-out lists."""
    # Split by hash: related apps have correlated scrape ids and would otherwise be held out together.
    is_held_out = "pmod(xxhash64(app_id), 5) = 0 AND array_size(linked) > 0"
    ground_truth = apps.filter(is_held_out).selectExpr(
        "app_id", "explode(linked) AS candidate", "true AS hit"
    )
    labelled = (
        _generate_candidates(apps, is_held_out, count)
        .distinct()
        .join(ground_truth, ["app_id", "candidate"], "left")
    )
    cumulative_window = "OVER (PARTITION BY reason ORDER BY standing)"
    return checkpoint(
        aggregate(
            labelled, ["reason", "standing"], hits="count(hit)", trials="count(*)"
        )
        .selectExpr(
            "reason",
            "standing",
            f"sum(hits) {cumulative_window} / (sum(trials) {cumulative_window} + 1) AS score",
        )
        .selectExpr("reason", "standing", f"min(score) {cumulative_window} AS score")
    )


def recommend(apps: DataFrame, count: int = 10) -> DataFrame:
    """Return up to ``count`` recommendations, with ``score`` and ``reason``, for each app without a similar-apps list.

    ``apps`` is the output of ``build_app_lists``.
    """
    # Small enough to broadcast: at most count + 1 ranks for each of five reasons.
    precision = F.broadcast(estimate_precision(apps, count))
    scored = _generate_candidates(apps, "array_size(linked) = 0", count).join(
        precision, ["reason", "standing"], "left"
    )
    sort_key = "struct(coalesce(score, 0) AS score, -standing AS lead, reason)"
    best_scores = aggregate(scored, ["app_id", "candidate"], best=f"max({sort_key})")
    return top_n_per_group(
        best_scores, ["app_id"], "best DESC, candidate", count
    ).selectExpr(
        "app_id", "place", "candidate AS suggested_app_id", "best.score", "best.reason"
    )
