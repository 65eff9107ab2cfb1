"""Entity resolution for Play developer accounts that likely share an owner."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.functions import sql
from shelfwatch.functions.text import trim_whitespace
from shelfwatch.operators import graph
from shelfwatch.operators.documents import select_valid
from shelfwatch.operators.relational import aggregate, with_group_totals
from shelfwatch.sources.staging import stage

CONTACT_FIELDS = ("developer_email", "developer_website")


def find_developer_networks(play_scraped_df: DataFrame) -> DataFrame:
    """Assign each developer to a network: a connected component of accounts linked by shared emails or websites.

    Each account gets an edge to the lowest account id with the same contact, which avoids generating all pairs.
    """
    contacts_expr = sql.array(
        f"concat('{field}:', nullif(lower({trim_whitespace(field)}), ''))"
        for field in CONTACT_FIELDS
    )
    apps_df = stage(
        select_valid(play_scraped_df, "play", "developer_id", *CONTACT_FIELDS)
        .filter("developer_id IS NOT NULL")
        .selectExpr(
            "developer_id AS node", f"array_compact({contacts_expr}) AS contacts"
        )
    )
    contacts_df = apps_df.selectExpr(
        "node AS source", "explode(contacts) AS contact"
    ).distinct()
    edges_df = with_group_totals(contacts_df, "contact", "source", target="min(source)")
    developers_df = (
        aggregate(apps_df, ["node"], apps="count(*)")
        .join(graph.connected_components(edges_df), "node", "left")
        .selectExpr(
            "node AS developer_id", "coalesce(component, node) AS network_id", "apps"
        )
    )
    network_totals_df = with_group_totals(
        developers_df,
        "network_id",
        "developer_id",
        network_developers="count(*)",
        network_apps="sum(apps)",
    )
    return network_totals_df.select(
        "developer_id", "network_id", "network_developers", "network_apps"
    )
