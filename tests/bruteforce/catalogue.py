"""Reference implementations of the queries over stored tables."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np

from tests.bruteforce.common import (
    WHITE_SPACE,
    fields,
    from_epoch_seconds,
    ids,
    is_valid_id,
    load_json,
    pick,
    conform_to_schema,
)

SAFETY_SCHEMA = [
    {
        "category": str,
        "data_types": [{"data_type": str, "optional": bool, "purposes": str}],
    }
]
PRIVACY_CATEGORIES_SCHEMA = {
    "identifier": str,
    "data_categories": [{"identifier": str, "data_types": [str]}],
}
DOCUMENT_SCHEMAS = {
    "play": fields(
        str,
        "app_id title description summary installs currency sale_text in_app_purchases_range version",
    )
    | fields(
        str,
        "min_android_version developer developer_id developer_email developer_website developer_address",
    )
    | fields(
        str,
        "privacy_policy genre_id teacher_approved_age icon header_image video video_image content_rating",
    )
    | fields(str, "content_rating_description recent_changes")
    | fields(64, "min_installs max_installs ratings reviews")
    | fields(32, "min_api target_api")
    | fields(float, "score price original_price")
    | fields(bool, "available in_app_purchases ad_supported")
    | fields(datetime, "sale_end_time released updated recent_changes_time")
    | fields([str], "additional_genre_ids screenshots")
    | dict(
        histogram=fields(64, "1 2 3 4 5"),
        permissions=[fields(str, "group permission")],
        similar=[{"app_id": str}],
    )
    | dict(
        data_safety=dict(
            collection=SAFETY_SCHEMA, sharing=SAFETY_SCHEMA, security_practices=[str]
        )
    ),
    "apple": fields(
        str,
        "bundle_id title description icon primary_genre content_rating required_os_version currency",
    )
    | fields(str, "developer developer_url developer_website")
    | fields(
        64, "app_id primary_genre_id size developer_id reviews current_version_reviews"
    )
    | fields(float, "price score current_version_score")
    | fields(datetime, "released updated scraped_when")
    | fields([str], "genres content_advisories languages screenshots supported_devices")
    | dict(
        genre_ids=[64],
        privacy_nutrition_labels=[
            PRIVACY_CATEGORIES_SCHEMA | {"purposes": [PRIVACY_CATEGORIES_SCHEMA]}
        ],
    ),
}


def documents(tables, store):
    """Return the schema-valid documents merged with their row's ``scrape_id``, ``app_id`` and ``scraped_when``.

    The document's own ``scraped_when`` is preserved as ``captured``.
    """
    valid_docs = []
    for row in tables[f"{store}_scraped"]:
        try:
            doc = conform_to_schema(load_json(row["doc"]), DOCUMENT_SCHEMAS[store])
        except ValueError:
            continue
        if doc is not None:
            valid_docs.append(
                doc
                | pick(row, "scrape_id app_id scraped_when")
                | {"captured": doc.get("scraped_when")}
            )
    return valid_docs


def exported(doc, store):
    return {name: doc[name] for name in DOCUMENT_SCHEMAS[store]} | {
        "scraped_when": doc["captured"] or from_epoch_seconds(doc["scraped_when"]),
    }


def member_ids(doc):
    return [member and member["app_id"] for member in doc["similar"] or []]


def play_export_apps(tables):
    docs = documents(tables, "play")
    return [
        exported(doc, "play") | {"similar": doc["similar"] and member_ids(doc)}
        for doc in docs
    ]


def apple_export_apps(tables):
    return [exported(doc, "apple") for doc in documents(tables, "apple")]


def merge_updates(tables, store, updates, value_columns):
    latest = {row["app_id"]: row for row in updates}
    columns = f"app_id scraped_when {value_columns}"
    stored = {
        row["app_id"]: row | fields(None, value_columns)
        for row in tables[f"{store}_scraped"]
    }
    stored |= {doc["app_id"]: doc for doc in documents(tables, store)}
    for app_id in stored.keys() | latest.keys():
        old, new = stored.get(app_id), latest.get(app_id)
        if old and (not new or new["scraped_when"] <= old["scraped_when"]):
            yield pick(old, columns) | dict(action="kept")
        elif new["state"] == "scraped":
            yield pick(new, columns) | dict(action="updated" if old else "inserted")
        elif old:
            yield pick(old, columns) | dict(action="deleted")


def constraint_audit(tables):
    store_tables = [
        f"{store}_{kind}"
        for store in ("play", "apple")
        for kind in ("apps", "scraped", "not_found")
    ]
    for table_name in [*store_tables, "play_prices", "spider_progress"]:
        rows, (store, kind) = tables[table_name], table_name.split("_", 1)
        key_columns = {"prices": "app_id country", "progress": "genre letter"}.get(
            kind, "app_id"
        )
        violations = {
            "not_null": sum(
                any(
                    row[column] is None
                    for column in row.keys() - {"original_price", "page_reached"}
                )
                for row in rows
            ),
            "unique_key": len(rows)
            - len({tuple(pick(row, key_columns).values()) for row in rows}),
        }
        if kind in ("scraped", "not_found", "prices"):
            known_ids = ids(tables, f"{store}_apps")
            violations["known_app"] = sum(
                row["app_id"] not in known_ids for row in rows
            )
        if kind == "not_found":
            scraped_ids = ids(tables, f"{store}_scraped")
            violations["one_outcome"] = sum(
                row["app_id"] in scraped_ids for row in rows
            )
        if table_name == "play_apps":
            violations["valid_id"] = sum(not is_valid_id(row["app_id"]) for row in rows)
        if kind == "prices":
            violations["lower_country"] = sum(
                row["country"] != row["country"].lower() for row in rows
            )
            violations["price_not_negative"] = sum(
                (row["price"] or 0) < 0 for row in rows
            )
        yield from (
            dict(
                table_name=table_name,
                rule_name=rule,
                checked=len(rows),
                violations=count,
            )
            for rule, count in violations.items()
        )


def play_permission_itemsets(tables):
    baskets = [
        {entry and entry["permission"] for entry in doc["permissions"] or []} - {None}
        for doc in documents(tables, "play")
    ]
    queue = [([], baskets)]
    for itemset, itemset_baskets in queue:
        for candidate in sorted(
            item
            for item in set().union(*itemset_baskets)
            if not itemset or item > itemset[-1]
        ):
            matching_baskets = [
                basket for basket in itemset_baskets if candidate in basket
            ]
            if len(matching_baskets) * 20 >= len(baskets):
                queue.append((itemset + [candidate], matching_baskets))
                yield dict(
                    permissions=itemset + [candidate],
                    set_size=len(itemset) + 1,
                    apps=len(matching_baskets),
                    support=len(matching_baskets) / len(baskets),
                )


def links(tables):
    """Return the directed similar-apps graph as adjacency sets, including apps that appear only as targets."""
    graph = {
        doc["app_id"]: set(member_ids(doc)) - {None, doc["app_id"]}
        for doc in documents(tables, "play")
    }
    return {target: set() for targets in graph.values() for target in targets} | graph


def build_adjacency(graph):
    adjacency = defaultdict(set)
    for source, targets in graph.items():
        for target in targets:
            adjacency[source].add(target)
            adjacency[target].add(source)
    return adjacency


def find_connected_components(graph):
    adjacency, visited = build_adjacency(graph), set()
    for start in (node for node in graph if node not in visited):
        members = [start]
        visited.add(start)
        for node in members:
            members += adjacency[node] - visited
            visited |= adjacency[node]
        yield members


def similar_components(tables):
    for members in find_connected_components(links(tables)):
        component_id = min(members)
        yield from (
            dict(app_id=node, component=component_id, component_size=len(members))
            for node in members
        )


def similar_list_distance(tables):
    graph = links(tables)
    lines = (
        row["line_text"].strip(WHITE_SPACE)
        for row in tables["id_lists"]
        if row["store"] == "play"
    )
    visited = {source: (0, source) for source in sorted(filter(is_valid_id, lines))}
    queue = list(visited)
    for node in queue:
        for target in [
            target for target in graph.get(node, ()) if target not in visited
        ]:
            visited[target] = visited[node][0] + 1, visited[node][1]
            queue.append(target)
    distances = dict.fromkeys(graph, (None, None)) | visited
    return [
        dict(app_id=node, hops=hops, nearest_source=source)
        for node, (hops, source) in distances.items()
    ]


def similar_pagerank(tables):
    graph = links(tables)
    ranks = {node: 1 / len(graph) for node in graph}
    for _ in range(20):
        dangling_mass, contributions = (
            sum(ranks[node] for node in graph if not graph[node]),
            Counter(),
        )
        for source, targets in graph.items():
            contributions.update(
                {target: ranks[source] / len(targets) for target in targets}
            )
        ranks = {
            node: 0.15 / len(graph)
            + 0.85 * (contributions[node] + dangling_mass / len(graph))
            for node in graph
        }
    in_degrees = Counter(target for targets in graph.values() for target in targets)
    return [
        dict(
            app_id=node,
            prominence=ranks[node],
            in_links=in_degrees[node],
            out_links=len(graph[node]),
        )
        for node in graph
    ]


def developer_networks(tables):
    docs = [doc for doc in documents(tables, "play") if doc["developer_id"] is not None]
    app_counts = Counter(doc["developer_id"] for doc in docs)
    contacts = defaultdict(set)
    for doc in docs:
        normalized = {
            field: (doc[field] or "").strip(WHITE_SPACE).lower()
            for field in ("developer_email", "developer_website")
        }
        contacts[doc["developer_id"]] |= {
            contact for contact in normalized.items() if contact[1]
        }
    for members in find_connected_components(contacts):
        developers = [member for member in members if isinstance(member, str)]
        network = dict(
            network_id=min(developers),
            network_developers=len(developers),
            network_apps=sum(app_counts[developer] for developer in developers),
        )
        yield from (dict(developer_id=developer, **network) for developer in developers)


def get_collected_categories(doc):
    return {
        entry and entry["category"] for entry in doc["data_safety"]["collection"] or []
    } - {None}


def install_demand_regression(tables):
    docs = [
        doc
        for doc in documents(tables, "play")
        if doc["data_safety"]
        and doc["min_installs"] is not None
        and doc["min_installs"] >= 0
    ]
    design_matrix = np.array(
        [
            [
                1,
                max(doc["price"] or 0, doc["original_price"] or 0) > 0,
                bool(doc["ad_supported"]),
                bool(doc["in_app_purchases"]),
                len(get_collected_categories(doc)),
            ]
            for doc in docs
        ],
        dtype=float,
    )
    coefficients = std_errors = [None] * 5
    if len(docs) > 5 and np.linalg.matrix_rank(design_matrix) == 5:
        solution, rss, *_ = np.linalg.lstsq(
            design_matrix, np.log10([1.0 + doc["min_installs"] for doc in docs])
        )
        coefficients = solution.tolist()
        std_errors = np.sqrt(
            rss[0]
            / (len(docs) - 5)
            * np.diag(np.linalg.inv(design_matrix.T @ design_matrix))
        ).tolist()
    terms = "intercept paid ad_supported in_app_purchases categories_collected".split()
    return [
        dict(term=term, coefficient=coefficient, std_error=std_error, apps=len(docs))
        for term, coefficient, std_error in zip(terms, coefficients, std_errors)
    ]
