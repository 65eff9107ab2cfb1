"""Per-app features shared by reports and models, defined as SQL expressions over the app's document fields."""

from __future__ import annotations

from shelfwatch.functions import sql

PRIVACY_LABELS_COLUMN = "privacy_nutrition_labels"

# Apple privacy label identifiers used in reports.
TRACKING_LABEL = "DATA_USED_TO_TRACK_YOU"
LINKED_LABEL = "DATA_LINKED_TO_YOU"
NOT_COLLECTED_LABEL = "DATA_NOT_COLLECTED"

HAS_PRIVACY_LABELS = f"({sql.length(PRIVACY_LABELS_COLUMN)} > 0)"
PERMISSION_TEXTS = sql.distinct("permissions.permission")
COLLECTED_CATEGORIES = sql.distinct("data_safety.collection.category")
DECLARED_CATEGORIES = f"array_union({COLLECTED_CATEGORIES}, {sql.distinct('data_safety.sharing.category')})"
SIMILAR_APP_IDS = f"array_remove({sql.distinct('similar.app_id')}, app_id)"


def has_label(identifier: str) -> str:
    return (
        f"(array_contains({PRIVACY_LABELS_COLUMN}.identifier, '{identifier}') IS TRUE)"
    )


def flatten_safety_items(section: str) -> str:
    """Flatten the ``collection`` or ``sharing`` list into an array of (category, data_type, optional, purposes)."""

    def to_item_structs(entry: str) -> str:
        return sql.transform(
            f"{entry}.data_types",
            lambda item: f"struct({entry}.category, {item}.data_type, {item}.optional, {item}.purposes)",
        )

    valid_entries = sql.keep(
        f"data_safety.{section}", lambda entry: f"{entry}.category IS NOT NULL"
    )
    return f"coalesce({sql.flat_map(valid_entries, to_item_structs)}, array())"


def count_data_types(section: str) -> str:
    """Count the distinct (category, data_type) pairs in the ``collection`` or ``sharing`` list."""
    valid_items = sql.keep(
        flatten_safety_items(section), lambda item: f"{item}.data_type IS NOT NULL"
    )
    pairs = sql.transform(
        valid_items, lambda item: f"struct({item}.category, {item}.data_type)"
    )
    return f"array_size(array_distinct({pairs}))"


def safety_categories() -> str:
    """Return the distinct declared data-safety categories, normalized to the privacy label identifier format."""
    return sql.distinct(
        sql.transform(
            DECLARED_CATEGORIES,
            lambda category: f"replace(upper({category}), ' ', '_')",
        )
    )


def label_categories() -> str:
    """Return the distinct categories across all privacy labels, including those nested under a purpose."""

    def extract_categories(label: str) -> str:
        category_lists = f"array_append(coalesce({label}.purposes.data_categories, array()), {label}.data_categories)"
        return sql.flat_map(
            category_lists, lambda categories: f"{categories}.identifier"
        )

    return sql.distinct(sql.flat_map(PRIVACY_LABELS_COLUMN, extract_categories))
