"""Deterministic train/test split."""

IS_HELD_OUT = "pmod(scrape_id, 5) = 0"


def data_role(label: str) -> str:
    """Return SQL that assigns a row to a split: unlabelled, test (one in five) or train."""
    return f"CASE WHEN {label} IS NULL THEN 'unlabelled' WHEN {IS_HELD_OUT} THEN 'test' ELSE 'train' END"
