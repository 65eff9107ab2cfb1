"""Reference implementations of the relational queries in DuckDB SQL.

The statements expect one view per table. The tests compare each query's result with that of its statement, and the
statements also serve as a precise specification for readers who prefer SQL.
"""

from __future__ import annotations

from importlib.resources import files

# Maps each file of shared CTEs to the substrings that indicate a statement depends on it.
_SHARED_CTES = {
    "_id_lines": ("id_lines", "id_files"),
    "_documents": ("_docs", "document_findings"),
}


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    file_stems = (
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )
    return sorted(name for name in file_stems if name not in _SHARED_CTES)


def build_statement(name: str) -> str:
    """Return a query's SQL statement, with the shared CTEs it depends on prepended."""
    body = _text(name)
    ctes = [
        _text(cte_file)
        for cte_file, markers in _SHARED_CTES.items()
        if any(marker in body for marker in markers)
    ]
    return f"WITH {', '.join(ctes)} SELECT * FROM (\n{body})" if ctes else body
