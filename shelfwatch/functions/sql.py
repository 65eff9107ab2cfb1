"""Build SQL expression strings for literals, structs and higher-order array functions."""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterable, Mapping

Expression = Callable[[str], str]

_lambda_var_counter = itertools.count()


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def constant(value: object, data_type: str) -> str:
    """Convert a nested Python value to a single SQL constant of ``data_type``."""
    return f"from_json({literal(json.dumps(value, separators=(',', ':')))}, {literal(data_type)})"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def aliased(columns: Mapping[str, str]) -> list[str]:
    """Return ``expression AS name`` for each column."""
    return [f"{value} AS `{name}`" for name, value in columns.items()]


def length(items: str) -> str:
    """Return the length of an array, or 0 if it is null."""
    return f"coalesce(array_size({items}), 0)"


def distinct(items: str) -> str:
    """Deduplicate an array and drop its nulls; a null array becomes empty."""
    return f"coalesce(array_distinct(array_compact({items})), array())"


def append_null(items: str) -> str:
    """Append a null to an array, so that a single explode and group-by counts both items and (via the nulls) rows."""
    return f"concat({items}, array(NULL))"


def lambda_expr(body: Callable[..., str], arity: int = 1) -> str:
    """Build a SQL lambda with unique variable names that do not shadow columns or enclosing lambda variables."""
    variables = [f"_v{next(_lambda_var_counter)}" for _ in range(arity)]
    params = variables[0] if arity == 1 else f"({', '.join(variables)})"
    return f"{params} -> {body(*variables)}"


def transform(items: str, body: Expression) -> str:
    return f"transform({items}, {lambda_expr(body)})"


def flat_map(items: str, body: Expression) -> str:
    """Apply ``body`` to each item and flatten the resulting arrays, treating null results as empty."""
    return f"flatten(array_compact({transform(items, body)}))"


def keep(items: str, condition: Expression) -> str:
    return f"filter({items}, {lambda_expr(condition)})"


def first(items: str, condition: Expression) -> str:
    """Return the first item that satisfies ``condition``, or null if there is none."""
    return f"get({keep(items, condition)}, 0)"


def every(items: str, condition: Expression) -> str:
    """Check that ``condition`` is true (not false or null) for all items; a null array passes."""
    return f"(forall({items}, {lambda_expr(lambda item: f'({condition(item)}) IS TRUE')}) IS NOT FALSE)"


def let(value: str, body: Expression) -> str:
    """Bind ``value`` to a variable so that it is evaluated once, however often ``body`` references it."""
    return f"{transform(f'array({value})', body)}[0]"


def null_if_empty(items: str) -> str:
    return let(items, lambda arr: f"IF(array_size({arr}) > 0, {arr}, NULL)")
