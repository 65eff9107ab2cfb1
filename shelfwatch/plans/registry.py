"""Discovery of the named queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfwatch import plans


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose first parameters are ``spark`` and ``location``, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "location"]
    }
