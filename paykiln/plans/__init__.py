"""Predefined queries over a data directory.

Every public function in the modules listed in ``QUERY_MODULES`` takes ``(spark, data_dir)`` and
returns a DataFrame. Queries that write data also take ``output``, the root path of their store;
if it is omitted, they create a new store in the shared work directory.

Each ``<name>_sql`` module defines the equivalent DuckDB SQL, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "warehouse",
    "deliveries",
    "profiling",
    "reports",
    "modelling",
    "streams",
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (import_module(f"{__name__}.{name}") for name in QUERY_MODULES)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
