"""Registry of named queries: the public functions in each package's `queries` module.

Each query takes a SparkSession and a data directory, followed by parameters that all have defaults.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "loads",
    "plans",
    "recommend",
    "sql",
    "quality",
    "streaming",
    "network",
    "models",
)


def discover_queries(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions keyed by name, in package order."""
    modules = [import_module(f"dinemart.{package}.queries") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_parameters(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a query's parameters and their defaults, excluding the session and data directory."""
    return {
        p.name: p.default
        for p in list(inspect.signature(query).parameters.values())[2:]
    }
