"""Catalog of the queries and jobs that can be run by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Catalog = dict[str, Callable[..., DataFrame]]

_PACKAGES = ("plans", "jobs", "streaming", "models")


def _is_query(function: Callable[..., DataFrame]) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )


def discover_queries(module: ModuleType) -> Catalog:
    """Find the public functions that take ``spark`` and ``source`` and return a DataFrame."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {name: function for name, function in functions if _is_query(function)}


def build_catalog() -> Catalog:
    """Return all queries on the forum's tables, sorted by name."""
    queries = {}
    for package in (import_module(f"threadmill.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(discover_queries(import_module(module.name)))
    return dict(sorted(queries.items()))
