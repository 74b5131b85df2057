"""Registry of built-in queries: the public functions in each subpackage's ``queries`` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "quality",
    "inventory",
    "costing",
    "purchasing",
    "sales",
    "products",
    "models",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions by name.

    Each takes a session and a data directory, plus keyword options such as ``as_of``, ``policy`` and ``store``.
    """
    modules = (
        importlib.import_module(f"stockflow.{package}.queries") for package in _PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
