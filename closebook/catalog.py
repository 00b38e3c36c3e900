"""Discovery of the named queries that run over an input folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "ingest",
    "models",
    "reports",
    "quality",
    "monitoring",
    "maintenance",
    "analytics",
    "similarity",
    "learning",
    "streaming",
)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in the ``queries`` modules, by name."""
    modules = (import_module(f"closebook.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
