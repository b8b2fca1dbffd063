"""Query discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tonebridge.queries


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions in this package that take ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for _, module_name, _ in pkgutil.iter_modules(
        tonebridge.queries.__path__, "tonebridge.queries."
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                queries[name] = function
    return dict(sorted(queries.items()))
