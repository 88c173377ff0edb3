"""Discovery of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitchside.plans import (
    fixtures,
    loading,
    match_page,
    matches,
    polls,
    seasons,
    storage,
    streams,
)

_QUERY_MODULES = (
    fixtures,
    polls,
    loading,
    storage,
    streams,
    matches,
    match_page,
    seasons,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
