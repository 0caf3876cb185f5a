"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from releasedesk.queries import (
    calendars,
    charts,
    checks,
    documents,
    fuel,
    logs,
    reports,
    runs,
    series,
    streams,
)

_QUERY_MODULES = (
    calendars,
    charts,
    checks,
    documents,
    fuel,
    logs,
    reports,
    runs,
    series,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions in the query modules that are annotated to return a DataFrame."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") == "DataFrame"
    }
