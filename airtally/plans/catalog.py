"""Catalog of built-in reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airtally.plans import (
    dashboard,
    log,
    models,
    orders,
    sends,
    stores,
    streams,
    topics,
)


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all report functions, keyed by function name."""
    return {
        name: function
        for module in (log, dashboard, sends, orders, stores, topics, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
