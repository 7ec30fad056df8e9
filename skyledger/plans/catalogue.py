"""Discover the predefined queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "ingestion",
    "reports",
    "upkeep",
    "quality",
    "climate",
    "figures",
    "scorecards",
    "insights",
    "impact",
    "streams",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each topic's ``queries`` module, keyed by name."""
    modules = [import_module(f"skyledger.plans.{topic}.queries") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
