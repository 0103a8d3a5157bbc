"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waferline.queries import (
    data_quality,
    dies,
    estimates,
    layers,
    learning,
    patterns,
    pictures,
    steps,
    streams,
    upkeep,
    yields,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    layers,
    upkeep,
    data_quality,
    dies,
    pictures,
    yields,
    patterns,
    estimates,
    learning,
    streams,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
