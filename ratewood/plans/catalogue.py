"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratewood.plans import (
    evaluation,
    insight,
    loading,
    preparation,
    profiling,
    scoring,
    streams,
    training,
)

_QUERY_MODULES = (
    loading,
    profiling,
    preparation,
    training,
    evaluation,
    scoring,
    insight,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
