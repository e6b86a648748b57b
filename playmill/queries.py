"""Registry of named queries, each a function of a Spark session and an input directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from playmill.plans import (
    baselines,
    blends,
    exchange,
    loading,
    producers,
    profiles,
    recommendations,
    repairs,
    similarity,
    training,
)
from playmill.streaming import (
    end_to_end,
    learning,
    sessions,
    totals,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_STORAGE_MODULES = (loading, repairs, producers, exchange)
_ANALYTICS_MODULES = (
    profiles,
    baselines,
    recommendations,
    similarity,
    blends,
    training,
)
_STREAMING_MODULES = (totals, windows, sessions, learning, end_to_end)


def named_queries() -> dict[str, Query]:
    """Return all storage, analytics and streaming queries, keyed by name."""
    return discover_queries(*_STORAGE_MODULES, *_ANALYTICS_MODULES, *_STREAMING_MODULES)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the modules' public functions that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
