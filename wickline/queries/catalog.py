"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickline.queries import (
    candles,
    datasets,
    indicators,
    ingestion,
    labels,
    scoring,
    streams,
    training,
    votes,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingestion,
        candles,
        indicators,
        labels,
        datasets,
        training,
        scoring,
        votes,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
