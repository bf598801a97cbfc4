"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundgauge.queries import (
    features,
    indicators,
    models,
    prices,
    ratings,
    risk,
    stored,
    streams,
    weekly,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        weekly,
        prices,
        indicators,
        stored,
        features,
        models,
        ratings,
        risk,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
