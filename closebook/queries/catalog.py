"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebook.queries import archive, exports, feed, files, jobs, streams, table

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take a session and a landing folder, keyed by name."""
    return {
        name: function
        for module in (jobs, files, exports, archive, feed, table, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
