"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketmill.queries import (
    buyers,
    features,
    funnels,
    ingest,
    live,
    operations,
    sales,
    summary,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    ingest,
    warehouse,
    summary,
    sales,
    funnels,
    features,
    buyers,
    live,
    operations,
)


def all_queries() -> dict[str, Query]:
    """Return all queries by name. Every public function defined in a topic module is a query."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
