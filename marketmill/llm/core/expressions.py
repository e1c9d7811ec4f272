"""Helpers for long chains of Spark array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it in every call of a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]
