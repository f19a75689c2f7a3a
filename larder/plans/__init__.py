"""Predefined queries over a directory of mart tables, each a function of `(spark, data_dir)`.

Reports read the tables in place. Jobs run against a scratch mart in the session's shared directory
and return the data they wrote, so no plan modifies `data_dir`.

Each module has a companion `<module>_sql.py` with equivalent DuckDB queries for the plans that can
be expressed in SQL.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.plans import (
    clusters,
    history,
    preparation,
    publishing,
    quality,
    scoring,
    steps,
    streams,
    training,
)

_MODULES = (
    preparation,
    scoring,
    publishing,
    history,
    quality,
    clusters,
    training,
    streams,
    steps,
)


def available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
