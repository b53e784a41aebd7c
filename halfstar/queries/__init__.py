"""Predefined queries: functions that take ``(spark, data_dir)`` and read the tables in ``sources.tables``.

Queries that write output use a new subdirectory of the session's shared directory. To choose the output
path, call the job in ``plans`` or ``streaming`` directly. Queries that can be expressed in SQL have a
``<QUERY>_SQL`` constant with the equivalent DuckDB query, and the tests check that the results match.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_HELPER_MODULES = ("inputs", "sql")


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in this package's query modules, keyed by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name not in _HELPER_MODULES
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{module_name}")
            for module_name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
