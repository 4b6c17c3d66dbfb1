"""Predefined queries over a directory of tables, each with the signature `(spark, data_dir)`.

Queries that write files use a new scratch directory; use `broadsheet.plans` to choose the output
path. `sql/` reimplements the exact (non-approximate) queries in DuckDB SQL as an independent check.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_names = [
        f"{__name__}.{module.name}" for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
