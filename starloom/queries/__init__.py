"""Predefined query entry points.

Each takes ``(spark, data_dir)``, runs one job on the input tables in that directory and returns the result. None
writes to ``data_dir``: jobs that persist data use a new directory under ``spark.checkpoint.dir``. Each module has a
matching ``<module>_sql`` that defines the expected results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

THEMES = (
    "drops",
    "transforms",
    "loads",
    "storage",
    "quality",
    "history",
    "reports",
    "streams",
    "estimates",
)


def catalogue(*module_names: str) -> dict[str, Query]:
    """Return the entry points of the given modules (all by default), keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}")
        for module_name in module_names or THEMES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
