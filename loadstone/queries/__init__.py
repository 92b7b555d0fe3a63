"""Predefined queries over a folder of Parquet tables.

Each query takes ``(spark, data_dir)``, runs one job with its standard settings and returns the
result. Any output the job writes goes to a new scratch folder. Where the result can be expressed in SQL,
a ``*_SQL`` constant next to the query holds the DuckDB equivalent, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the query functions in this package's modules and return them keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
