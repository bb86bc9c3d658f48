"""Registry of built-in queries: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = ("plans", "notices", "vehicles", "catalog", "prices", "models", "streaming")

# A query takes a SparkSession and a folder of tables; any additional parameters have defaults.
Query = Callable[..., DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module`, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = (import_module(f"lotflow.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
