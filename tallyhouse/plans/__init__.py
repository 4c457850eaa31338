"""Predefined jobs. Each takes a SparkSession and a retail data directory and returns a DataFrame.

Input tables are read-only. Jobs that load or export data write to the shared scratch directory.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    modules = pkgutil.iter_modules(__path__, f"{__name__}.")
    return {
        name: member
        for module in modules
        for name, member in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
