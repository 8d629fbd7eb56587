"""Predefined queries over a directory of the shop's tables.

A plan is a function of `(spark, data_dir)` that passes those tables to a job or an analysis and
returns the result. Any data it writes goes to a new path in the session's shared directory.

Where the result can be expressed in SQL, a `<PLAN>_SQL` constant next to the plan holds a DuckDB
reference query, written for clarity rather than scale. The tests validate each plan against it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all plans in this package, keyed by name."""
    module_names = (
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's reference SQL query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
