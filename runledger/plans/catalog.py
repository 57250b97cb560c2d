"""Discover reports and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from runledger import plans


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in this package that takes `(spark, data_dir)`, by name and in module order."""
    reports_by_name = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, func in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_public_definition = (
                func.__module__ == module.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(func).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                reports_by_name[name] = func
    return reports_by_name
