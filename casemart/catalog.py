"""Batch job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casemart import plans

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Find :mod:`casemart.plans` functions that take a session and a path and return a DataFrame."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                function.__module__ == module_info.name
                and not name.startswith("_")
                and _is_job(function)
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_types = [
        p.annotation for p in signature.parameters.values() if p.default is p.empty
    ]
    takes_one_path = len(required_types) == 2 and required_types[0] is SparkSession
    return takes_one_path and signature.return_annotation is DataFrame
