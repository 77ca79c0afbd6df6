"""Discover the jobs that run against a table directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "musterbook.plans",
    "musterbook.ingest",
    "musterbook.publish",
    "musterbook.upkeep",
)
_JOB_PREFIX = "run_"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the library's `run_<name>(spark, table_dir, ...)` functions, keyed by job name."""
    jobs = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.startswith(_JOB_PREFIX):
                    jobs[name.removeprefix(_JOB_PREFIX)] = function
    return dict(sorted(jobs.items()))
