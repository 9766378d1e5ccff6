"""Registration and discovery of built-in jobs.

A job takes a Spark session and the raw data directory, and returns a DataFrame. Anything it writes goes to a
new directory under ``spark.checkpoint.dir``, so running a job never touches a production warehouse.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("plugatlas.plans", "plugatlas.streaming")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register the decorated function as a job under its own name."""
    _JOBS[function.__name__] = function
    return function


def discover_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
