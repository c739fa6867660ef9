"""Registry of the jobs exposed by the CLI."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

JOB_PACKAGES = ("tallyfold.plans", "tallyfold.streaming")

Job = Callable[..., DataFrame]
_AnyJob = TypeVar("_AnyJob", bound=Job)
_job_registry: dict[str, Job] = {}


def job(function: _AnyJob) -> _AnyJob:
    """Register a function with signature ``(spark, inputs, ...)`` as a job under its own name."""
    _job_registry[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in JOB_PACKAGES:
        package_paths = importlib.import_module(package).__path__
        for module in pkgutil.walk_packages(package_paths, f"{package}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
