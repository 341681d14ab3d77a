"""Job discovery and lookup by name.

A job is a function ``run_<name>(spark, folder, ...)`` that reads the tables in ``folder`` and
returns a DataFrame. Jobs that write tables also take ``target``, the output warehouse.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from ticscope import learning, loading, plans, quality, streaming

JOB_PREFIX = "run_"

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs that run on the study tables, keyed by name."""
    return discover_jobs(loading, quality, plans, streaming, learning)


def discover_jobs(*packages: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given packages, keyed by name without the ``run_`` prefix."""
    modules = [
        importlib.import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
        if not module_info.name.endswith(".__main__")
    ]
    return {
        name.removeprefix(JOB_PREFIX): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(JOB_PREFIX) and function.__module__ == module.__name__
    }


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
