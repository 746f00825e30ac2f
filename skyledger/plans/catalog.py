"""Registry of all jobs, keyed by name."""

import importlib.util
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from skyledger.plans import (
    estimates,
    loading,
    neighbours,
    observations,
    rainfall,
    stations,
    streams,
    temperature,
    updates,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loading,
    stations,
    observations,
    temperature,
    rainfall,
    neighbours,
    updates,
    streams,
    estimates,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's DuckDB reference query, or None if the job has no SQL equivalent."""
    sql_module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(importlib.import_module(sql_module_name), job_name.upper(), None)
