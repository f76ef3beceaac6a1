"""Discover all reports and jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from replaylake import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Find public functions in `plans` and `streaming` that take `(spark, source, ...)` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {
                name: job
                for name, job in functions
                if job.__module__ == module.name and _is_job(job)
            }
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return (
        takes_source
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )
