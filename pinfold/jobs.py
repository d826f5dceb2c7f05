"""Job discovery. A job is a function that takes a SparkSession and an input folder and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from pinfold import commands, plans, streaming

Job = Callable[..., DataFrame]


def _discover_module_jobs(module: ModuleType) -> Iterator[tuple[str, Job]]:
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        is_public_definition = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        has_job_parameters = list(signature.parameters)[:2] == ["spark", "folder"]
        if (
            is_public_definition
            and has_job_parameters
            and signature.return_annotation is DataFrame
        ):
            yield name, function


@cache
def all_jobs() -> dict[str, Job]:
    """Return all report, command dry-run and stream backfill jobs, sorted by name."""
    jobs = {}
    for package in (plans, commands, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(_discover_module_jobs(importlib.import_module(module.name)))
    return dict(sorted(jobs.items()))


def writes_own_output(job: Job) -> bool:
    """Return whether a job takes an ``output`` folder for writing auxiliary tables."""
    return "output" in inspect.signature(job).parameters


def summary(job: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "`")
