"""All end-to-end jobs by name, collected from the job modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans import archive_jobs, climate_jobs, delivery_jobs, model_jobs, standing_jobs, station_jobs, stream_jobs, window_jobs

JOB_MODULES = (archive_jobs, delivery_jobs, standing_jobs, window_jobs, station_jobs, climate_jobs, model_jobs, stream_jobs)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of the job modules, keyed by its name."""
    out = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return out


def describe(name: str) -> str:
    """First line of a job's docstring."""
    doc = inspect.getdoc(jobs()[name]) or ""
    return doc.splitlines()[0] if doc else ""
