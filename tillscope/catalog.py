"""Registry of the jobs that run on a directory of extracts, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "experiments",
    "funnels",
    "channels",
    "audience",
    "preparation",
    "plans",
    "streaming",
    "models",
)


def discover_jobs(*areas: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each area's `queries` module. Defaults to all areas."""
    modules = [import_module(f"tillscope.{area}.queries") for area in areas or AREAS]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
