"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from loanshelf.plans import (
    auditing,
    exporting,
    extracting,
    following,
    maintaining,
    predicting,
    querying,
    reporting,
    updating,
)

Jobs = dict[str, Callable[..., DataFrame]]

_MODULES = (
    maintaining,
    updating,
    following,
    reporting,
    querying,
    auditing,
    predicting,
    exporting,
    extracting,
)


def all_jobs() -> Jobs:
    return discover_jobs(*_MODULES)


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules`` that take ``spark`` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
        and inspect.get_annotations(function, eval_str=True)["return"] is DataFrame
    }
