"""Named query discovery for the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stallhouse.queries import (
    access,
    erasure,
    layers,
    loads,
    models,
    monitoring,
    quality,
    reports,
    steps,
    streams,
    values,
)

_JOB_MODULES = (layers, loads, streams, erasure, access, monitoring)
_ANALYSIS_MODULES = (quality, reports, models, steps, values)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (*_JOB_MODULES, *_ANALYSIS_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
