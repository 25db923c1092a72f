"""Job registry for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanlake.plans import (
    dashboards,
    end_to_end,
    gold,
    ingest,
    maintenance,
    predictions,
    quality,
    refresh,
    reports,
    silver,
)
from loanlake.streaming import jobs as streams

_JOB_MODULES = (
    ingest,
    quality,
    refresh,
    silver,
    gold,
    end_to_end,
    dashboards,
    maintenance,
    streams,
    reports,
    predictions,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
