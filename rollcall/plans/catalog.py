"""Registry of all predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollcall.plans import (
    archive,
    backfills,
    curation,
    estimates,
    ingestion,
    models,
    networks,
    reports,
    streams,
    trends,
)

GROUPS = (
    reports,
    ingestion,
    archive,
    curation,
    trends,
    networks,
    estimates,
    backfills,
    streams,
    models,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each job module, keyed by name."""
    return {
        name: job
        for module in GROUPS
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
