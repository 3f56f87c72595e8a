"""Registry for looking up built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfrank.queries import (
    cleaning,
    evaluation,
    features,
    indexing,
    related,
    scoring,
    serving,
    streams,
    training,
)

MODULES = (
    cleaning,
    indexing,
    features,
    training,
    evaluation,
    scoring,
    related,
    serving,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``MODULES``, keyed by name."""
    return {
        name: job
        for module in MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
