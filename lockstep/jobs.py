"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lockstep.config import Settings
from lockstep.plans import (
    audits,
    builds,
    dashboard,
    hedging,
    learning,
    loading,
    market_wide,
    measures,
    models,
    networks,
    publishing,
    schedule,
    steps,
    stress,
    updates,
)
from lockstep.streaming import downloads, live_feed

JOB_MODULES = (
    loading,
    models,
    builds,
    schedule,
    publishing,
    updates,
    downloads,
    live_feed,
    dashboard,
    stress,
    hedging,
    measures,
    market_wide,
    networks,
    learning,
    audits,
    steps,
)

Job = Callable[[SparkSession, str, Settings], DataFrame]


def _discover_jobs(module: ModuleType) -> Iterator[Job]:
    """Yield the public functions defined in `module` that take `(spark, source, settings)` and return a result."""
    for name, function in vars(module).items():
        if (
            inspect.isfunction(function)
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            signature = inspect.signature(function)
            if (
                list(signature.parameters) == ["spark", "source", "settings"]
                and signature.return_annotation
            ):
                yield function


JOBS: dict[str, Job] = {
    job.__name__: job for module in JOB_MODULES for job in _discover_jobs(module)
}
