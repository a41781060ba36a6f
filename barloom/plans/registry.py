"""Registry of the jobs exposed by the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
JOBS: dict[str, Job] = {}
# Jobs that persist tables and therefore require an output directory.
JOBS_WITH_OUTPUTS: set[str] = set()


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    JOBS[function.__name__] = function
    return function


def saving_job(function: Job) -> Job:
    """Register a job that persists its output, so the CLI requires an output directory for it."""
    JOBS_WITH_OUTPUTS.add(function.__name__)
    return job(function)
