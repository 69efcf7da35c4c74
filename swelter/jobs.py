"""Job discovery. A job is any public function in ``plans`` or ``streaming`` that takes ``(spark, source, …)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from swelter import plans, streaming

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in alphabetical order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "source"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
