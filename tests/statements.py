"""Look up the reference SQL query for a job."""

import importlib
import importlib.util

from swelter.jobs import find_jobs

JOBS = find_jobs()


def get_reference_sql(name: str) -> str | None:
    module = JOBS[name].__module__.rpartition(".")[0] + ".sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )
