"""Registry of the jobs that run on a data directory, and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    "presstally.plans.queries",
    "presstally.plans.steps",
    "presstally.ingest.queries",
    "presstally.quality.queries",
    "presstally.rankings.queries",
    "presstally.trends.queries",
    "presstally.network.queries",
    "presstally.sketches.queries",
    "presstally.learning.queries",
    "presstally.streaming.queries",
)


def get_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }


def get_job_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    sql_file = package and resources.files(package) / "sql" / f"{job.__name__}.sql"
    if not (sql_file and sql_file.is_file()):
        return None
    cte_file = resources.files("presstally") / "sql" / "shared.sql"
    return f"WITH\n{cte_file.read_text('utf-8')}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
