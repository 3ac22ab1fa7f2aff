"""Job discovery and lookup of each job's reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("streaming", "plans", "learning")
_ROOT = Path(__file__).parent
_SHARED_SQL = ("operators/parsed_messages.sql", "operators/timed_history.sql")


def jobs() -> dict[str, Job]:
    """Return all archive jobs by name. A job is any public function with parameters (spark, data_dir)."""
    jobs_by_name = {}
    for package in _JOB_PACKAGES:
        for module_info in pkgutil.iter_modules(
            [_ROOT / package], f"{__package__}.{package}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                has_job_signature = list(inspect.signature(function).parameters) == [
                    "spark",
                    "data_dir",
                ]
                if (
                    has_job_signature
                    and function.__module__ == module.__name__
                    and name[0] != "_"
                ):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def expected_sql(job: Job) -> str | None:
    """Return the DuckDB query that computes the job's expected result from the archive tables, if any.

    The SQL file is named after the job and stored next to its module. It is written for clarity, not speed.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs for parsed messages and timed history to `query`."""
    ctes = ",\n".join(
        (_ROOT / name).read_text(encoding="utf-8").rstrip() for name in _SHARED_SQL
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query})"
