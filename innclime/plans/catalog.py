"""Registry of jobs by name, and the reference SQL that specifies each job's result.

The SQL in ``sql/`` is written for DuckDB and favours readability over scalability. It documents
the exact result of a job, and the tests validate the job against it.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from innclime.plans import (
    archive,
    hotel_daily,
    hotels,
    learning,
    matching,
    messages,
    published,
    quality,
    reports,
    sketches,
    spatial,
    streams,
    topics,
    upkeep,
)

Job = Callable[..., DataFrame]

_MODULES = (
    hotel_daily,
    streams,
    archive,
    messages,
    topics,
    matching,
    upkeep,
    hotels,
    published,
    quality,
    reports,
    spatial,
    sketches,
    learning,
)


def get_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's reference query, or None if its result is not exactly specified."""
    sql_file = files(__package__) / "sql" / f"{job_name}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs (cells, pairs, decoded messages, etc.) to a query."""
    ctes = (files(__package__) / "sql" / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"
