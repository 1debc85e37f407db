"""Plain SQL statements of what many jobs return, kept beside the job code.

Each ``<job>.sql`` file restates one job's result over the raw tables (named
``loan_applications``, ``score_requests``, ``loan_outcomes`` and ``branches``)
in standard SQL, as an independent check of the DataFrame implementation.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("lendwise.plans", "lendwise.streaming")


def job_sql(name: str) -> str:
    """The SQL text that states what job ``name`` returns."""
    for package in _FOLDERS:
        candidate = resources.files(package).joinpath("sql", f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    raise KeyError(f"no SQL statement for {name}")


def has_job_sql(name: str) -> bool:
    try:
        job_sql(name)
        return True
    except KeyError:
        return False
