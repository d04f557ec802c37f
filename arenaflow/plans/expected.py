"""SQL statements that state what some jobs return, for checking the jobs with DuckDB.

Each ``<name>.sql`` file beside this module computes the result of the job
``name`` straight from the input tables, registered as views under their
table names (``api_responses``, ``stored_packages``, ...). The statements
follow the documented rules of each job with plain SQL, independently of
the Spark plans, so a test can compare the two.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement stating the result of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
