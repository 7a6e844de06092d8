"""Reference SQL that defines a job's expected output.

Most jobs have a query in the `sql` folder of their package, in DuckDB's dialect. It is written for
clarity rather than scale, and the tests compare its result with the Spark job's output.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str | None:
    """Return the reference SQL from the file named after `job`, or None if there is none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
