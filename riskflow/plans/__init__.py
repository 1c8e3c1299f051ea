"""Runnable jobs and reports.

Each job takes a Spark session and the directory containing the declared tables, and returns a
DataFrame. Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, ``sql/<name>.sql`` provides an
independent reference query in DuckDB's dialect that the tests compare the job against.
"""

from __future__ import annotations

from importlib.resources import files

_SQL = files(__name__) / "sql"


def prepend_shared_sql(statement: str) -> str:
    """Prepend the CTEs from ``sql/shared`` whose names appear in the statement."""
    cte_files = {
        path.name.removesuffix(".sql"): path for path in (_SQL / "shared").iterdir()
    }
    ctes = [
        f"{name} AS (\n{cte_files[name].read_text('utf-8')})"
        for name in sorted(cte_files)
        if name in statement
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def sql_statement(job_name: str) -> str:
    """Load the reference SQL query for the given job."""
    return prepend_shared_sql((_SQL / f"{job_name}.sql").read_text("utf-8"))
