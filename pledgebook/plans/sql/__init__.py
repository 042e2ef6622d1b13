"""Reference DuckDB SQL queries that define each job's expected output from the input tables.

The queries favour clarity over performance: they enumerate every hour, sum decimals and join freely. They share no
code with the jobs, and the tests compare the two. A file's `-- uses:` line lists the queries that it depends on.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_query(name: str) -> str:
    """Return the query in `<name>.sql` with its transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(query_name: str) -> None:
        job_file = files(__name__) / f"{query_name}.sql"
        shared_file = files(__name__) / "shared" / f"{query_name}.sql"
        sql = (job_file if job_file.is_file() else shared_file).read_text(
            encoding="utf-8"
        )
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                collect_ctes(dependency)
        ctes.setdefault(query_name, sql)

    collect_ctes(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
