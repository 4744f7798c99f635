"""Batch jobs. Each takes ``(spark, source)`` plus job-specific options and returns a DataFrame.

Most jobs have a ``.sql`` file of the same name with a reference query for the default options,
written in plain DuckDB SQL and not optimised for scale. The tests compare each job to its query.
"""

import re
from importlib.resources import files


def get_reference_sql(job: str) -> str:
    """Return a job's DuckDB reference query, expanding ``{job}`` placeholders into subqueries."""
    for subpackage in files(__name__).iterdir():
        if subpackage.is_dir() and (sql_file := subpackage / f"{job}.sql").is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{([a-z_]+)\}", lambda match: f"({get_reference_sql(match[1])})", sql
            )
    raise KeyError(f"there is no SQL statement for {job}")
