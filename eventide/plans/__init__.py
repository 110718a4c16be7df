"""Complete batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Next to a job's module lies, where one can be written, a ``.sql`` file that
states the job's result in plain SQL over the same tables (as DuckDB reads
them). The test suite runs both and compares them row for row.
"""

from pathlib import Path


def reference_sql(name: str) -> str:
    """The plain-SQL statement of job ``name``'s result."""
    return (Path(__file__).parent / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in Path(__file__).parent.glob("*.sql"))
