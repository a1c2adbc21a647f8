"""DataFrame-to-DataFrame operators: parsing, detections, reports, audit.

``sql/`` holds plain SQL statements (DuckDB dialect, one file per result)
that state what several operators compute, straight from the stored tables.
They serve as independent checks of the Spark operators.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
