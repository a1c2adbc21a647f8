"""CSV hand-off files and dashboard datasets.

The dialect is fixed on both sides: a header line, ``"`` for quoting and for
escaping a quote (doubled), times as ``yyyy-MM-dd HH:mm:ss``, NULL as an
empty field, and no trimming of values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIME_FORMAT,
    "timestampNTZFormat": TIME_FORMAT,
    "lineSep": "\n",
}

_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIME_FORMAT,
    "timestampNTZFormat": TIME_FORMAT,
    "enforceSchema": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing what was at ``path``.

    Part files are written in parallel, one per task; readers take the
    folder, never a single merged file.
    """
    df.write.mode("overwrite").options(**_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV hand-off with a fixed schema (no inference, no trimming)."""
    return spark.read.schema(schema).options(**_READ).csv(path)
