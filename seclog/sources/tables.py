"""Reading the project's tables from a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns the operators use, so Parquet column pruning
and filter push-down apply from the first step.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from seclog.schemas import DIRECTORY_FIELDS, RAW_LINES, STORED_AUTH_COLUMNS, STORED_WEB_COLUMNS

WEB_LINES = "web_lines"
AUTH_LINES = "auth_lines"
SESSION_LINES = "session_lines"
WEB_REQUESTS = "web_requests"
AUTH_EVENTS = "auth_events"
DIRECTORY_ENTRIES = "directory_entries"
DIRECTORY_REQUESTS = "directory_requests"
IP_VERDICTS = "ip_verdicts"

# Names analysts use for the stored tables in SQL.
VIEW_NAMES = {WEB_REQUESTS: "web_logs", AUTH_EVENTS: "auth_logs"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet dataset, or None when the path does not exist.

    With a ``schema``, no file is opened to find out its columns.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as err:
        # A missing folder, or one that holds no data files yet.
        if any(m in str(err) for m in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def web_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEB_LINES).select(*RAW_LINES.fieldNames())


def auth_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AUTH_LINES).select(*RAW_LINES.fieldNames())


def session_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SESSION_LINES).select(*RAW_LINES.fieldNames())


def web_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEB_REQUESTS).select(*STORED_WEB_COLUMNS)


def auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AUTH_EVENTS).select(*STORED_AUTH_COLUMNS)


def directory_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allow-list rows; a missing table reads as an empty directory."""
    df = read_or_none(spark, table_path(data_dir, DIRECTORY_ENTRIES))
    if df is None:
        from seclog.schemas import DIRECTORY

        return spark.createDataFrame([], DIRECTORY)
    return df.select("entry_no", *DIRECTORY_FIELDS)


def directory_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DIRECTORY_REQUESTS)


def ip_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, IP_VERDICTS)


def register_views(spark: SparkSession, web: DataFrame, auth: DataFrame) -> dict[str, DataFrame]:
    """Expose the stored tables as temporary views ``web_logs`` and ``auth_logs``."""
    views = {VIEW_NAMES[WEB_REQUESTS]: web, VIEW_NAMES[AUTH_EVENTS]: auth}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
