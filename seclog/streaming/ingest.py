"""Continuous loading of shipped lines into the warehouse's stored tables.

Each micro-batch is one named load: parsed, split, numbered and appended like
any batch load, beside whatever other jobs have stored.  A micro-batch that
runs again after a stop has the same name and the same lines, so it replaces
exactly its own rows: every line is stored once.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from seclog import schemas as S
from seclog.operators.parse import DEFAULT_YEAR
from seclog.plans.ingest import AUTH_TABLE, WEB_TABLE, ingest_auth_lines, ingest_web_lines
from seclog.sources.warehouse import PARTITION_COLUMN, Warehouse
from seclog.streaming.common import line_stream, run_stream


def stream_name(work_dir: str) -> str:
    """The name under which the stream with this work folder stores its loads."""
    return f"stream-{uuid.uuid5(uuid.NAMESPACE_URL, work_dir.rstrip('/')).hex}"


def _run(
    warehouse: Warehouse,
    landing_dir: str,
    work_dir: str,
    table: str,
    events: T.StructType,
    ingest: Callable[[DataFrame, str], object],
    max_files_per_trigger: int | None,
) -> DataFrame:
    name = stream_name(work_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, f"{name}-{batch_id}")

    lines = line_stream(warehouse.spark, landing_dir, max_files_per_trigger)
    run_stream(warehouse.spark, lines.writeStream.foreachBatch(load), f"{work_dir.rstrip('/')}/checkpoint")
    rows = warehouse.appended_by(table, f"{name}-")
    if rows is None:
        date = T.StructField(PARTITION_COLUMN, T.DateType())
        stored = T.StructType([T.StructField("id", T.LongType()), *events.fields, date])
        return warehouse.spark.createDataFrame([], stored)
    return rows


def run_web_ingest(
    warehouse: Warehouse, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Load arriving access lines; returns every row this stream has stored."""

    def ingest(batch: DataFrame, load: str) -> None:
        ingest_web_lines(warehouse, batch, load=load)

    rows = _run(warehouse, landing_dir, work_dir, WEB_TABLE, S.WEB_EVENTS, ingest, max_files_per_trigger)
    return rows.select(*S.STORED_WEB_COLUMNS)


def run_auth_ingest(
    warehouse: Warehouse,
    landing_dir: str,
    work_dir: str,
    year: int = DEFAULT_YEAR,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load arriving SSH lines; returns every row this stream has stored."""

    def ingest(batch: DataFrame, load: str) -> None:
        ingest_auth_lines(warehouse, batch, year, load=load)

    rows = _run(warehouse, landing_dir, work_dir, AUTH_TABLE, S.AUTH_EVENTS, ingest, max_files_per_trigger)
    return rows.select(*S.STORED_AUTH_COLUMNS)
