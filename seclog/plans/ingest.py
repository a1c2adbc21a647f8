"""Loading raw lines into the stored tables.

One job per log: parse and type the lines in a single narrow pass, set aside
lines that cannot be stored (with their position and reason) in a quarantine
table, number the rest after the stored table's largest id and append them
partitioned by ``event_date``.  The parsed batch is checkpointed once to the
shared folder, so the quarantine, the id pass and the append all read the
same materialized rows instead of parsing the raw text again.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.functions.text import evaluate_once
from seclog.operators.dedupe import new_auth_events, new_web_requests
from seclog.operators.parse import BAD_TIME, DEFAULT_YEAR, NO_ACTION, NO_MATCH, auth_line_outcomes, web_line_outcomes
from seclog.session import shared_dir
from seclog.sources.warehouse import Warehouse

WEB_TABLE = "web_requests"
AUTH_TABLE = "auth_events"
WEB_QUARANTINE = "quarantine_web_lines"
# Row counts of both stored tables after each load.
LOAD_REPORT = "load_report"
AUTH_QUARANTINE = "quarantine_auth_lines"
LINE_POSITION = ["host", "source_file", "line_no"]
MISSING_VALUE = "missing_value"


@dataclass
class LoadResult:
    appended: DataFrame
    quarantined: DataFrame
    counts: DataFrame
    # What became of the lines of each source file.
    files: DataFrame


def _all_set(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _valid(batch: DataFrame, required: list[str], columns: list[str]) -> DataFrame:
    """Rows with every required value; each column is parsed once, not again for the test."""
    return evaluate_once(batch, [], {c: F.col(c) for c in columns}).where(_all_set(required))


def stage_outcomes(outcomes: DataFrame, required: list[str]) -> DataFrame:
    """Set the reason a row cannot be stored; keep its raw line only then.

    Stored rows are rebuilt from their parsed columns, so dropping their raw
    text keeps the materialized batch close to the size of the parsed data.
    """
    reason = F.coalesce("reason", F.when(~_all_set(required), F.lit(MISSING_VALUE)))
    return outcomes.withColumn("reason", reason).withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )


def _load(
    warehouse: Warehouse,
    outcomes: DataFrame,
    required: list[str],
    columns: list[str],
    table: str,
    quarantine: str,
    strict: bool,
    load: str | None,
) -> LoadResult:
    shared_dir(outcomes.sparkSession)
    staged = stage_outcomes(outcomes, required).checkpoint(eager=True)
    if strict:
        bad_times = staged.where(F.col("reason") == F.lit(BAD_TIME)).limit(1).count()
        if bad_times:
            raise ValueError("batch holds lines with an invalid time; nothing was loaded")
    bad = staged.where(F.col("reason").isNotNull()).select(*LINE_POSITION, "line", "reason")
    warehouse.write_load(bad, warehouse.path(quarantine), load)
    good = staged.where(F.col("reason").isNull()).select(*columns).withColumn(
        "event_date", F.to_date("timestamp")
    )
    rows = warehouse.append_numbered(good, table, pinned=True, load=load)
    counts = warehouse.counts([WEB_TABLE, AUTH_TABLE])
    if load is None:  # A stream's many small loads would count the whole tables each time.
        counts.withColumn("loaded_table", F.lit(table)).write.mode("append").parquet(warehouse.path(LOAD_REPORT))
    return LoadResult(appended=rows, quarantined=bad, counts=counts, files=_lines_by_file(staged))


def _lines_by_file(staged: DataFrame) -> DataFrame:
    """Lines read, stored, rejected (parsed, but not valid) and dropped, per file."""
    dropped = F.coalesce(F.col("reason").isin(NO_MATCH, NO_ACTION), F.lit(False))
    return staged.groupBy("host", "source_file").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reason").isNull()).alias("rows_stored"),
        F.count_if(F.col("reason").isNotNull() & ~dropped).alias("lines_rejected"),
        F.count_if(dropped).alias("lines_dropped"),
    )


def ingest_web_lines(
    warehouse: Warehouse, lines: DataFrame, strict: bool = False, load: str | None = None
) -> LoadResult:
    """Parse, type, validate, number and append a batch of access lines.

    Lines that cannot be stored go to the quarantine table with their
    position and reason; with ``strict`` a bad time fails the whole batch.
    A named ``load`` that runs again replaces its earlier rows.
    """
    outcomes = web_line_outcomes(lines, keep=[*LINE_POSITION, "line"])
    return _load(warehouse, outcomes, S.WEB_COLUMNS, S.WEB_COLUMNS, WEB_TABLE, WEB_QUARANTINE, strict, load)


def ingest_auth_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    year: int = DEFAULT_YEAR,
    strict: bool = False,
    load: str | None = None,
) -> LoadResult:
    """Parse, classify, fill defaults, validate, number and append SSH lines."""
    outcomes = auth_line_outcomes(lines, year, keep=[*LINE_POSITION, "line"])
    required = ["timestamp", "source_ip", "action"]
    return _load(warehouse, outcomes, required, S.AUTH_COLUMNS, AUTH_TABLE, AUTH_QUARANTINE, strict, load)


def load_log_files(
    warehouse: Warehouse, web_lines: DataFrame, auth_lines: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Load the lines of plain log files and report on every file.

    The lines come from ``sources.logs.read_log_files`` or ``read_log_folder``.
    Loading into a warehouse that already holds rows adds to them.
    """
    web = ingest_web_lines(warehouse, web_lines).files
    auth = ingest_auth_lines(warehouse, auth_lines, year).files
    return web.select(F.lit("web").alias("log"), "*").unionByName(auth.select(F.lit("auth").alias("log"), "*"))


def append_batches(warehouse: Warehouse, web_batch: DataFrame, auth_batch: DataFrame) -> DataFrame:
    """Append valid cleaned web and auth events to their tables, without deduplication.

    Returns (table_name, rows_before, rows_appended, rows_after).
    """
    results = []
    for table, batch, required in (
        (WEB_TABLE, web_batch, S.WEB_COLUMNS),
        (AUTH_TABLE, auth_batch, ["timestamp", "source_ip", "action"]),
    ):
        columns = S.WEB_COLUMNS if table == WEB_TABLE else S.AUTH_COLUMNS
        valid = _valid(batch, required, columns).withColumn("event_date", F.to_date("timestamp"))
        before = warehouse.row_count(table)
        rows = warehouse.append_numbered(valid, table)
        appended = rows.count()
        # Appending only adds these rows, so the table is not counted again.
        results.append((table, before, appended, before + appended))
    return warehouse.spark.createDataFrame(
        results, "table_name string, rows_before bigint, rows_appended bigint, rows_after bigint"
    )


def _merge(warehouse: Warehouse, new_rows: DataFrame, table: str) -> DataFrame:
    """Number and append rows that are new to the table; returns them."""
    shared_dir(new_rows.sparkSession)
    staged = new_rows.checkpoint(eager=True)
    warehouse.append_numbered(staged, table, pinned=True)
    return staged


def merge_auth_batch(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Insert batch events whose content the stored auth table lacks; idempotent."""
    valid = _valid(batch, ["timestamp", "source_ip", "action"], S.AUTH_COLUMNS)
    stored = warehouse.read(AUTH_TABLE)
    if stored is None:
        new = valid.dropDuplicates().withColumn("event_date", F.to_date("timestamp"))
    else:
        new = new_auth_events(valid, stored)
    return _merge(warehouse, new, AUTH_TABLE)


def merge_web_batch(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Insert batch requests whose content the stored web table lacks; idempotent."""
    valid = _valid(batch, S.WEB_COLUMNS, S.WEB_COLUMNS)
    stored = warehouse.read(WEB_TABLE)
    if stored is None:
        new = valid.dropDuplicates().withColumn("event_date", F.to_date("timestamp"))
    else:
        new = new_web_requests(valid, stored)
    return _merge(warehouse, new, WEB_TABLE)


def compact_stored_tables(warehouse: Warehouse) -> DataFrame:
    """Merge the small files of closed dates in both stored tables.

    Returns (table_name, event_date, row_count, files_before, files_after).
    """
    reports = []
    for table, address in ((AUTH_TABLE, "source_ip"), (WEB_TABLE, "ip")):
        before = warehouse.files_by_date(table).select("event_date", F.col("files").alias("files_before")).checkpoint()
        warehouse.merge_closed_dates(table, address)
        after = warehouse.files_by_date(table).withColumnRenamed("files", "files_after")
        reports.append(
            after.join(before, "event_date").select(
                F.lit(table).alias("table_name"), "event_date", "row_count", "files_before", "files_after"
            )
        )
    return reports[0].union(reports[1])
