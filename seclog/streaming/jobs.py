"""Streaming jobs over a landing folder of shipped lines.

Each ``run_*`` function processes every line that has arrived and returns
the job's current result; calling it again later picks up only new files.
``work_dir`` holds the job's checkpoint and its result tables.

Aggregates use Spark's stateful streaming aggregation in update mode.  Exact
distinct counts and user lists are not kept as sets in state: the state key
includes the address or user, and the result view groups those rows, which
is exact and keeps every state entry small.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seclog import schemas as S
from seclog.functions.timeparse import hour_start
from seclog.operators import audit, detect, incidents, parse
from seclog.operators.detect import has_traversal_marker
from seclog.streaming.common import COMPACT_EVERY, line_stream, read_latest, run_stream, updates_sink

YEAR = parse.DEFAULT_YEAR


def _paths(work_dir: str) -> tuple[str, str]:
    root = work_dir.rstrip("/")
    return f"{root}/checkpoint", f"{root}/result"


def _auth_events(lines: DataFrame, year: int) -> DataFrame:
    return parse.auth_events(lines, year).where(F.col("timestamp").isNotNull())


def _web_events(lines: DataFrame) -> DataFrame:
    return parse.web_events(lines).where(F.col("timestamp").isNotNull())


def _run_updates(
    aggregated: DataFrame, work_dir: str, keys: list[str], compact_every: int | None = COMPACT_EVERY
):
    checkpoint, result = _paths(work_dir)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(updates_sink(result, keys, compact_every))
    run_stream(aggregated.sparkSession, writer, checkpoint)
    return result, aggregated.schema, keys


def _updates(spark: SparkSession, result) -> DataFrame:
    path, schema, keys = result
    return read_latest(spark, path, keys, schema=schema)


def run_auth_stats(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    year: int = YEAR,
    compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Per (address, action): count, first and last time, kept current."""
    events = _auth_events(line_stream(spark, landing_dir), year)
    agg = events.groupBy("source_ip", "action").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("timestamp").alias("first_attempt"),
        F.max("timestamp").alias("last_attempt"),
    )
    result = _run_updates(agg, work_dir, ["source_ip", "action"], compact_every)
    return _updates(spark, result).select(
        "source_ip", F.col("action").alias("auth_result"), "event_count", "first_attempt", "last_attempt"
    )


def run_brute_force(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    year: int = YEAR,
    compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Addresses with more than five failed logins so far."""
    events = _auth_events(line_stream(spark, landing_dir), year).where(F.col("action") == S.FAILED_LOGIN)
    agg = events.groupBy("source_ip", "target_user").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    result = _run_updates(agg, work_dir, ["source_ip", "target_user"], compact_every)
    pairs = _updates(spark, result)
    return detect.brute_force_from_pairs(pairs).select(
        "source_ip", "failed_attempts", "attack_start", "attack_end", "targeted_users"
    )


def run_windowed_brute_force(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    minutes: int = 10,
    threshold: int = 5,
    year: int = YEAR,
    compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Addresses with more than ``threshold`` failures in one fixed event-time window."""
    events = _auth_events(line_stream(spark, landing_dir), year).where(F.col("action") == S.FAILED_LOGIN)
    agg = events.groupBy(
        "source_ip", F.window("timestamp", f"{minutes} minutes").start.alias("window_start"), "target_user"
    ).agg(F.count(F.lit(1)).alias("n"))
    result = _run_updates(agg, work_dir, ["source_ip", "window_start", "target_user"], compact_every)
    pairs = _updates(spark, result)
    return (
        pairs.groupBy("source_ip", "window_start")
        .agg(F.sum("n").alias("failed_attempts"), F.count_distinct("target_user").alias("distinct_users"))
        .where(F.col("failed_attempts") > threshold)
        .select(
            "source_ip",
            "window_start",
            F.timestamp_add("MINUTE", F.lit(minutes), F.col("window_start")).alias("window_end"),
            "failed_attempts",
            "distinct_users",
        )
    )


def run_traffic_timeline(
    spark: SparkSession, landing_dir: str, work_dir: str, compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Requests, exact distinct addresses and errors per clock hour, kept current."""
    events = _web_events(line_stream(spark, landing_dir))
    agg = events.groupBy(hour_start(F.col("timestamp")).alias("timestamp_hour"), "ip").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") >= 400).alias("errors")
    )
    result = _run_updates(agg, work_dir, ["timestamp_hour", "ip"], compact_every)
    per_ip = _updates(spark, result)
    return per_ip.groupBy("timestamp_hour").agg(
        F.sum("n").alias("total_requests"),
        F.count(F.lit(1)).alias("active_ips"),
        F.sum("errors").alias("error_responses"),
    )


def run_failure_triage(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    directory: DataFrame,
    compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Per-address failure triage against the allow-list, kept current.

    ``directory`` is the current allow-list, read once as a table.
    """
    lines = parse.lenient_lines(line_stream(spark, landing_dir).select("line"))
    failures = parse.login_attempts(lines).where(~F.col("success"))
    agg = failures.groupBy("ip", "user").agg(F.count(F.lit(1)).alias("n"))
    result = _run_updates(agg, work_dir, ["ip", "user"], compact_every)
    return audit.triage_pairs(_updates(spark, result), directory)


def _run_append(rows: DataFrame, work_dir: str) -> str:
    """Stateless rows to a Parquet file sink; its commit log makes it exactly-once."""
    checkpoint, result = _paths(work_dir)
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", result)
    run_stream(rows.sparkSession, writer, checkpoint)
    return result


def _read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def run_success_audit(
    spark: SparkSession, landing_dir: str, work_dir: str, directory: DataFrame,
) -> DataFrame:
    """Label each successful password login against the allow-list as it arrives."""
    lines = parse.lenient_lines(line_stream(spark, landing_dir).select("line"))
    labelled = audit.audit_successes(parse.login_attempts(lines), directory)
    return _read_appended(spark, _run_append(labelled, work_dir), labelled.schema)


def run_web_attacks(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Traversal requests in the dashboard's attack-row shape, as they arrive."""
    events = _web_events(line_stream(spark, landing_dir)).where(has_traversal_marker(F.col("url")))
    rows = events.select(
        F.col("ip").alias("attacker_ip"),
        "timestamp",
        "method",
        F.col("url").alias("requested_path"),
        F.col("status").alias("http_status"),
    )
    return _read_appended(spark, _run_append(rows, work_dir), rows.schema)


def run_incidents(
    spark: SparkSession,
    auth_landing_dir: str,
    web_landing_dir: str,
    work_dir: str,
    year: int = YEAR,
    compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Hostile SSH and web activity per address, as incidents kept current.

    One stream reads both logs.  A late line counts in the half hour it belongs
    to, which may join two incidents.  ``current_incidents`` reads the state of
    things while the job runs.
    """
    auth = _auth_events(line_stream(spark, auth_landing_dir), year)
    web = parse.web_events(line_stream(spark, web_landing_dir), to_utc=True)
    _run_updates(incidents.incident_parts(auth, web), work_dir, incidents.PART_KEYS, compact_every)
    return current_incidents(spark, work_dir)


def current_incidents(spark: SparkSession, work_dir: str) -> DataFrame:
    """Incidents so far of the job with this work folder."""
    parts = (_paths(work_dir)[1], StructType.fromDDL(incidents.PARTS), incidents.PART_KEYS)
    return incidents.incidents_from_parts(_updates(spark, parts))
