"""Lengths of SSH login sessions, from the lines that open and close them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators.dedupe import dedupe_raw_lines
from seclog.operators.parse import DEFAULT_YEAR, parse_auth, parse_syslog_header


def session_durations(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per session open, with its close if that is the next event.

    Events belong together by host, sshd process id and user; ids are reused
    over time, so an open followed by another open was never closed.  Lines
    shipped twice count once, and their order of arrival does not matter.
    """
    pid = F.regexp_extract("line", r"sshd\[([0-9]+)\]:", 1)
    keep = ["host", "line_no", "pid"]
    located = dedupe_raw_lines(lines).withColumn("pid", pid)
    parsed = parse_auth(parse_syslog_header(located, year, keep), keep)
    closes = F.col("action") == S.SESSION_CLOSED
    events = parsed.where(
        F.col("timestamp").isNotNull() & F.col("action").isin(S.SESSION_OPENED, S.SESSION_CLOSED)
    ).select(
        "host",
        "pid",
        F.regexp_replace("target_user", r"\(uid=[0-9]+\)$", "").alias("user"),
        "timestamp",
        "line_no",
        closes.alias("closes"),
    )
    in_order = Window.partitionBy("host", "pid", "user").orderBy("timestamp", "line_no", "closes")
    following = F.lead(F.struct("closes", "timestamp")).over(in_order)
    opens = events.withColumn("next", following).where(~F.col("closes"))
    closed_at = F.when(F.col("next.closes"), F.col("next.timestamp"))
    return opens.select(
        "host", "pid", "user", F.col("timestamp").alias("opened_at"), closed_at.alias("closed_at")
    ).withColumn("duration_seconds", F.timestamp_diff("SECOND", F.col("opened_at"), F.col("closed_at")))
