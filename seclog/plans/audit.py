"""Allow-list audits: of one server's SSH log, and of logins as the list then stood."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators.audit import audit_as_of, audit_failures, audit_successes
from seclog.operators.directory import dated_listings, dated_requests
from seclog.operators.parse import for_ip, lenient_lines, login_attempts
from seclog.session import shared_dir
from seclog.sources.tables import read_or_none


def live_audit(lines: DataFrame, directory: DataFrame, ip: str | None = None) -> DataFrame:
    """Failure triage per address and a label for every successful login.

    ``lines`` are raw lines of any SSH server log, ``directory`` the current
    allow-list.  With ``ip`` the audit covers that address only.  Returns one
    report: ``section`` is ``failures`` (one row per address) or
    ``successes`` (one row per login).
    """
    shared_dir(lines.sparkSession)
    # Both sections read the attempts; the raw text is parsed once.
    attempts = for_ip(login_attempts(lenient_lines(lines.select("line"))), ip).checkpoint()
    failures = audit_failures(attempts, directory).select(
        F.lit("failures").alias("section"),
        "ip",
        F.col("users").alias("user"),
        "failed_count",
        F.col("risk").alias("verdict"),
        "brute_force",
        "ambiguous",
        F.lit(None).cast("string").alias("employee_name"),
        F.lit(None).cast("string").alias("department"),
    )
    successes = audit_successes(attempts, directory).select(
        F.lit("successes").alias("section"),
        "ip",
        "user",
        F.lit(None).cast("bigint").alias("failed_count"),
        F.col("status").alias("verdict"),
        F.lit(None).cast("boolean").alias("brute_force"),
        F.lit(None).cast("boolean").alias("ambiguous"),
        "employee_name",
        "department",
    )
    return failures.unionByName(successes)


def login_audit_as_of(events: DataFrame, entries: DataFrame, requests: DataFrame, stored_list: str) -> DataFrame:
    """Audit successful logins against the allow-list as it stood at each.

    ``stored_list`` is the folder of the dated allow-list.  It is created from
    ``entries`` if missing; accepted requests it does not hold yet are added
    with their submission time, so later runs know them.
    """
    spark = events.sparkSession
    if read_or_none(spark, stored_list) is None:
        dated_listings(entries).write.parquet(stored_list)
    known = read_or_none(spark, stored_list)
    new = dated_requests(requests)
    if known is not None:
        new = new.join(known.select("place").distinct(), "place", "left_anti")
    new.write.mode("append").parquet(stored_list)
    logins = events.where((F.col("action") == S.SUCCESSFUL_LOGIN) & F.col("timestamp").isNotNull()).select(
        F.col("timestamp").alias("login_time"), F.col("target_user").alias("user"), "source_ip"
    )
    return audit_as_of(logins, spark.read.parquet(stored_list))
