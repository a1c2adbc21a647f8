"""Hostile SSH and web activity of one address as incidents.

An incident is a run of failed logins and path-traversal requests with no pause
of 30 minutes or more.  Events are first added up per address and half hour:
those in one half hour always belong together, so an address has at most 48
such parts a day however busy it is, and parts from different loads or batches
simply add up.  Where two neighbouring parts lie less than half an hour apart,
they are one incident.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators.asof import with_largest_so_far
from seclog.operators.detect import has_traversal_marker

PAUSE_MINUTES = 30
PART_KEYS = ["source_ip", "part_start", "login_time"]
PARTS = (
    "source_ip string, part_start timestamp_ntz, login_time timestamp_ntz, first timestamp_ntz, last timestamp_ntz,"
    " failed bigint, probes bigint, logins bigint"
)


def incident_parts(auth: DataFrame, web: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Hostile events per address and stretch of ``pause_minutes``, and successful
    logins per address and moment.  Works on streams as well as on tables.

    ``auth`` and ``web`` are cleaned events with UTC times; those without a time
    are ignored.
    """
    failed, login = (F.col("action") == a for a in (S.FAILED_LOGIN, S.SUCCESSFUL_LOGIN))
    ssh = auth.where(failed | login).select(
        "source_ip", "timestamp", F.when(login, F.col("timestamp")).alias("login_time"), F.lit(False).alias("probe")
    )
    probes = web.where(has_traversal_marker(F.col("url"))).select(
        F.col("ip").alias("source_ip"), "timestamp", F.lit(None).cast("timestamp_ntz").alias("login_time"), F.lit(True)
    )
    events = ssh.union(probes).where(F.col("timestamp").isNotNull())
    part = F.window("timestamp", f"{pause_minutes} minutes").start.alias("part_start")
    is_login = F.col("login_time").isNotNull()
    return events.groupBy("source_ip", part, "login_time").agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count_if(~is_login & ~F.col("probe")).alias("failed"),
        F.count_if("probe").alias("probes"),
        F.count_if(is_login).alias("logins"),
    )


def incidents_from_parts(parts: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Incidents with their counts, and the successful logins from the first
    hostile event until ``pause_minutes`` after the last."""
    in_order = Window.partitionBy("source_ip").orderBy("first")
    before = F.timestamp_add("MINUTE", F.lit(pause_minutes), F.lag("last").over(in_order))
    hostile = parts.where("login_time is null")
    runs = hostile.withColumn("starts", (F.coalesce(F.col("first") >= before, F.lit(True))).cast("int"))
    found = (
        runs.withColumn("number", F.sum("starts").over(in_order))
        .groupBy("source_ip", "number")
        .agg(
            F.min("first").alias("incident_start"),
            F.max("last").alias("incident_end"),
            F.sum("failed").alias("failed_logins"),
            F.sum("probes").alias("traversal_requests"),
        )
        .drop("number")
    )
    # Each login looks up the latest incident that had begun.
    span = F.struct("incident_start", "incident_end")
    begun = found.select(
        "source_ip", F.struct(F.col("incident_start").alias("time"), F.lit(0).alias("n")).alias("at"), span.alias("incident")
    )
    logins = parts.where("login_time is not null").select(
        "source_ip", F.struct(F.col("login_time").alias("time"), F.col("logins").cast("int").alias("n")).alias("at"),
        F.lit(None).cast(begun.schema["incident"].dataType).alias("incident"),
    )
    matched = with_largest_so_far(begun.union(logins), "source_ip", "at", "incident")
    until = F.timestamp_add("MINUTE", F.lit(pause_minutes), F.col("incident.incident_end"))
    per_incident = (
        matched.where((F.col("at.n") > 0) & (F.col("at.time") < until))
        .groupBy("source_ip", "incident.incident_start")
        .agg(F.sum("at.n").alias("successful_logins"))
    )
    return found.join(per_incident, ["source_ip", "incident_start"], "left").select(
        *found.columns, F.coalesce("successful_logins", F.lit(0)).cast("bigint").alias("successful_logins")
    )
