"""Densest moments: failed-login bursts and sessions open at once.

Both sweep over time per key (an address, a host).  A busy key is cut into days,
so its sweep is spread over tasks, and what matters across midnight is carried
over: the first minutes of a day are shown to the day before, and each day
starts with the sessions left open by those before it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclog.operators.dedupe import dedupe_stored
from seclog.operators.detect import BRUTE_FORCE_THRESHOLD, with_action
from seclog.session import shared_dir


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))


def burst_brute_force(auth: DataFrame, minutes: int = 10, threshold: int = BRUTE_FORCE_THRESHOLD) -> DataFrame:
    """Each address's densest ``minutes`` of failed logins, if above ``threshold``.

    A span starts at a failure and excludes the moment ``minutes`` later; of
    equally dense spans the earliest counts.  Stored copies count once.
    """
    shared_dir(auth.sparkSession)
    failures = dedupe_stored(with_action(auth)).where("timestamp is not null")
    failures = failures.select("source_ip", "timestamp", "target_user").checkpoint()
    moments = failures.groupBy("source_ip", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    day = F.to_date("timestamp")
    # A day also needs the failures that spans begun late in it may hold.
    day_before = F.to_date(F.timestamp_add("MINUTE", F.lit(-minutes), F.col("timestamp")))
    dealt = moments.select("*", F.explode(F.array_distinct(F.array(day, day_before))).alias("day"))
    length = minutes * 60_000_000
    span = Window.partitionBy("source_ip", "day").orderBy(_micros("timestamp")).rangeBetween(0, length - 1)
    counted = dealt.withColumn("failed_attempts", F.sum("n").over(span)).where(F.col("day") == day)
    # The most failures, then the earliest start.
    rank = F.struct("failed_attempts", (-_micros("timestamp")).alias("earliest"))
    bursts = (
        counted.where(F.col("failed_attempts") > threshold)
        .groupBy("source_ip")
        .agg(F.max_by(F.struct(F.col("timestamp").alias("burst_start"), "failed_attempts"), rank).alias("burst"))
        .select("source_ip", "burst.*")
        .checkpoint()
    )
    inside = (F.col("timestamp") >= F.col("burst_start")) & (
        F.col("timestamp") < F.timestamp_add("MINUTE", F.lit(minutes), F.col("burst_start"))
    )
    return (
        failures.join(bursts, "source_ip")
        .where(inside)
        .groupBy("source_ip", "burst_start", "failed_attempts")
        .agg(F.max("timestamp").alias("burst_end"), F.count_distinct("target_user").alias("distinct_users"))
        .select("source_ip", "burst_start", "burst_end", "failed_attempts", "distinct_users")
    )


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """The most sessions open in any one second per host, since when and how long.

    ``sessions`` has host, opened_at and closed_at in whole seconds; both ends
    count as open.  Sessions never closed are left out.
    """
    shared_dir(sessions.sparkSession)
    closed = sessions.where("closed_at is not null")
    # +1 in the second a session opens, -1 in the first second it is gone.
    gone = F.timestamp_add("SECOND", F.lit(1), F.col("closed_at"))
    ends = F.array(
        F.struct(F.col("opened_at").alias("at"), F.lit(1).alias("change")),
        F.struct(gone.alias("at"), F.lit(-1).alias("change")),
    )
    changes = (
        closed.select("host", F.inline(ends))
        .groupBy("host", "at")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("opened"))
        .withColumn("day", F.to_date("at"))
        .checkpoint()
    )
    # One row per host and day: sessions open at its start, and the next day's first change.
    days = Window.partitionBy("host").orderBy("day")
    daily = changes.groupBy("host", "day").agg(F.sum("change").alias("total"), F.min("at").alias("first_change"))
    carried = daily.select(
        "host",
        "day",
        F.coalesce(F.sum("total").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("open_before"),
        F.lead("first_change").over(days).alias("next_day"),
    )
    in_day = Window.partitionBy("host", "day").orderBy("at")
    levels = changes.select(
        "host",
        "day",
        "at",
        "opened",
        F.sum("change").over(in_day).alias("here"),
        F.lead("at").over(in_day).alias("next_here"),
    ).join(carried, ["host", "day"])
    until = F.coalesce("next_here", "next_day")
    stretches = levels.select(
        "host",
        "at",
        "opened",
        (F.col("here") + F.col("open_before")).alias("open"),
        F.timestamp_diff("SECOND", F.col("at"), until).alias("seconds"),
    )
    # Equal levels are first added up, so that the largest can be picked from few rows.
    per_level = stretches.groupBy("host", "open").agg(
        F.sum("opened").alias("opened"), F.min("at").alias("since"), F.sum("seconds").alias("seconds")
    )
    return (
        per_level.groupBy("host")
        .agg(F.sum("opened").alias("sessions"), F.max_by(F.struct("open", "since", "seconds"), "open").alias("peak"))
        .select(
            "host",
            "sessions",
            F.col("peak.open").alias("peak_sessions"),
            F.col("peak.since").alias("peak_at"),
            F.col("peak.seconds").alias("peak_seconds"),
        )
    )
