"""Traffic and authentication reports for dashboards and hunting.

Hourly measures group by the clock hour as stored (no zone shift).  An exact
distinct count is planned by Spark as a two-level aggregation (hour and
address, then hour), so a busy hour does not hold its address set in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seclog import schemas as S
from seclog.functions.timeparse import hour_start

SPIKE_WINDOW_HOURS = 24
SPIKE_K = 3.0
TOP_HOURS = 5
_EXACT = T.DecimalType(38, 0)


def _is_error(status_col: str = "status"):
    return F.col(status_col) >= 400


def traffic_timeline(web: DataFrame) -> DataFrame:
    """Per clock hour with traffic: requests, distinct addresses, errors (status >= 400)."""
    return (
        web.groupBy(hour_start(F.col("timestamp")).alias("timestamp_hour"))
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.count_distinct("ip").alias("active_ips"),
            F.count_if(_is_error()).alias("error_responses"),
        )
        .orderBy("timestamp_hour")
    )


def traffic_spikes(web: DataFrame, k: int = TOP_HOURS) -> DataFrame:
    """The ``k`` busiest clock hours; among equal counts the earlier hour wins."""
    hourly = traffic_timeline(web).select(
        F.col("timestamp_hour").alias("hour_bucket"),
        F.col("total_requests").alias("request_count"),
        F.col("active_ips").alias("unique_ips"),
        F.col("error_responses").alias("error_count"),
    )
    return hourly.orderBy(F.desc("request_count"), "hour_bucket").limit(k)


def auth_stats(auth: DataFrame) -> DataFrame:
    """Per (address, action): event count, first and last time."""
    return (
        auth.groupBy("source_ip", F.col("action").alias("auth_result"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.min("timestamp").alias("first_attempt"),
            F.max("timestamp").alias("last_attempt"),
        )
        .orderBy(F.desc("event_count"), "source_ip", "auth_result")
    )


def table_counts(web: DataFrame, auth: DataFrame) -> DataFrame:
    """Row counts of the stored web and auth tables, as checked after a load."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    return one(web, "web_logs").unionByName(one(auth, "auth_logs"))


def spike_baseline(
    web: DataFrame, window_hours: int = SPIKE_WINDOW_HOURS, k: float = SPIKE_K
) -> DataFrame:
    """Flag hours whose web request count is far above the preceding hours' level."""
    return hourly_spikes(web, "total_requests", window_hours, k)


def failure_spike_baseline(
    auth: DataFrame, window_hours: int = SPIKE_WINDOW_HOURS, k: float = SPIKE_K
) -> DataFrame:
    """Flag hours whose failed SSH logins are far above the preceding hours' level."""
    failures = auth.where(F.col("action") == F.lit(S.FAILED_LOGIN))
    return hourly_spikes(failures, "failed_logins", window_hours, k)


def hourly_spikes(
    events: DataFrame, count_name: str, window_hours: int = SPIKE_WINDOW_HOURS, k: float = SPIKE_K
) -> DataFrame:
    """Flag hours whose event count is far above the preceding hours' level.

    The baseline of an hour is the mean and population standard deviation of
    the totals of the up to ``window_hours`` hours before it, counting hours
    without traffic as 0, back to the first hour with traffic.  An hour is a
    spike when its total exceeds mean + k * std.

    Instead of a window over the whole time line (one task), each busy hour
    sends its total to the ``window_hours`` hours after it; sums and sums of
    squares are then grouped per hour.  Empty hours add nothing to the sums
    and are counted through the distance to the first hour.
    """
    hourly = events.groupBy(hour_start(F.col("timestamp")).alias("timestamp_hour")).agg(
        F.count(F.lit(1)).alias("total_requests")
    )
    first_hour = hourly.agg(F.min("timestamp_hour")).scalar()
    shifted = hourly.select(
        F.explode(F.sequence(F.lit(1), F.lit(window_hours))).alias("ahead"),
        "timestamp_hour",
        "total_requests",
    ).select(
        F.timestamp_add("HOUR", F.col("ahead"), F.col("timestamp_hour")).alias("timestamp_hour"),
        F.col("total_requests").cast(_EXACT).alias("v"),
    )
    sums = shifted.groupBy("timestamp_hour").agg(
        F.sum("v").alias("s1"), F.sum(F.col("v") * F.col("v")).alias("s2")
    )
    n = F.least(
        F.lit(window_hours).cast("bigint"),
        F.timestamp_diff("HOUR", first_hour, F.col("timestamp_hour")),
    ).cast(_EXACT)
    s1 = F.coalesce(F.col("s1"), F.lit(0).cast(_EXACT))
    s2 = F.coalesce(F.col("s2"), F.lit(0).cast(_EXACT))
    # n * s2 - s1^2 is computed exactly in decimal, then scaled in double.
    spread = (n * s2 - s1 * s1).cast("double")
    nd = n.cast("double")
    mean = F.when(nd > 0, s1.cast("double") / nd)
    var = F.when(nd > 0, F.greatest(F.lit(0.0), spread / (nd * nd)))
    out = hourly.join(sums, "timestamp_hour", "left").select(
        "timestamp_hour",
        "total_requests",
        mean.alias("baseline_mean"),
        F.sqrt(var).alias("baseline_std"),
    )
    return (
        out.withColumn(
            "is_spike",
            F.col("baseline_mean").isNotNull()
            & (F.col("total_requests") > F.col("baseline_mean") + F.lit(k) * F.col("baseline_std")),
        )
        .withColumnRenamed("total_requests", count_name)
        .orderBy("timestamp_hour")
    )


def approx_active_ips_by_hour(web: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Hourly traffic with a HyperLogLog++ estimate of distinct addresses.

    One aggregation with fixed-size sketches per hour, merged map-side; no
    address set is ever held.
    """
    return (
        web.groupBy(hour_start(F.col("timestamp")).alias("timestamp_hour"))
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.count_if(_is_error()).alias("error_responses"),
            F.approx_count_distinct("ip", rsd).alias("active_ips_estimate"),
        )
        .orderBy("timestamp_hour")
    )


def approx_distinct_targeted_users(auth: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Per address with failed logins: exact count and an estimate of distinct users.

    The sketch starts small and grows with the users it has seen, so millions
    of addresses with few users each take little memory.
    """
    return (
        auth.where(F.col("action") == F.lit(S.FAILED_LOGIN))
        .groupBy("source_ip")
        .agg(
            F.count(F.lit(1)).alias("failed_attempts"),
            F.hll_sketch_estimate(F.hll_sketch_agg("target_user", log2_registers)).alias("users_estimate"),
        )
    )


def approx_top_failure_ips(auth: DataFrame, k: int = 20, max_counters: int = 10_000) -> DataFrame:
    """The ``k`` addresses with the most failed logins, with estimated counts.

    Spark's frequent-items sketch holds at most ``max_counters`` addresses in
    any task; with the default every estimate is within 0.03% of all failures.
    Addresses rarer than that cannot be told apart once there are more of them
    than counters, and the sketch leaves them out.  Where fewer than ``k``
    remain, the others are counted exactly, in an aggregation that spills, and
    the most frequent of them fill the list.
    """
    failures = auth.where(F.col("action") == F.lit(S.FAILED_LOGIN))
    sketch = failures.agg(F.expr(f"approx_top_k(source_ip, {k}, {max_counters})").alias("top"))
    top = sketch.select(F.inline("top").alias("source_ip", "failed_estimate"))
    listed = top.collect()
    top = auth.sparkSession.createDataFrame(listed, top.schema)
    if len(listed) < k:
        seen = F.broadcast(top.select(F.col("source_ip").alias("seen")))
        others = failures.join(seen, F.col("source_ip").eqNullSafe(F.col("seen")), "left_anti")
        counts = others.groupBy("source_ip").agg(F.count(F.lit(1)).alias("failed_estimate"))
        top = top.unionByName(counts.orderBy(F.desc("failed_estimate"), "source_ip").limit(k - len(listed)))
    return top.orderBy(F.desc("failed_estimate"), "source_ip")
