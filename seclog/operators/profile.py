"""Per-address profiles across both logs, and scoring against analyst labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators.detect import brute_force, has_traversal_marker


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Each address's current analyst verdict: latest ``labeled_at``, then largest id."""
    pick = F.max_by(F.col("verdict"), F.struct("labeled_at", "verdict_id"))
    return verdicts.groupBy("ip").agg(pick.alias("verdict"))


def ip_threat_summary(auth: DataFrame, web: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row per address seen in either log (session placeholder excluded).

    Both sides are reduced to one row per address before the outer join.
    """
    ssh = (
        auth.where(F.col("source_ip") != F.lit(S.LOCAL_ADDRESS))
        .groupBy(F.col("source_ip").alias("ip"))
        .agg(
            F.count_if(F.col("action") == F.lit(S.FAILED_LOGIN)).alias("failed_logins"),
            F.count_if(F.col("action") == F.lit(S.SUCCESSFUL_LOGIN)).alias("successful_logins"),
            F.min("timestamp").alias("auth_first"),
            F.max("timestamp").alias("auth_last"),
        )
    )
    http = web.groupBy("ip").agg(
        F.count(F.lit(1)).alias("web_hits"),
        F.count_if(has_traversal_marker(F.col("url"))).alias("traversal_requests"),
        F.count_if(F.col("status") >= 400).alias("error_responses"),
        F.min("timestamp").alias("web_first"),
        F.max("timestamp").alias("web_last"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        ssh.join(http, "ip", "full")
        .join(latest_verdicts(verdicts), "ip", "left")
        .select(
            "ip",
            F.coalesce("failed_logins", zero).alias("failed_logins"),
            F.coalesce("successful_logins", zero).alias("successful_logins"),
            F.coalesce("web_hits", zero).alias("web_hits"),
            F.coalesce("traversal_requests", zero).alias("traversal_requests"),
            F.coalesce("error_responses", zero).alias("error_responses"),
            F.least("auth_first", "web_first").alias("first_seen"),
            F.greatest("auth_last", "web_last").alias("last_seen"),
            "verdict",
        )
    )


def detection_precision(auth: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Precision and recall of the brute-force rule against current verdicts."""
    flagged = brute_force(auth).select(F.col("source_ip").alias("ip"), F.lit(True).alias("flagged"))
    labels = latest_verdicts(verdicts)
    both = flagged.join(labels, "ip", "full")
    is_flagged = F.coalesce(F.col("flagged"), F.lit(False))
    mal = F.col("verdict") == F.lit("malicious")
    ben = F.col("verdict") == F.lit("benign")
    counts = both.agg(
        F.count_if(is_flagged & mal).alias("tp"),
        F.count_if(is_flagged & ben).alias("fp"),
        F.count_if(~is_flagged & mal).alias("fn"),
        F.count_if(is_flagged & F.col("verdict").isNull()).alias("unlabelled_flagged"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "tp",
        "fp",
        "fn",
        "unlabelled_flagged",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
    )
