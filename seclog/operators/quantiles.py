"""Typical and extreme response sizes from stored summaries.

Each load adds one small KLL sketch per clock hour.  Sketches of the same hour
merge, and so do the hours of a day, so no request is read twice.  With
SKETCH_SIZE entries an estimate's rank is off by about a third of a percent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.functions.timeparse import hour_start

SKETCH_SIZE = 1_000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def store_size_sketches(web: DataFrame, path: str) -> None:
    """Add a batch of requests to the hourly sketches stored at ``path``."""
    hourly = (
        web.where("timestamp is not null and bytes is not null")
        .groupBy(hour_start(F.col("timestamp")).alias("hour"))
        .agg(F.kll_sketch_agg_bigint("bytes", SKETCH_SIZE).alias("sketch"))
    )
    hourly.write.mode("append").parquet(path)


def response_size_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Requests and size quantiles per hour and day, from the stored sketches."""
    stored = spark.read.parquet(path)
    periods = F.array(
        F.struct(F.lit("hour").alias("period"), F.col("hour").alias("period_start")),
        F.struct(F.lit("day").alias("period"), F.to_date("hour").cast("timestamp_ntz").alias("period_start")),
    )
    merged = (
        stored.select("sketch", F.inline(periods))
        .groupBy("period", "period_start")
        .agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    )
    return merged.select(
        "period",
        "period_start",
        F.kll_sketch_get_n_bigint("sketch").alias("requests"),
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()],
    )
