"""Compromise alerts as SSH lines arrive.

State lives in two batch-versioned tables under the job folder: failure
totals per address (count, first and last failure) and every successful
login seen.  Eligibility of a success only grows (counts rise, the first
failure only moves earlier), so each micro-batch emits exactly the pairs
that became eligible in it: new successes that are eligible now, and older
ones that were not eligible before.  Older ones can only change for addresses
that passed the threshold in this batch, or are past it and turned out to have
failed earlier; no others are looked up.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seclog import schemas as S
from seclog.functions.text import evaluate_once
from seclog.operators.detect import BRUTE_FORCE_THRESHOLD
from seclog.operators.parse import DEFAULT_YEAR, auth_events
from seclog.streaming.common import (
    BATCH,
    COMPACT_EVERY,
    compact,
    line_stream,
    read_batches,
    read_latest,
    run_stream,
    write_batch,
)


_TOTALS = T.StructType(
    [
        T.StructField("source_ip", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("first", T.TimestampNTZType()),
        T.StructField("last", T.TimestampNTZType()),
    ]
)
_ALERTS = T.StructType(
    [
        T.StructField("source_ip", T.StringType()),
        T.StructField("success_time", T.TimestampNTZType()),
        T.StructField("target_user", T.StringType()),
    ]
)


def _eligible(time_col, n, first, threshold):
    return (F.col(n) > threshold) & (F.col(time_col) >= F.col(first))


class CompromiseAlerts:
    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        threshold: int = BRUTE_FORCE_THRESHOLD,
        year: int = DEFAULT_YEAR,
        compact_every: int | None = COMPACT_EVERY,
    ):
        root = work_dir.rstrip("/")
        self.spark = spark
        self.compact_every = compact_every
        self.threshold = threshold
        self.year = year
        self.failures_path = f"{root}/failures"
        self.successes_path = f"{root}/successes"
        self.alerts_path = f"{root}/alerts"
        self.checkpoint = f"{root}/checkpoint"

    def _totals(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """Current failure totals per address, optionally only for the
        addresses in ``only`` (looked up before the per-address reduction)."""
        return read_latest(self.spark, self.failures_path, ["source_ip"], before, schema=_TOTALS, only=only)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = ["source_ip", "action", "timestamp", "target_user"]
        failed = F.col("action") == S.FAILED_LOGIN
        success = F.col("action") == S.SUCCESSFUL_LOGIN
        events = evaluate_once(auth_events(batch, self.year), [], {c: F.col(c) for c in columns})
        # Parsed once; every step below reads it.
        events = events.where((failed | success) & F.col("timestamp").isNotNull()).checkpoint()
        touched = events.groupBy("source_ip").agg(
            F.count_if(failed).alias("bn"),
            F.min(F.when(failed, F.col("timestamp"))).alias("bfirst"),
            F.max(F.when(failed, F.col("timestamp"))).alias("blast"),
        )
        before = self._totals(before=batch_id, only=touched.select("source_ip")).select(
            "source_ip", F.col("n").alias("pn"), F.col("first").alias("pfirst"), F.col("last").alias("plast")
        )
        totals = touched.join(before, "source_ip", "left").select(
            "source_ip",
            "bn",
            (F.col("bn") + F.coalesce("pn", F.lit(0))).alias("n"),
            F.least("bfirst", "pfirst").alias("first"),
            F.greatest("blast", "plast").alias("last"),
            F.coalesce("pn", F.lit(0)).alias("pn"),
            "pfirst",
        )
        totals = totals.checkpoint()
        write_batch(totals.where("bn > 0").select("source_ip", "n", "first", "last"), self.failures_path, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            compact(spark, self.failures_path, ["source_ip"], batch_id)
        successes = events.where(success).select("source_ip", F.col("timestamp").alias("success_time"), "target_user")
        # Few files a batch, as later batches list them all.
        write_batch(successes.hint("rebalance"), self.successes_path, batch_id)

        eligible = _eligible("success_time", "n", "first", self.threshold)
        alerts = successes.join(totals, "source_ip").where(eligible).select(*_ALERTS.names)
        old = read_batches(spark, self.successes_path, before=batch_id)
        if old is not None:
            was_past = F.col("pn") > self.threshold
            widened = totals.where((F.col("n") > self.threshold) & (~was_past | (F.col("first") < F.col("pfirst"))))
            newly = old.join(widened, "source_ip").where(
                eligible & ~(was_past & (F.col("success_time") >= F.col("pfirst")))
            )
            alerts = alerts.unionByName(newly.select(*_ALERTS.names))
        write_batch(alerts, self.alerts_path, batch_id)

    def run(self, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
        lines = line_stream(self.spark, landing_dir, max_files_per_trigger)
        run_stream(self.spark, lines.writeStream.foreachBatch(self.process), self.checkpoint)
        return self.result()

    def result(self) -> DataFrame:
        """Every alert so far with the address's current failure totals."""
        alerts = read_batches(self.spark, self.alerts_path, schema=_ALERTS).drop(BATCH)
        totals = self._totals().select(
            "source_ip", F.col("n").alias("failed_count"), F.col("first").alias("first_fail"), F.col("last").alias("last_fail")
        )
        return alerts.join(totals, "source_ip").select(
            "source_ip", "failed_count", "first_fail", "last_fail", "success_time", "target_user"
        )


def run_compromise_alerts(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    return CompromiseAlerts(spark, work_dir, compact_every=compact_every).run(landing_dir, max_files_per_trigger)
