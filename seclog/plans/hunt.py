"""Threat hunts over the stored tables: four fixed detections, what a load adds
to them, and the block list drawn from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators.detect import brute_force, compromise, failure_summary, has_traversal_marker, traversal
from seclog.operators.parse import DEFAULT_YEAR
from seclog.operators.profile import latest_verdicts
from seclog.operators.reports import traffic_spikes
from seclog.plans.ingest import AUTH_TABLE, WEB_TABLE, ingest_auth_lines, ingest_web_lines
from seclog.session import shared_dir
from seclog.sources.warehouse import Warehouse


def hunt_results(web: DataFrame, auth: DataFrame) -> dict[str, DataFrame]:
    return {
        "brute_force": brute_force(auth),
        "compromise": compromise(auth),
        "traversal": traversal(web),
        "traffic_spikes": traffic_spikes(web),
    }


def threat_hunt(web: DataFrame, auth: DataFrame, out_dir: str) -> DataFrame:
    """Run the four detections, write each as Parquet under ``out_dir`` and
    return (detection, findings) read back from what was written."""
    spark = web.sparkSession
    summary = None
    for name, df in hunt_results(web, auth).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("findings")).select(
            F.lit(name).alias("detection"), "findings"
        )
        summary = one if summary is None else summary.unionByName(one)
    return summary


def _probes(web: DataFrame) -> DataFrame:
    return web.where(has_traversal_marker(F.col("url"))).groupBy("ip").agg(F.count(F.lit(1)).alias("n"))


def finding_counts(auth: DataFrame, web: DataFrame) -> DataFrame:
    """(finding, ip, n): failed logins of brute-forcing addresses, logins after
    their attack began, and path-traversal requests."""
    failures = failure_summary(auth, users=False).select(F.col("source_ip").alias("ip"), F.col("failed_attempts").alias("n"))
    logins = compromise(auth).groupBy(F.col("source_ip").alias("ip")).agg(F.count(F.lit(1)).alias("n"))
    found = {"brute_force": failures, "compromise": logins, "traversal": _probes(web)}
    parts = [df.select(F.lit(name).alias("finding"), "ip", "n") for name, df in found.items()]
    return parts[0].union(parts[1]).union(parts[2])


def hunt_new_findings(
    warehouse: Warehouse, web_lines: DataFrame, auth_lines: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Load new lines, then report the findings they add or extend:
    finding, ip, count_before (0 for a new one) and count_after.

    If a load fails there is no hunt.  Only addresses that the new rows name can
    change, so only their history is looked at.
    """
    shared_dir(warehouse.spark)
    stored = {AUTH_TABLE: warehouse.read(AUTH_TABLE), WEB_TABLE: warehouse.read(WEB_TABLE)}
    loaded = {
        WEB_TABLE: ingest_web_lines(warehouse, web_lines).appended,
        AUTH_TABLE: ingest_auth_lines(warehouse, auth_lines, year).appended,
    }

    def history(table: str, address: str, tables: dict[str, DataFrame | None]) -> DataFrame:
        named = loaded[table].select(address).distinct()
        rows = tables[table]
        return loaded[table].limit(0) if rows is None else rows.join(named, address, "left_semi")

    def counts(tables: dict[str, DataFrame | None], name: str) -> DataFrame:
        found = finding_counts(history(AUTH_TABLE, "source_ip", tables), history(WEB_TABLE, "ip", tables))
        return found.withColumnRenamed("n", name)

    # Checkpointed: in one query, Spark would take both readings of a table's folder for the same.
    before = counts(stored, "count_before").checkpoint()
    after = counts({table: warehouse.read(table) for table in loaded}, "count_after")
    return (
        after.join(before, ["finding", "ip"], "left")
        .select("finding", "ip", F.coalesce("count_before", F.lit(0)).alias("count_before"), "count_after")
        .where("count_after > count_before")
    )


def blocklist_export(auth: DataFrame, web: DataFrame, directory: DataFrame, verdicts: DataFrame, path: str) -> DataFrame:
    """Write the addresses to block as text, one a line, replacing the last list.

    Candidates brute-forced SSH or probed for traversal paths.  Withheld are the
    approved addresses of employees in the current ``directory``, then those that
    analysts last called benign.  Returns every candidate with the reason.
    """
    shared_dir(auth.sparkSession)
    failures = failure_summary(auth, users=False).select(F.col("source_ip").alias("ip"), "failed_attempts")
    candidates = failures.join(_probes(web).withColumnRenamed("n", "traversal_requests"), "ip", "full")
    approved = directory.select(F.col("approved_ip").alias("ip")).distinct().withColumn("approved", F.lit(True))
    benign = latest_verdicts(verdicts).where("verdict = 'benign'")
    judged = (
        candidates.where(F.col("ip") != S.LOCAL_ADDRESS)
        .join(approved, "ip", "left")
        .join(benign, "ip", "left")
        .select(
            "ip",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("failed_attempts", "traversal_requests")],
            F.when(F.col("approved"), "employee").otherwise(F.col("verdict")).alias("withheld"),
        )
        .checkpoint()
    )
    judged.where("withheld is null").select("ip").orderBy("ip").write.mode("overwrite").text(path)
    return judged
