"""The full refresh: parse and store both logs, hunt, export dashboards."""

from pyspark.sql import DataFrame, SparkSession

from seclog.plans.export import export_dashboards
from seclog.plans.hunt import threat_hunt
from seclog.plans.ingest import AUTH_TABLE, WEB_TABLE, ingest_auth_lines, ingest_web_lines
from seclog.sources.warehouse import Warehouse


def full_refresh(
    spark: SparkSession, warehouse: Warehouse, web_lines: DataFrame, auth_lines: DataFrame, out_dir: str
) -> DataFrame:
    """Run each stage in order and stop at the first that fails.

    Returns (stage, status, detail): ``ok`` with a short result, ``failed``
    with the error for the stage that stopped the run, and ``skipped`` for
    the stages after it.
    """
    results: list[tuple[str, str, str]] = []

    def load_web() -> str:
        r = ingest_web_lines(warehouse, web_lines)
        return f"appended {r.appended.count()} web rows"

    def load_auth() -> str:
        r = ingest_auth_lines(warehouse, auth_lines)
        return f"appended {r.appended.count()} auth rows"

    def hunt() -> str:
        found = threat_hunt(warehouse.read(WEB_TABLE), warehouse.read(AUTH_TABLE), f"{out_dir}/hunt")
        return ", ".join(f"{r['detection']}={r['findings']}" for r in found.collect())

    def export() -> str:
        counts = export_dashboards(warehouse.read(WEB_TABLE), warehouse.read(AUTH_TABLE), f"{out_dir}/dashboards")
        return ", ".join(f"{r['dataset']}={r['row_count']}" for r in counts.collect())

    stages = [("parse_store_web", load_web), ("parse_store_auth", load_auth), ("hunt", hunt), ("export", export)]
    failed = False
    for name, stage in stages:
        if failed:
            results.append((name, "skipped", ""))
            continue
        try:
            results.append((name, "ok", stage()))
        except Exception as err:  # a failed stage stops the run and is reported
            failed = True
            results.append((name, "failed", str(err).splitlines()[0] if str(err) else type(err).__name__))
    return spark.createDataFrame(results, "stage string, status string, detail string")
