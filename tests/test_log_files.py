"""Loading plain log files into a warehouse, and jobs that run several stages.

All log lines here are made up for the tests.
"""

from pyspark.sql import functions as F

from seclog.plans import ingest, queries as q
from seclog.plans.refresh import full_refresh
from seclog.sources.logs import read_log_files
from seclog.sources.warehouse import Warehouse
from tests.helpers import rows_of

WEB_LOG = (
    b'192.0.2.7 - - [05/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 12\n'
    b"not a request\r\n"
    b'192.0.2.8 - - [31/Feb/2026:10:00:00 +0000] "GET /b HTTP/1.1" 404 -\r'
    b'192.0.2.9 - - [06/Mar/2026:11:00:00 +0000] "GET /\xff HTTP/1.1" 200 -\n'
)
AUTH_LOG = (
    b"Mar  5 10:00:00 gate sshd[41]: Failed password for ann from 192.0.2.7 port 4100 ssh2\n"
    b"\n"
    b"Mar  5 10:00:09 gate sshd[41]: Accepted password for ann from 192.0.2.7 port 4101 ssh2\n"
)


def _files(spark, folder):
    (folder / "access.log").write_bytes(WEB_LOG)
    (folder / "auth.log").write_bytes(AUTH_LOG)
    return read_log_files(spark, str(folder / "access.log"), "gate"), read_log_files(
        spark, str(folder / "auth.log"), "gate"
    )


def test_log_files_add_to_the_warehouse_at_a_chosen_place(spark, tmp_path):
    web, auth = _files(spark, tmp_path)
    for loads in (1, 2):
        report = ingest.load_log_files(Warehouse(spark, str(tmp_path / "store")), web, auth).collect()
        assert [tuple(r)[3:] for r in report] == [(4, 2, 1, 1), (3, 2, 0, 1)]
        stored = Warehouse(spark, str(tmp_path / "store"))
        for table in (ingest.WEB_TABLE, ingest.AUTH_TABLE):
            ids = [r.id for r in stored.read(table).select("id").collect()]
            assert sorted(ids) == list(range(1, 2 * loads + 1))
    assert stored.read(ingest.WEB_TABLE).where(F.col("url") == "/�").count() == 2
    kept = spark.read.parquet(stored.path(ingest.WEB_QUARANTINE)).select("host", "line_no", "reason").distinct()
    assert sorted(rows_of(kept)) == [("gate", 2, "no_match"), ("gate", 3, "bad_time")]


def test_lines_are_numbered_across_the_blocks_of_a_file(spark, tmp_path):
    (tmp_path / "long.log").write_text("".join(f"line {i}\n" for i in range(1, 5001)))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4k")
    try:
        lines = read_log_files(spark, str(tmp_path / "long.log"), "gate")
        assert lines.select(F.spark_partition_id()).distinct().count() > 3
        assert lines.where(F.col("line") == F.concat(F.lit("line "), "line_no")).count() == 5000
    finally:
        spark.conf.set(size, before)


def test_appends_write_files_by_date_not_by_task(spark, tmp_path):
    days = F.date_add(F.lit("2026-03-01").cast("date"), (F.col("id") % 3).cast("int"))
    rows = spark.range(0, 3000, 1, 24).withColumn("event_date", days)
    store = Warehouse(spark, str(tmp_path))
    store.append(rows, "events")
    assert len(store.read("events").inputFiles()) == 3


def test_full_refresh_runs_all_stages_and_stops_at_a_failing_one(spark, tmp_path):
    web, auth = _files(spark, tmp_path)
    done = full_refresh(spark, Warehouse(spark, str(tmp_path / "a")), web, auth, str(tmp_path / "a_out")).collect()
    assert [r.status for r in done] == ["ok"] * 4
    broken = auth.withColumn("line", F.raise_error(F.lit("unreadable")).cast("string"))
    done = full_refresh(spark, Warehouse(spark, str(tmp_path / "b")), web, broken, str(tmp_path / "b_out")).collect()
    assert [r.status for r in done] == ["ok", "failed", "skipped", "skipped"]


def test_threat_hunt_counts_what_each_detection_finds(spark, small_dir):
    found = {r.detection: r.findings for r in q.threat_hunt_run(spark, small_dir).collect()}
    jobs = {
        "brute_force": q.hunt_brute_force,
        "compromise": q.hunt_compromise,
        "traversal": q.hunt_traversal,
        "traffic_spikes": q.hunt_traffic_spikes,
    }
    assert found == {name: job(spark, small_dir).count() for name, job in jobs.items()}


def test_sql_over_stored_tables(spark, small_dir):
    per_day = q.sql_over_logs(spark, small_dir).groupBy("table_name").agg(F.sum("events")).collect()
    counts = {"web_logs": q.tables.web_requests(spark, small_dir), "auth_logs": q.tables.auth_events(spark, small_dir)}
    assert dict(map(tuple, per_day)) == {name: df.count() for name, df in counts.items()}
