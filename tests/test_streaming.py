"""Streaming jobs equal their batch counterparts, across a stop and restart."""

import tempfile
import threading
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators import audit, detect, parse, reports
from seclog.plans.ingest import ingest_web_lines
from seclog.sources.warehouse import Warehouse
from seclog.streaming import alerts, ingest, jobs
from tests.helpers import assert_same_rows, rows_of

T0 = datetime(2026, 3, 2, 0, 0, 0)


def _auth_rows():
    # Made-up sshd lines: a brute-force run, successes before and after it,
    # sessions, a repeated line, a bad date and a line arriving days late.
    rows = []
    n = 0

    def add(host, text, arrive):
        nonlocal n
        n += 1
        rows.append((host, "/var/log/auth.log", n, arrive, text))

    for i in range(8):
        t = T0 + timedelta(minutes=i)
        add("h1", f"Mar  2 00:{i:02d}:00 h1 sshd[9]: Failed password for invalid user u{i % 3} from 9.9.9.9 port 22 ssh2", t)
    add("h1", "Mar  1 23:00:00 h1 sshd[9]: Accepted password for ann from 9.9.9.9 port 22 ssh2", T0)
    add("h1", "Mar  2 01:00:00 h1 sshd[9]: Accepted password for ann from 9.9.9.9 port 22 ssh2", T0 + timedelta(hours=1))
    add("h1", "Mar  2 01:00:00 h1 sshd[9]: Accepted password for ann from 9.9.9.9 port 22 ssh2", T0 + timedelta(hours=1))
    add("h2", "Mar  2 02:00:00 h2 sshd[3]: pam_unix(sshd:session): session opened for user bo by (uid=0)", T0 + timedelta(hours=2))
    add("h2", "Feb 29 02:00:00 h2 sshd[3]: Failed password for bo from 10.0.0.2 port 22 ssh2", T0 + timedelta(hours=2))
    for i in range(6):
        add("h2", f"Mar  2 03:0{i}:00 h2 sshd[3]: Failed password for bo from 10.0.0.9 port 22 ssh2", T0 + timedelta(hours=3))
    add("h2", "Mar  2 03:30:00 h2 sshd[3]: Accepted password for bo from 10.0.0.9 port 22 ssh2", T0 + timedelta(hours=3))
    # Arrives two days late, but is the earliest failure of 10.0.0.9.
    add("h2", "Mar  1 22:00:00 h2 sshd[3]: Failed password for bo from 10.0.0.9 port 22 ssh2", T0 + timedelta(days=2))
    add("h2", "Mar  2 03:30:00 h2 sshd[3]: Accepted password for bo from 10.0.0.2 port 22 ssh2", T0 + timedelta(days=2))
    return rows


def _web_rows():
    # Made-up access lines across two hours, with probes, a bad time and a late line.
    rows = []
    for i in range(30):
        t = T0 + timedelta(minutes=4 * i)
        url = "/../etc/passwd" if i % 7 == 0 else f"/p{i}"
        line = f'10.1.0.{i % 5} - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" {404 if i % 4 == 0 else 200} {i}'
        rows.append(("w1", "/var/log/access.log", i + 1, t, line))
    rows.append(("w1", "/var/log/access.log", 31, T0, '10.1.0.1 - - [31/Feb/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1'))
    rows.append(("w1", "/var/log/access.log", 32, T0 + timedelta(days=3), '10.1.0.9 - - [02/Mar/2026:00:10:00 +0000] "GET /WIN.INI HTTP/1.1" 200 1'))
    return rows


def _land(spark, rows, landing, parts):
    df = spark.createDataFrame(rows, S.RAW_LINES)
    cut = sorted(r[3] for r in rows)
    bounds = [cut[len(cut) * k // parts] for k in range(1, parts)]
    chunks = []
    lo = None
    for hi in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("received_at") < F.lit(hi))
        chunks.append(df.where(cond))
        lo = hi
    return df, chunks


def _run_in_two_starts(spark, rows, run):
    root = tempfile.mkdtemp(prefix="seclog-stream-")
    landing, work = f"{root}/landing", f"{root}/work"
    df, chunks = _land(spark, rows, landing, 3)
    chunks[0].write.mode("append").parquet(landing)
    run(landing, work)
    for c in chunks[1:]:
        c.write.mode("append").parquet(landing)
    return df, run(landing, work)


DIRECTORY = "username string, approved_ip string, employee_name string, department string"


def test_stream_brute_force(spark):
    df, got = _run_in_two_starts(spark, _auth_rows(), lambda l, w: jobs.run_brute_force(spark, l, w))
    events = parse.auth_events(df).where(F.col("timestamp").isNotNull())
    assert_same_rows(rows_of(got), rows_of(detect.failure_summary(events)))


def test_stream_auth_stats(spark):
    df, got = _run_in_two_starts(spark, _auth_rows(), lambda l, w: jobs.run_auth_stats(spark, l, w))
    events = parse.auth_events(df).where(F.col("timestamp").isNotNull())
    assert_same_rows(rows_of(got), rows_of(reports.auth_stats(events)))


@pytest.mark.parametrize("every", [None, 2])
def test_stream_compromise_alerts(spark, every):
    df, got = _run_in_two_starts(
        spark,
        _auth_rows(),
        lambda l, w: alerts.run_compromise_alerts(spark, l, w, max_files_per_trigger=1, compact_every=every),
    )
    events = parse.auth_events(df).where(F.col("timestamp").isNotNull())
    expected = rows_of(detect.compromise(events))
    assert len(expected) == 3
    assert_same_rows(rows_of(got), expected)


def test_alert_batches_leave_few_files(spark, tmp_path):
    # Made-up logins from 300 addresses: later batches list every file of earlier ones.
    rows = [
        ("h1", "/var/log/auth.log", i, T0, f"Mar  2 01:00:00 h1 sshd[9]: Accepted password for ann from 10.0.{i // 100}.{i % 100} port 22 ssh2")
        for i in range(300)
    ]
    landing, work = str(tmp_path / "landing"), tmp_path / "work"
    spark.createDataFrame(rows, S.RAW_LINES).coalesce(1).write.parquet(landing)
    alerts.run_compromise_alerts(spark, landing, str(work))
    assert spark.read.parquet(str(work / "successes")).count() == 300
    assert len(list((work / "successes").rglob("*.parquet"))) <= 8


def test_windowed_brute_force(spark):
    df, got = _run_in_two_starts(spark, _auth_rows(), lambda l, w: jobs.run_windowed_brute_force(spark, l, w))
    got = sorted((r.source_ip, str(r.window_start), str(r.window_end), r.failed_attempts, r.distinct_users) for r in got.collect())
    assert got == [
        ("10.0.0.9", "2026-03-02 03:00:00", "2026-03-02 03:10:00", 6, 1),
        ("9.9.9.9", "2026-03-02 00:00:00", "2026-03-02 00:10:00", 8, 3),
    ]


def test_stream_triage_and_success_audit(spark):
    staff = spark.createDataFrame([("bo", "10.0.0.2", "Bo B", "HR"), ("ann", "1.1.1.1", "Ann A", "IT")], DIRECTORY)
    df, triage = _run_in_two_starts(spark, _auth_rows(), lambda l, w: jobs.run_failure_triage(spark, l, w, staff))
    attempts = parse.login_attempts(parse.lenient_lines(df.select("line")))
    assert_same_rows(rows_of(triage), rows_of(audit.audit_failures(attempts, staff)))
    _, labels = _run_in_two_starts(spark, _auth_rows(), lambda l, w: jobs.run_success_audit(spark, l, w, staff))
    assert_same_rows(rows_of(labels), rows_of(audit.audit_successes(attempts, staff)))


def test_stream_web_jobs(spark):
    df, timeline = _run_in_two_starts(spark, _web_rows(), lambda l, w: jobs.run_traffic_timeline(spark, l, w))
    events = parse.web_events(df).where(F.col("timestamp").isNotNull())
    assert_same_rows(rows_of(timeline), rows_of(reports.traffic_timeline(events)))
    _, attacks = _run_in_two_starts(spark, _web_rows(), lambda l, w: jobs.run_web_attacks(spark, l, w))
    assert_same_rows(rows_of(attacks), rows_of(detect.web_attacks(events)))


def _run_per_chunk(spark, rows, run, parts=3):
    """Land one chunk per start, so each start processes one micro-batch."""
    root = tempfile.mkdtemp(prefix="seclog-stream-")
    landing, work = f"{root}/landing", f"{root}/work"
    df, chunks = _land(spark, rows, landing, parts)
    got = None
    for c in chunks:
        c.write.mode("append").parquet(landing)
        got = run(landing, work)
    return df, got, work


@pytest.mark.parametrize("every", [1, 2])
def test_snapshots_keep_update_results_exact(spark, every):
    import os

    df, got, work = _run_per_chunk(
        spark, _auth_rows(), lambda l, w: jobs.run_brute_force(spark, l, w, compact_every=every)
    )
    assert os.path.isdir(f"{work}/result_snapshots")
    events = parse.auth_events(df).where(F.col("timestamp").isNotNull())
    assert_same_rows(rows_of(got), rows_of(detect.failure_summary(events)))
    df, got, _ = _run_per_chunk(
        spark, _web_rows(), lambda l, w: jobs.run_traffic_timeline(spark, l, w, compact_every=every)
    )
    events = parse.web_events(df).where(F.col("timestamp").isNotNull())
    assert_same_rows(rows_of(got), rows_of(reports.traffic_timeline(events)))


@pytest.mark.parametrize("kind", ["web", "auth"])
def test_stream_ingest_loads_each_line_once(spark, kind):
    rows = _web_rows() if kind == "web" else _auth_rows()
    stored_rows = [(5, "1.1.1.1", T0, "GET", "/", 200, 1, T0.date())]
    stored = spark.createDataFrame(stored_rows, "id long, ip string, timestamp timestamp_ntz, method string, url string, status int, bytes long, event_date date")

    def run(landing, work):
        if kind == "web":
            warehouse = Warehouse(spark, f"{work}/warehouse", {"web_requests": stored})
            return ingest.run_web_ingest(warehouse, landing, work, max_files_per_trigger=1)
        return ingest.run_auth_ingest(Warehouse(spark, f"{work}/warehouse"), landing, work, max_files_per_trigger=1)
    df, got = _run_in_two_starts(spark, rows, run)
    got = got.collect()
    ids = [r.id for r in got]
    assert len(set(ids)) == len(ids) and min(ids) > (5 if kind == "web" else 0)
    if kind == "web":
        expected = parse.web_events(df).dropna()
        cols = S.WEB_COLUMNS
    else:
        expected = parse.auth_events(df).where(F.col("timestamp").isNotNull())
        cols = S.AUTH_COLUMNS
    assert_same_rows([tuple(rows_of_row(r, cols)) for r in got], rows_of(expected.select(*cols)))


def rows_of_row(r, cols):
    from tests.helpers import _norm

    return [_norm(r[c]) for c in cols]


def test_alert_for_an_earlier_success_once_failures_cross_the_threshold(spark):
    root = tempfile.mkdtemp(prefix="seclog-stream-")
    job = alerts.CompromiseAlerts(spark, f"{root}/work")

    def batch(texts):
        # Made-up sshd lines.
        return spark.createDataFrame(
            [("h1", "/var/log/auth.log", i, T0, t) for i, t in enumerate(texts)], S.RAW_LINES
        )

    ok = "Mar  2 10:00:00 h1 sshd[1]: Accepted password for ann from {} port 22 ssh2"
    fail = "Mar  2 09:0{}:00 h1 sshd[1]: Failed password for root from {} port 22 ssh2"
    job.process(batch([ok.format("9.9.9.1"), ok.format("9.9.9.2"), fail.format(0, "9.9.9.1")]), 0)
    job.process(batch([fail.format(i, "9.9.9.1") for i in range(1, 6)] + [fail.format(1, "9.9.9.2")]), 1)
    got = sorted((r.source_ip, r.failed_count, str(r.success_time)) for r in job.result().collect())
    assert got == [("9.9.9.1", 6, "2026-03-02 10:00:00")]


def test_with_an_interval_a_job_takes_files_that_arrive_later(spark):
    rows = _web_rows()
    root = tempfile.mkdtemp(prefix="seclog-test-")
    landing, result = f"{root}/landing", []
    spark.createDataFrame(rows[:10], S.RAW_LINES).write.parquet(landing)
    spark.conf.set("seclog.streaming.interval", "1 second")
    try:
        job = threading.Thread(target=lambda: result.append(jobs.run_web_attacks(spark, landing, f"{root}/work").count()))
        job.start()
        landed, deadline = False, time.time() + 60
        while job.is_alive() and time.time() < deadline:
            for query in spark.streams.active:
                seen = sum(p["numInputRows"] for p in query.recentProgress)
                if seen >= 10 and not landed:
                    spark.createDataFrame(rows[10:], S.RAW_LINES).write.mode("append").parquet(landing)
                    landed = True
                if seen >= len(rows):
                    query.stop()
            time.sleep(0.5)
        job.join(10)
    finally:
        spark.conf.unset("seclog.streaming.interval")
    expected = detect.web_attacks(parse.web_events(spark.createDataFrame(rows, S.RAW_LINES))).count()
    assert landed and result == [expected]


def test_a_batch_that_stopped_halfway_is_stored_once_beside_other_loads(spark, monkeypatch):
    rows = _web_rows()
    root = tempfile.mkdtemp(prefix="seclog-test-")
    landing, work = f"{root}/landing", f"{root}/work"
    warehouse = Warehouse(spark, f"{root}/warehouse")
    spark.createDataFrame(rows[:10], S.RAW_LINES).coalesce(1).write.parquet(landing)
    assert ingest.run_web_ingest(warehouse, landing, work).count() == 10

    # The next batch writes its rows, then fails before it records its largest id.
    spark.createDataFrame(rows[10:20], S.RAW_LINES).coalesce(1).write.mode("append").parquet(landing)
    write = Warehouse.write_load

    def fail_at_mark(self, df, path, load, partition_by=()):
        if "_id_marks" in path:
            raise OSError("stopped for the test")
        write(self, df, path, load, partition_by)

    monkeypatch.setattr(Warehouse, "write_load", fail_at_mark)
    with pytest.raises(Exception, match="stopped for the test"):
        ingest.run_web_ingest(warehouse, landing, work)
    monkeypatch.undo()
    assert warehouse.row_count("web_requests") == 20

    # Another job loads in between; then the stream resumes.
    ingest_web_lines(warehouse, spark.createDataFrame(rows[20:25], S.RAW_LINES))
    assert ingest.run_web_ingest(warehouse, landing, work).count() == 20
    ids = [r.id for r in warehouse.read("web_requests").select("id").collect()]
    assert len(ids) == len(set(ids)) == 25
