"""New findings of a load, and the block list, on made-up events and stored tables."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators import detect
from seclog.plans import hunt, queries
from seclog.plans.ingest import AUTH_TABLE, WEB_TABLE
from seclog.sources import tables
from seclog.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, rows_of

T0 = datetime(2026, 3, 2)


def _ssh(spark, rows):
    lines = [
        ("gate", "auth.log", i, T0, f"Mar  2 {T0 + timedelta(minutes=m):%H:%M:%S} gate sshd[1]: {what} password for ann from {ip} port 22 ssh2")
        for i, (m, what, ip) in enumerate(rows)
    ]
    return spark.createDataFrame(lines, S.RAW_LINES)


def _web(spark, ips):
    lines = [("gate", "web.log", i, T0, f'{ip} - - [02/Mar/2026:10:00:00 +0000] "GET /../x HTTP/1.1" 404 1') for i, ip in enumerate(ips)]
    return spark.createDataFrame(lines, S.RAW_LINES)


def test_each_load_reports_only_what_it_adds(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    one, two = "192.0.2.1", "192.0.2.2"
    runs = [
        ([(m, "Failed", one) for m in range(4)] + [(9, "Accepted", one)], [two], {("traversal", two, 0, 1)}),
        ([(m, "Failed", one) for m in range(10, 13)], [], {("brute_force", one, 0, 7), ("compromise", one, 0, 1)}),
        ([(20, "Accepted", one)], [two, one], {("compromise", one, 1, 2), ("traversal", two, 1, 2), ("traversal", one, 0, 1)}),
        ([], [], set()),
    ]
    for ssh, web, expected in runs:
        got = hunt.hunt_new_findings(warehouse, _web(spark, web), _ssh(spark, ssh))
        assert set(rows_of(got)) == expected


def test_new_findings_over_the_stored_history(spark, data_dir):
    auth, web = tables.auth_events(spark, data_dir), tables.web_requests(spark, data_dir)
    loaded = queries._warehouse(spark, data_dir, "expected")
    hunt.ingest_web_lines(loaded, tables.web_lines(spark, data_dir))
    hunt.ingest_auth_lines(loaded, tables.auth_lines(spark, data_dir))

    def counts(auth, web):
        found = {("brute_force", r.source_ip): r.failed_attempts for r in detect.brute_force(auth).collect()}
        for name, df, ip in (("compromise", detect.compromise(auth), "source_ip"), ("traversal", detect.traversal(web), "ip")):
            found |= {(name, r[0]): r[1] for r in df.groupBy(ip).count().collect()}
        return found

    before, after = counts(auth, web), counts(loaded.read(AUTH_TABLE), loaded.read(WEB_TABLE))
    expected = [(*key, before.get(key, 0), n) for key, n in after.items() if n > before.get(key, 0)]
    assert_same_rows(rows_of(queries.hunt_new_findings(spark, data_dir)), expected)


def test_block_list_never_holds_employees(spark, data_dir, tmp_path):
    auth, web = tables.auth_events(spark, data_dir), tables.web_requests(spark, data_dir)
    attackers = [r.source_ip for r in detect.brute_force(auth).collect() if r.source_ip != "127.0.0.1"]
    directory = spark.createDataFrame([(attackers[0],), (attackers[0],), (None,), ("192.0.2.99",)], "approved_ip string")
    labels = [
        (1, attackers[0], "benign", T0),
        (2, attackers[1], "malicious", T0),
        (3, attackers[1], "benign", T0),
        (4, attackers[2], "malicious", T0),
    ]
    verdicts = spark.createDataFrame(labels, "verdict_id bigint, ip string, verdict string, labeled_at timestamp_ntz")
    path = str(tmp_path / "list")
    for _ in range(2):  # The second list replaces the first.
        got = {r.ip: r for r in hunt.blocklist_export(auth, web, directory, verdicts, path).collect()}
    probes = {r.ip: r["count"] for r in detect.traversal(web).groupBy("ip").count().collect()}
    assert set(got) == (set(attackers) | set(probes)) - {"127.0.0.1"}
    assert all(r.traversal_requests == probes.get(ip, 0) for ip, r in got.items())
    assert [got[a].withheld for a in attackers[:3]] == ["employee", "benign", None]
    listed = [r.value for r in spark.read.text(path).collect()]
    assert sorted(listed) == sorted(ip for ip, r in got.items() if r.withheld is None)


def test_registered_block_list_follows_the_directory(spark, data_dir):
    approved = queries.directory_maintenance(spark, data_dir).select(F.col("approved_ip").alias("ip")).distinct()
    got = queries.blocklist_export(spark, data_dir)
    assert got.join(approved, "ip").where("withheld is null or withheld <> 'employee'").count() == 0
    assert got.count() == got.select("ip").distinct().count() > 0
