"""Small hand-built inputs for the parsers, detections and directory rules."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators import detect, directory, parse, reports
from seclog.sources.logs import read_text_lines


def lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def ts(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


WEB_EDGES = [
    ('::1 - kim [03/Mar/2026:10:00:00 +0000] "GET /a?b=1 HTTP/2.0" 304 -', ("2026-03-03 10:00:00", "/a?b=1", 0)),
    ('10.0.0.1 - - [03/Mar/2026:10:00:00 +0530] "GET / HTTP/1.1" 200 7', ("2026-03-03 10:00:00", "/", 7)),
    ('10.0.0.1 - - [03/Mar/2026:10:00:00 +0000] "GET /a b/../c HTTP/1.1" 400 7', ("2026-03-03 10:00:00", "/a", 7)),
    ('10.0.0.1 - - [yesterday] "GET / HTTP/1.1" 200 7', (None, "/", 7)),
    ('10.0.0.1 - - [03/Mar/2026:10:00:00 +0000] "-" 400 0 "-" "-"', None),
    ('10.0.0.1 - - [03/Mar/2026:10:00:00 +0000] "GET /" 400 0 "-" "-"', None),
    ('10.0.0.1 - - [31/Feb/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 7', (None, "/", 7)),
    ('10.0.0.1 - - [03/Mar/2026:25:00:00 +0000] "GET / HTTP/1.1" 200 7', (None, "/", 7)),
    ('10.0.0.1 - - [03/Mar/2026:10:00:60 +0000] "GET / HTTP/1.1" 200 7', (None, "/", 7)),
    ('10.0.0.1 - - [03/Mar/2026:10:00:00 +05] "GET / HTTP/1.1" 200 7', (None, "/", 7)),
    ('10.0.0.1 - - [03/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 2000 7', None),
    ('\t 10.0.0.1 - - [03/mar/2026:10:00:00 -0500] "GET / HTTP/1.1" 200 7 \r', ("2026-03-03 10:00:00", "/", 7)),
]


@pytest.mark.parametrize("line,expected", WEB_EDGES)
def test_web_edge_lines(spark, line, expected):
    rows = parse.web_events(lines(spark, [line])).collect()
    if expected is None:
        assert rows == []
        return
    (row,) = rows
    got = (None if row.timestamp is None else str(row.timestamp), row.url, row.bytes)
    assert got == expected


def test_utc_conversion(spark):
    got = parse.web_events(lines(spark, [
        '1.1.1.1 - - [02/Mar/2026:10:00:00 +0530] "GET / HTTP/1.1" 200 1',
        '1.1.1.1 - - [02/Mar/2026:22:00:00 -0500] "GET / HTTP/1.1" 200 1',
    ]), to_utc=True).collect()
    assert [str(r.timestamp) for r in got] == ["2026-03-02 04:30:00", "2026-03-03 03:00:00"]


AUTH_EDGES = [
    ("Mar  4 01:02:03 h sshd[1]: Failed password for kim from ::1 port 2 ssh2", ("Failed Login", "kim", "::1"), 1),
    ("Mar 04 01:02:03 h sshd[1]: Failed password for kim from ::1 port 2", ("Failed Login", "kim", "::1"), 0),
    ("Mar 04 01:02:03 h sshd-session[1]: Failed password for kim from ::1 port 2 ssh2", None, 1),
    ("2026-03-04T01:02:03Z h sshd[1]: Accepted password for kim from ::1 port 2 ssh2", None, 1),
    ("Mar 04 01:02:03 h sshd[1]: Accepted publickey for kim from ::1 port 2 ssh2", None, 0),
    ("Mar 04 01:02:03 h sshd[1]: Failed password for invalid user  from ::1 port 2 ssh2", None, 0),
    ("Mar 04 01:02:03 h sshd[1]: message repeated 4 times: [ Failed password for kim from ::1 port 2 ssh2]",
     ("Failed Login", "kim", "::1"), 1),
    ("Mar 04 01:02:03 h sshd[1]: pam_unix(sshd:session): session opened for user kim(uid=7) by (uid=0)",
     ("Session Opened", "kim(uid=7)", None), 0),
    ("Mar 04 01:02:03 h sshd[1]: pam_unix(sshd:session): session closed for user kim", ("Session Closed", "kim", None), 0),
    ("Mar 04 01:02:03 h sshd[1]: Accepted password for a from ::1 port 2 ssh2 Failed password for b from ::2 port 3 ssh2",
     ("Successful Login", "a", "::1"), 2),
]


@pytest.mark.parametrize("line,expected,attempts", AUTH_EDGES)
def test_auth_edge_lines(spark, line, expected, attempts):
    rows = parse.parse_auth(parse.parse_syslog_header(lines(spark, [line]))).collect()
    assert [(r.action, r.target_user, r.source_ip) for r in rows] == ([] if expected is None else [expected])
    assert parse.login_attempts(lines(spark, [line])).count() == attempts


def test_bad_date_is_null_and_rejected(spark):
    events = parse.auth_events(lines(spark, [
        "Feb 29 01:02:03 h sshd[1]: Failed password for kim from ::1 port 2 ssh2",
        "Mar  1 25:02:03 h sshd[1]: Failed password for kim from ::1 port 2 ssh2",
    ]))
    valid, rejected = parse.split_valid(events)
    assert valid.count() == 0 and rejected.count() == 2
    leap = parse.auth_events(lines(spark, ["Feb 29 01:02:03 h sshd[1]: Failed password for kim from ::1 port 2 ssh2"]), year=2024)
    assert str(leap.collect()[0].timestamp) == "2024-02-29 01:02:03"


def _auth(spark, rows):
    return spark.createDataFrame(
        [(ts(t), ip, action, user, "m") for t, ip, action, user in rows],
        "timestamp timestamp_ntz, source_ip string, action string, target_user string, message string",
    )


def test_brute_force_threshold_and_span(spark):
    rows = [("2026-01-01 00:00:0%d" % i, "a", "Failed Login", "u") for i in range(5)]
    rows += [("2026-0%d-01 00:00:00" % m, "b", "Failed Login", "u%d" % m) for m in range(1, 7)]
    got = detect.brute_force(_auth(spark, rows)).collect()
    assert [(r.source_ip, r.failed_attempts, r.targeted_users) for r in got] == [("b", 6, "u1,u2,u3,u4,u5,u6")]
    assert str(got[0].attack_start) == "2026-01-01 00:00:00" and str(got[0].attack_end) == "2026-06-01 00:00:00"


def test_compromise_counts_from_the_first_failure(spark):
    fails = [("2026-01-01 10:00:0%d" % i, "a", "Failed Login", "root") for i in range(6)]
    succ = [
        ("2026-01-01 09:59:59", "a", "Successful Login", "before"),
        ("2026-01-01 10:00:00", "a", "Successful Login", "at"),
        ("2026-01-02 10:00:00", "a", "Successful Login", "after"),
    ]
    got = detect.compromise(_auth(spark, fails + succ)).collect()
    assert [r.target_user for r in got] == ["at", "after"]


def test_timeline_buckets_and_errors(spark):
    web = spark.createDataFrame(
        [("1", ts("2026-01-01 10:59:59"), 399), ("2", ts("2026-01-01 11:00:00"), 400), ("2", ts("2026-01-01 11:30:00"), 500)],
        "ip string, timestamp timestamp_ntz, status int",
    )
    got = [(str(r.timestamp_hour), r.total_requests, r.active_ips, r.error_responses) for r in reports.traffic_timeline(web).collect()]
    assert got == [("2026-01-01 10:00:00", 1, 1, 0), ("2026-01-01 11:00:00", 2, 1, 2)]


def test_spikes_break_ties_by_earlier_hour(spark):
    counts = {0: 5, 1: 3, 2: 3, 3: 4, 4: 3, 5: 3, 6: 1}
    rows = [("ip%d" % i, ts("2026-01-01 %02d:00:%02d" % (h, i)), 200) for h, n in counts.items() for i in range(n)]
    web = spark.createDataFrame(rows, "ip string, timestamp timestamp_ntz, status int")
    got = [(r.hour_bucket.hour, r.request_count) for r in reports.traffic_spikes(web).collect()]
    assert got == [(0, 5), (3, 4), (1, 3), (2, 3), (4, 3)]


def test_spike_baseline_counts_empty_hours(spark):
    rows = [("a", ts("2026-01-01 00:10:00"), 200)] * 4 + [("a", ts("2026-01-01 02:10:00"), 200)] * 10
    web = spark.createDataFrame(rows, "ip string, timestamp timestamp_ntz, status int")
    got = reports.spike_baseline(web).collect()
    assert [(r.timestamp_hour.hour, r.total_requests) for r in got] == [(0, 4), (2, 10)]
    assert got[0].baseline_mean is None and got[0].is_spike is False
    assert got[1].baseline_mean == pytest.approx(2.0) and got[1].baseline_std == pytest.approx(2.0)
    assert got[1].is_spike is True


DIR = "entry_no long, username string, approved_ip string, employee_name string, department string"


def test_directory_last_padded_entry_wins(spark):
    entries = spark.createDataFrame(
        [(1, "ann", "10.0.0.1", "Ann", "IT"), (2, " ann\t", "10.0.0.2", "Ann", "IT"), (3, "bo", None, "Bo", "HR")], DIR
    )
    got = directory.current_directory(directory.scan_directory(entries)).collect()
    assert [(r.username, r.approved_ip) for r in got] == [("ann", "10.0.0.2")]


def test_blank_submission_is_refused(spark):
    entries = spark.createDataFrame([(7, "ann", "10.0.0.1", "Ann", "IT")], DIR)
    requests = spark.createDataFrame(
        [(1, " cy ", "10.0.0.3", "Cy", "HR"), (2, "dee", "  ", "Dee", "HR"), (3, "eve", "10.0.0.5", None, "HR")],
        "request_id long, username string, approved_ip string, employee_name string, department string",
    )
    added = directory.add_employees(entries, requests).collect()
    assert [(r.entry_no > 7, r.username) for r in added] == [(True, "cy")]
    assert directory.refused_requests(requests).count() == 2


def test_text_logs_lose_undecodable_bytes(spark):
    path = f"{tempfile.mkdtemp(prefix='seclog-test-')}/auth.log"
    with open(path, "wb") as fh:
        # A made-up line with a stray 0xFF byte inside the user name.
        fh.write(b"Mar  4 01:02:03 h sshd[1]: Failed password for ki\xffm from ::1 port 2 ssh2\n")
    lenient = read_text_lines(spark, path, lenient=True).collect()
    assert [r.line for r in lenient] == ["Mar  4 01:02:03 h sshd[1]: Failed password for kim from ::1 port 2 ssh2"]
    assert "�" in read_text_lines(spark, path).collect()[0].line
    got = parse.login_attempts(read_text_lines(spark, path, lenient=True)).collect()
    assert [(r.user, r.ip) for r in got] == [("kim", "::1")]


def test_ordered_ids_spread_a_group_of_equal_keys(spark):
    from seclog.operators.ids import with_consecutive_ids

    # One key holds most rows, as copies of one line would; the rest are distinct.
    rows = [("hot", 1)] * 3000 + [(f"k{i:04d}", i) for i in range(1000)] + [(None, 0)] * 5
    df = spark.createDataFrame(rows, "key string, v int").repartition(8)
    # Small inputs are otherwise merged into one partition at run time.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = with_consecutive_ids(df, 100, order_by=[F.col("key").asc_nulls_first(), "v"])
        got = out.select("id", "key", "v", F.spark_partition_id().alias("part")).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(got["id"]) == list(range(101, 101 + len(rows)))
    in_order = got.sort_values("id")
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert list(zip(in_order["key"].where(in_order["key"].notna(), None), in_order["v"])) == expected
    assert got.loc[got["key"] == "hot", "part"].nunique() > 1


def test_group_numbers_spread_a_large_group(spark):
    from seclog.operators.ids import with_group_numbers

    # One group holds most rows; ties inside a group keep distinct numbers.
    rows = [("big", i % 50) for i in range(3000)] + [(f"u{i % 300:03d}", i) for i in range(900)] + [(None, 1)] * 3
    df = spark.createDataFrame(rows, "grp string, v int").repartition(8)
    # Small inputs are otherwise merged into one partition or broadcast whole,
    # which a large input would not be.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        out = with_group_numbers(df, "grp", ["v"], "n", "size")
        got = out.select("grp", "v", "n", "size", F.spark_partition_id().alias("part")).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert len(got) == len(rows)
    got["grp"] = got["grp"].where(got["grp"].notna(), "<null>")
    for grp, g in got.groupby("grp"):
        assert sorted(g["n"]) == list(range(1, len(g) + 1))
        assert set(g["size"]) == {len(g)}
        assert list(g.sort_values("n")["v"]) == sorted(g["v"])
    assert got.loc[got["grp"] == "big", "part"].nunique() > 1


def test_results_do_not_depend_on_the_session_zone(spark, small_dir):
    from seclog.plans import queries as q

    jobs = (q.report_traffic_timeline, q.clean_web_utc, q.clean_auth, q.traffic_spike_baseline, q.hunt_compromise)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        by_zone = {}
        for z in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", z)
            by_zone[z] = [sorted(map(str, job(spark, small_dir).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert by_zone["UTC"] == by_zone["America/New_York"] == by_zone["Asia/Kolkata"]
