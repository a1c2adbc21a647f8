"""Chains, bursts and concurrent sessions against one-address-at-a-time versions."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators import parse
from seclog.operators.chains import attack_chains
from seclog.operators.detect import has_traversal_marker
from seclog.operators.sweeps import burst_brute_force, concurrent_sessions
from seclog.plans import queries
from seclog.sources import tables
from tests.helpers import assert_same_rows, rows_of

T0 = datetime(2026, 3, 2, 23, 50)


def _chains(events):
    """``events``: (ip, time, kind, user) with kinds 0 probe, 1 failure, 2 login."""
    found, waiting, times, number = [], Counter(), defaultdict(list), Counter()
    for ip, time, kind, user in sorted(events, key=lambda e: (e[0], e[1], e[2], e[3] or "")):
        if kind == waiting[ip]:
            waiting[ip] = (kind + 1) % 3
            times[ip].append(str(time))
            if kind == 2:
                number[ip] += 1
                found.append((ip, number[ip], *times.pop(ip), user))
    return found


def _tables(spark, events):
    names = {1: S.FAILED_LOGIN, 2: S.SUCCESSFUL_LOGIN}
    auth = [(t, ip, names[kind], user or "x", "m") for ip, t, kind, user in events if kind]
    web = [(ip, t, "GET", "/../x", 404, 1) for ip, t, kind, _ in events if not kind]
    return spark.createDataFrame(auth, S.AUTH_EVENTS), spark.createDataFrame(web, S.WEB_EVENTS)


def test_chains_of_a_busy_address_span_tasks(spark):
    rng = random.Random(1)
    events = [
        # Few seconds, so many events share one; the first address has nearly all.
        ("192.0.2.1" if rng.random() < 0.9 else f"192.0.2.{rng.randint(2, 9)}", T0 + timedelta(seconds=rng.randint(0, 900)), kind, "bca"[i % 3] if kind == 2 else None)
        for i, kind in enumerate(rng.choices([0, 1, 2], k=3_000))
    ]
    auth, web = _tables(spark, events + events[:50])
    got = attack_chains(auth, web)
    assert_same_rows(rows_of(got), _chains(set(events)))
    assert got.where("ip = '192.0.2.1'").count() > 100
    assert attack_chains(auth.limit(0), web).count() == attack_chains(auth, web.limit(0)).count() == 0


def test_chains_in_the_shipped_lines(spark, data_dir):
    auth = parse.auth_events(tables.auth_lines(spark, data_dir)).where("timestamp is not null")
    web = parse.web_events(tables.web_lines(spark, data_dir), to_utc=True)
    events = {(r.ip, r.timestamp, 0, None) for r in web.where(has_traversal_marker(F.col("url")) & F.col("timestamp").isNotNull()).collect()}
    for r in auth.where(F.col("action").isin(S.FAILED_LOGIN, S.SUCCESSFUL_LOGIN)).collect():
        login = r.action == S.SUCCESSFUL_LOGIN
        events.add((r.source_ip, r.timestamp, 2 if login else 1, r.target_user if login else None))
    assert_same_rows(rows_of(queries.attack_chains(spark, data_dir)), _chains(events))


def _bursts(failures):
    found = []
    per_ip = defaultdict(list)
    for ip, time, user in failures:
        per_ip[ip].append((time, user))
    for ip, rows in per_ip.items():
        spans = []
        for start in {t for t, _ in rows}:
            inside = [(t, u) for t, u in rows if start <= t < start + timedelta(minutes=10)]
            spans.append((-len(inside), start, max(t for t, _ in inside), len({u for _, u in inside} - {None})))
        n, start, end, users = min(spans)
        if -n > 5:
            found.append((ip, str(start), str(end), -n, users))
    return found


def test_bursts_cross_midnight_and_end_before_ten_minutes(spark):
    def row(i, ip, seconds, user, message="m"):
        at = T0 + timedelta(seconds=seconds)
        return (i, at, ip, S.FAILED_LOGIN, user, message, at.date())

    schema = "id bigint, timestamp timestamp_ntz, source_ip string, action string, target_user string, message string, event_date date"
    rng = random.Random(2)
    rows = [row(i, "192.0.2.1", rng.randint(0, 3_000), rng.choice(["ann", "bob", None])) for i in range(120)]
    # Six failures, the last exactly ten minutes after the first.
    rows += [row(200 + i, "192.0.2.2", 120 * i, "ann") for i in range(6)]
    # The same six rows loaded twice hold three different failures.
    rows += [row(300 + i, "192.0.2.3", i % 3, "ann") for i in range(6)]
    rows += [row(400 + i, "192.0.2.4", 590 + i, f"u{i}") for i in range(30)]
    expected = _bursts({(r[2], r[1], r[4]) for r in rows})
    got = rows_of(burst_brute_force(spark.createDataFrame(rows, schema)))
    assert_same_rows(got, expected)
    assert {r[0] for r in got} == {"192.0.2.1", "192.0.2.4"}


def test_bursts_in_stored_events(spark, data_dir):
    rows = tables.auth_events(spark, data_dir).where(F.col("action") == S.FAILED_LOGIN).select(*S.AUTH_COLUMNS).distinct()
    expected = _bursts([(r.source_ip, r.timestamp, r.target_user) for r in rows.collect()])
    assert_same_rows(rows_of(queries.burst_brute_force(spark, data_dir)), expected)


def _open_at_once(sessions):
    found = []
    for host in {s[0] for s in sessions}:
        seconds = Counter()
        spans = [(a, b) for h, a, b in sessions if h == host and b]
        for a, b in spans:
            seconds.update(a + timedelta(seconds=i) for i in range(int((b - a).total_seconds()) + 1))
        if spans:
            peak = max(seconds.values())
            at = [t for t, n in seconds.items() if n == peak]
            found.append((host, len(spans), peak, str(min(at)), len(at)))
    return found


@pytest.mark.parametrize("hours", [1, 60])
def test_sessions_open_at_once(spark, hours):
    rng = random.Random(hours)
    sessions = [("lone", T0, T0), ("lone", T0 + timedelta(days=3), T0 + timedelta(days=3)), ("never", T0, None)]
    for i in range(150):
        start = T0 + timedelta(seconds=rng.randint(0, hours * 3600))
        end = start + timedelta(seconds=rng.choice([0, 1, 5, 600, 600 * hours]))
        sessions.append((rng.choice(["a", "b"]), start, None if i % 10 == 0 else end))
    df = spark.createDataFrame(sessions, "host string, opened_at timestamp_ntz, closed_at timestamp_ntz")
    assert_same_rows(rows_of(concurrent_sessions(df)), _open_at_once(sessions))
