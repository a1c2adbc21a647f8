"""Shared tooling, lateral movement and size quantiles against plain versions."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators.lateral import reachable
from seclog.operators.quantiles import response_size_quantiles, store_size_sketches
from seclog.operators.tooling import shared_tooling
from seclog.plans import queries
from seclog.sources import tables
from tests.helpers import assert_same_rows, rows_of

T0 = datetime(2026, 3, 2)


def _groups(nodes, linked):
    """Node -> smallest member of its group, joining nodes pair by pair."""
    label = {n: n for n in nodes}

    def root(n):
        while label[n] != n:
            n = label[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {n: root(n) for n in nodes}


def _check_tooling(got, paths):
    """No false group, exact counts, and 99 of 100 pairs alike by 0.9 together."""
    paths = {ip: p for ip, p in paths.items() if len(p) > 5}
    group = {r.ip: r.tool_group for r in got}
    assert {r.ip: r.refused_paths for r in got} == {ip: len(p) for ip, p in paths.items()}
    assert all(r.group_size == list(group.values()).count(r.tool_group) for r in got)
    alike = {(a, b): len(paths[a] & paths[b]) / len(paths[a] | paths[b]) for a in paths for b in paths if a < b}
    true_groups = _groups(sorted(paths), lambda a, b: alike[a, b] >= 0.8)
    assert all(true_groups[a] == true_groups[b] for a, b in alike if group[a] == group[b])
    close = [group[a] == group[b] for (a, b), share in alike.items() if share >= 0.9]
    assert sum(close) >= 0.99 * len(close)
    return len(close)


def test_scanners_with_nearly_the_same_paths(spark):
    rng = random.Random(9)
    paths = {}
    for tool in range(12):
        words = [f"/t{tool}/{i}" for i in range(rng.choice([8, 40, 120]))]
        for member in range(rng.choice([1, 5, 25])):
            lost = rng.choice([0, 0, 0.03, 0.1, 0.2])
            kept = {w for w in words if rng.random() >= lost}
            paths[f"192.0.{tool}.{member}"] = kept | {f"/own/{tool}/{member}"} if rng.random() < 0.3 else kept
    rows = [(ip, T0, "GET", p + rng.choice(["", "?a=1"]), rng.choice([400, 404, 499]), 1) for ip, found in paths.items() for p in found]
    rows += [("192.0.0.0", T0, "GET", "/fine", 200, 1), ("192.0.99.1", T0, "GET", "/only", 404, 1)]
    web = spark.createDataFrame(rows + rows[:100], S.WEB_EVENTS)
    assert _check_tooling(shared_tooling(web).collect(), paths) > 300
    assert shared_tooling(web.limit(0)).count() == 0


def test_scanners_in_stored_requests(spark, data_dir):
    paths = defaultdict(set)
    for r in tables.web_requests(spark, data_dir).where("status between 400 and 499").collect():
        paths[r.ip].add(r.url.split("?")[0])
    _check_tooling(queries.shared_tooling(spark, data_dir).collect(), paths)


def _reached(logins, starts):
    by_user, by_ip = defaultdict(set), defaultdict(set)
    for user, ip in logins:
        by_user[user].add(ip)
        by_ip[ip].add(user)
    best = {}
    for start in starts:
        steps, newest = {start: 0}, [start]
        while newest:
            after = []
            for user in newest:
                for other in {u for ip in by_user[user] for u in by_ip[ip]} - set(steps):
                    steps[other] = steps[user] + 1
                    after.append(other)
            newest = after
        for user, n in steps.items():
            best[user] = min(best.get(user, (n, start)), (n, start))
    return [(user, n, origin) for user, (n, origin) in best.items()]


def test_fewest_steps_from_many_starts(spark):
    rng = random.Random(4)
    logins = {(f"u{rng.randint(0, 150)}", f"10.0.0.{rng.randint(0, 140)}") for _ in range(230)}
    logins |= {(f"chain{i + k}", f"10.1.0.{i}") for i in range(12) for k in (0, 1)}
    starts = ["u1", "u2", "u3", "u9", "chain0"]
    df = spark.createDataFrame(sorted(logins), "target_user string, source_ip string")
    got = rows_of(reachable(df, spark.createDataFrame([(s,) for s in starts], "target_user string")))
    assert_same_rows(got, _reached(logins, starts))
    assert ("chain12", 12, "chain0") in got


def test_lateral_movement_in_stored_events(spark, data_dir):
    events = tables.auth_events(spark, data_dir).where((F.col("action") == S.SUCCESSFUL_LOGIN) & (F.col("target_user") != "Unknown"))
    logins = {(r.target_user, r.source_ip) for r in events.collect()}
    hit = queries.hunt_compromise(spark, data_dir).where("target_user <> 'Unknown'").select("target_user").distinct()
    expected = _reached(logins, [r.target_user for r in hit.collect()])
    assert_same_rows(rows_of(queries.lateral_movement(spark, data_dir)), expected)


def test_size_quantiles_of_two_loads(spark, tmp_path):
    rng = random.Random(6)
    sizes = [(T0 + timedelta(minutes=rng.randint(0, 4_000)), int(rng.paretovariate(0.5) * 100)) for _ in range(20_000)]
    sizes += [(T0 + timedelta(days=9), 7)]
    path = str(tmp_path / "hourly")
    for part in (sizes[:9_000], sizes[9_000:]):
        store_size_sketches(spark.createDataFrame(part, "timestamp timestamp_ntz, bytes bigint"), path)
    periods = defaultdict(list)
    for at, size in sizes:
        periods["hour", at.replace(minute=0)].append(size)
        periods["day", at.replace(minute=0, hour=0)].append(size)
    got = response_size_quantiles(spark, path).collect()
    assert {(r.period, r.period_start) for r in got} == set(periods)
    for r in got:
        held = sorted(periods[r.period, r.period_start])
        assert r.requests == len(held) and r.p50 <= r.p95 <= r.p99
        for p, estimate in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert bisect_left(held, estimate) <= (p + 0.01) * len(held) and bisect_right(held, estimate) >= (p - 0.01) * len(held)
