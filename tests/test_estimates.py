"""Sketches, campaigns and the classifier against exact or held-out answers."""

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import functions as F

from seclog.operators import classifier, reports
from seclog.plans import queries as q


def _auth(data_dir):
    return pd.read_parquet(f"{data_dir}/auth_events.parquet")


def _within(est, exact, tight):
    if tight:
        return abs(est - exact) <= 0.10 * exact
    return abs(est - exact) <= max(0.25 * exact, 2)


def test_approx_active_ips_by_hour(spark, data_dir):
    web = pd.read_parquet(f"{data_dir}/web_requests.parquet")
    web["h"] = web["timestamp"].dt.floor("h")
    exact = web.groupby("h")["ip"].nunique()
    got = q.approx_active_ips_by_hour(spark, data_dir).toPandas().set_index("timestamp_hour")
    assert len(got) == len(exact)
    tight = sum(_within(got.loc[h, "active_ips_estimate"], n, True) for h, n in exact.items())
    assert tight >= 0.95 * len(exact)
    assert all(_within(got.loc[h, "active_ips_estimate"], n, False) for h, n in exact.items())
    sizes = web.groupby("h").size()
    assert all(got.loc[h, "total_requests"] == c for h, c in sizes.items())


def test_approx_distinct_targeted_users(spark, data_dir):
    f = _auth(data_dir)
    f = f[f.action == "Failed Login"]
    exact = f.groupby("source_ip")["target_user"].nunique()
    got = q.approx_distinct_targeted_users(spark, data_dir).toPandas().set_index("source_ip")
    assert len(got) == len(exact)
    sizes = f.groupby("source_ip").size()
    assert all(got.loc[ip, "failed_attempts"] == c for ip, c in sizes.items())
    tight = sum(_within(got.loc[ip, "users_estimate"], n, True) for ip, n in exact.items())
    assert tight >= 0.95 * len(exact)
    assert all(_within(got.loc[ip, "users_estimate"], n, False) for ip, n in exact.items())


def test_approx_top_failure_ips(spark, data_dir):
    f = _auth(data_dir)
    counts = f[f.action == "Failed Login"]["source_ip"].value_counts()
    n = counts.sum()
    got = q.approx_top_failure_ips(spark, data_dir).collect()
    assert len(got) == min(20, len(counts))
    assert len({r.source_ip for r in got}) == len(got)
    twentieth = counts.iloc[min(20, len(counts)) - 1]
    for r in got:
        assert abs(r.failed_estimate - counts[r.source_ip]) <= 0.001 * n
        assert counts[r.source_ip] >= twentieth - 0.002 * n
    listed = {r.source_ip for r in got}
    assert all(ip in listed for ip, c in counts.items() if c > twentieth + 0.002 * n)


def test_top_failure_ips_bound_with_a_hot_address(spark):
    # A hot address holding a third of the rows among many more rare ones than there are counters.
    ips = ["hot"] * 30_000 + [f"k{i % 25_000}" for i in range(60_000)]
    rows = spark.createDataFrame([(ip, "Failed Login") for ip in ips], "source_ip string, action string").repartition(7)
    got = {r.source_ip: r.failed_estimate for r in reports.approx_top_failure_ips(rows).collect()}
    exact = Counter(ips)
    assert abs(got["hot"] - exact["hot"]) <= len(ips) / 1000
    assert all(abs(exact[ip] - n) <= len(ips) / 1000 for ip, n in got.items())
    assert len(got) == 20


def test_top_failure_ips_are_twenty_where_none_stands_out(spark):
    ips = [f"k{i % 25_000}" for i in range(50_000)] + ["k7", "k8", "k8"] + [None] * 3
    rows = spark.createDataFrame([(ip, "Failed Login") for ip in ips], "source_ip string, action string").repartition(7)
    got = {r.source_ip: r.failed_estimate for r in reports.approx_top_failure_ips(rows).collect()}
    exact = Counter(ips)
    assert len(got) == 20 and all(abs(exact[ip] - n) <= len(ips) / 1000 for ip, n in got.items())
    assert reports.approx_top_failure_ips(rows.where("source_ip in ('k1', 'k2')")).count() == 2


def test_attack_campaigns_match_union_find(spark, data_dir):
    f = _auth(data_dir)
    f = f[f.action == "Failed Login"]
    counts = f["source_ip"].value_counts()
    nodes = set(counts[counts > 5].index)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_user = defaultdict(set)
    for ip, user in zip(f["source_ip"], f["target_user"]):
        if ip in nodes and user is not None:
            by_user[user].add(ip)
    for ips in by_user.values():
        ips = sorted(ips)
        for other in ips[1:]:
            a, b = find(ips[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {r.source_ip: (r.campaign_id, r.campaign_size) for r in q.attack_campaigns(spark, data_dir).collect()}
    assert got == expected


def test_campaigns_follow_long_chains(spark):
    from seclog.operators.campaigns import connected_components

    n = 40
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)], "node string")
    edges = spark.createDataFrame(
        [(f"n{i:03d}", f"u{i}") for i in range(n - 1)] + [(f"n{i + 1:03d}", f"u{i}") for i in range(n - 1)],
        "node string, via string",
    )
    labels = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {"n000"}


def test_classifier_beats_the_majority_on_held_out_addresses(spark, small_dir):
    data_dir = small_dir.replace("sf0.001", "sf0.1")
    feats = classifier.address_features(
        q.tables.auth_events(spark, data_dir), q.tables.web_requests(spark, data_dir), q.tables.ip_verdicts(spark, data_dir)
    ).where(F.col("label").isNotNull())
    train = feats.where(F.abs(F.xxhash64("ip")) % 4 != 0)
    test = feats.where(F.abs(F.xxhash64("ip")) % 4 == 0)
    model = classifier.fit(train)
    scored = classifier.score(model, test).join(test.select("ip", "label"), "ip").toPandas()
    assert len(scored) >= 20
    acc = ((scored["malicious_probability"] >= 0.5).astype(float) == scored["label"]).mean()
    majority = max(scored["label"].mean(), 1 - scored["label"].mean())
    assert acc >= majority
    everyone = q.ip_verdict_classifier(spark, small_dir)
    assert everyone.count() == q.ip_threat_summary(spark, small_dir).count()
