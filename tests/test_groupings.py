"""Verdicts by network and templates of dropped lines against plain versions."""

import ipaddress
import re
from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators import parse
from seclog.operators.networks import verdict_by_network
from seclog.operators.templates import line_templates
from seclog.plans import queries
from seclog.sources import tables
from tests.helpers import assert_same_rows, rows_of

T0 = datetime(2026, 3, 2)


def _address(text):
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def _judged(verdicts, texts):
    labels = {}
    for text, verdict, *_ in sorted(verdicts, key=lambda v: v[2:]):
        if _address(text):
            labels[_address(text)] = verdict
    found = []
    for text in set(texts) - {"127.0.0.1", None}:
        address = _address(text)
        if address is None or address in labels:
            continue
        for length in range(address.max_prefixlen - 1, {4: 16, 6: 32}[address.version] - 1, -1):
            network = ipaddress.ip_network((address, length), strict=False)
            inside = [v for a, v in labels.items() if a.version == address.version and a in network]
            if inside:
                bad, good = inside.count("malicious"), inside.count("benign")
                verdict = "malicious" if bad > good else "benign" if good > bad else None
                found.append((text, length, bad, good, verdict))
                break
    return found


def test_narrowest_network_decides(spark):
    verdicts = [
        ("192.0.2.1", "benign", T0, 1),
        ("192.0.2.1", "malicious", T0, 2),
        ("192.0.2.3", "benign", T0, 3),
        ("2001:DB8::1", "malicious", T0, 4),
        ("2001:db8:0::0001", "benign", T0, 5),
        ("::ffff:192.0.2.1", "malicious", T0, 6),
        ("192.0.2.01", "benign", T0, 7),
        ("not an address", "benign", T0, 8),
        ("255.255.255.255", "malicious", T0, 9),
        ("0.0.0.0", "benign", T0, 10),
    ]
    texts = [
        "192.0.2.2", "192.0.2.0", "192.0.2.200", "192.0.99.1", "192.1.0.1", "192.0.2.1", "192.0.02.2", "127.0.0.1",
        "2001:db8::", "2001:DB8:0:0::2", "2001:db8:ffff::", "2001:db9::1", "::ffff:c000:202", "::ffff:192.0.2.9",
        "255.255.0.0", "0.0.255.255", "fe80::1%eth0", "", "x",
    ]
    labels = spark.createDataFrame(verdicts, "ip string, verdict string, labeled_at timestamp_ntz, verdict_id bigint")
    seen = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = verdict_by_network(labels, seen.select(F.col("ip").alias("source_ip")), seen)
    expected = [r for r in _judged(verdicts, texts) if "%" not in r[0]]
    assert_same_rows(rows_of(got), expected)
    assert ("192.0.2.2", 31, 0, 1, "benign") in expected and ("192.0.2.200", 24, 1, 1, None) in expected
    assert verdict_by_network(labels.limit(0), seen.select(F.col("ip").alias("source_ip")), seen).count() == 0


def test_networks_of_stored_addresses(spark, data_dir):
    verdicts = [(r.ip, r.verdict, r.labeled_at, r.verdict_id) for r in tables.ip_verdicts(spark, data_dir).collect()]
    texts = [r[0] for r in tables.auth_events(spark, data_dir).select("source_ip").distinct().collect()]
    texts += [r[0] for r in tables.web_requests(spark, data_dir).select("ip").distinct().collect()]
    assert_same_rows(rows_of(queries.verdict_by_network(spark, data_dir)), _judged(verdicts, texts))


def _templates(rows):
    """``rows``: (host, received_at, trimmed line)."""
    groups = defaultdict(list)
    for host, received, line in rows:
        tokens = (line.split("]: ", 1)[1] if "]: " in line else line).split()
        groups[(len(tokens),)].append((tokens, host, received))
    level = 0
    while any(size[0] > level for size in groups):
        grown = defaultdict(list)
        for key, members in groups.items():
            if key[0] <= level:
                grown[key] = members
                continue
            plain = {m[0][level] for m in members if not re.search("[0-9]", m[0][level])}
            for m in members:
                token = m[0][level]
                grown[(*key, token if token in plain and len(plain) <= 10 else "<*>")].append(m)
        groups, level = grown, level + 1
    return [
        (" ".join(key[1:]), len(m), len({h for _, h, _ in m}), str(min(r for *_, r in m)), str(max(r for *_, r in m)))
        for key, m in groups.items()
    ]


def _dropped(lines):
    outcomes = parse.auth_line_outcomes(lines, keep=["host", "received_at", "line"])
    rows = outcomes.where(F.col("reason").isin(parse.NO_MATCH, parse.NO_ACTION)).collect()
    return [(r.host, r.received_at, r.line.strip()) for r in rows if r.line.strip()]


def test_templates_of_shipped_lines(spark, data_dir):
    got = rows_of(queries.line_templates(spark, data_dir))
    rows = _dropped(tables.auth_lines(spark, data_dir))
    assert_same_rows(got, _templates(rows))
    assert sum(r[1] for r in got) == len(rows)


def test_only_branches_with_many_variants_become_wildcards(spark):
    texts = [f"cron[1]: job {chr(97 + i)} ended {'well' if i % 2 else 'badly'}" for i in range(11)]
    texts += [f"cron[1]: task {chr(97 + i)} ended well" for i in range(10)]
    texts += ["  ", "", "one", "two 2", "cron[1]:", "a b c d e f g h i j k l m n o p q r s t u v"]
    texts += [f"x {chr(97 + i)} {chr(97 + j)} end" for i in range(12) for j in range(i)]
    rows = [(f"h{i % 3}", "log", i, T0, t) for i, t in enumerate(texts + texts[:5])]
    lines = spark.createDataFrame(rows, S.RAW_LINES)
    got = rows_of(line_templates(lines))
    assert_same_rows(got, _templates(_dropped(lines)))
    assert {"job <*> ended well", "job <*> ended badly", "task a ended well", "x <*> <*> end"} <= {r[0] for r in got}
