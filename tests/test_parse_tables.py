"""Parsers on whole raw-line tables against plain-Python references."""

from collections import Counter

import pandas as pd
import pytest

from seclog.plans import queries as q
from tests import line_reference as ref
from tests.helpers import assert_same_rows, rows_of, _norm


def raw(data_dir, table):
    return pd.read_parquet(f"{data_dir}/{table}.parquet")["line"].tolist()


def norm(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def test_parse_web(spark, data_dir):
    expected = [p for p in map(ref.parse_web, raw(data_dir, "web_lines")) if p]
    assert_same_rows(rows_of(q.parse_web(spark, data_dir)), norm(expected))


@pytest.mark.parametrize("to_utc", [False, True])
def test_clean_web(spark, data_dir, to_utc):
    expected = [ref.clean_web(p, to_utc) for p in map(ref.parse_web, raw(data_dir, "web_lines")) if p]
    job = q.clean_web_utc if to_utc else q.clean_web
    assert_same_rows(rows_of(job(spark, data_dir)), norm(expected))


def test_parse_syslog_header(spark, data_dir):
    expected = [h for h in map(ref.parse_header, raw(data_dir, "auth_lines")) if h]
    assert_same_rows(rows_of(q.parse_syslog_header(spark, data_dir)), norm(expected))


def test_clean_auth(spark, data_dir):
    expected = [e for e in map(ref.clean_auth, raw(data_dir, "auth_lines")) if e]
    assert_same_rows(rows_of(q.clean_auth(spark, data_dir)), norm(expected))


def test_parse_auth_keeps_missing_address(spark, data_dir):
    lines = raw(data_dir, "auth_lines")
    expected = []
    for line in lines:
        h = ref.parse_header(line)
        c = h and ref.classify(h[1])
        if c:
            expected.append((h[0], c[0], c[1], c[2], h[1]))
    assert_same_rows(rows_of(q.parse_auth(spark, data_dir)), norm(expected))


def test_extract_login_attempts(spark, data_dir):
    expected = [a for line in raw(data_dir, "auth_lines") for a in ref.attempts(line)]
    assert_same_rows(rows_of(q.extract_login_attempts(spark, data_dir)), norm(expected))


def test_unparsed_lines(spark, data_dir):
    counts = Counter()
    for line in raw(data_dir, "web_lines"):
        r = ref.web_reason(line)
        if r:
            counts[("web", r)] += 1
    for line in raw(data_dir, "auth_lines"):
        r = ref.auth_reason(line)
        if r:
            counts[("auth", r)] += 1
    expected = [(k[0], k[1], v) for k, v in counts.items()]
    assert_same_rows(rows_of(q.unparsed_lines(spark, data_dir)), expected)


def test_scan_log_lines_trims_every_row(spark, data_dir):
    web, auth = raw(data_dir, "web_lines"), raw(data_dir, "auth_lines")
    got = rows_of(q.scan_log_lines(spark, data_dir).select("log", "line"))
    expected = [("web", s.strip()) for s in web] + [("auth", s.strip()) for s in auth]
    assert_same_rows(got, expected)


def test_scan_lenient_removes_only_replacement_chars(spark, data_dir):
    got = rows_of(q.scan_log_lines_lenient(spark, data_dir).select("line"))
    expected = [(s.replace("�", ""),) for s in raw(data_dir, "auth_lines")]
    assert_same_rows(got, expected)
