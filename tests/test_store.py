"""Sinks, stored-table appends, ids and merges: round trips and load laws."""

import tempfile
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators import directory, parse
from seclog.plans import ingest, queries as q
from seclog.sources import csvfiles
from seclog.sources.warehouse import Warehouse
from tests import line_reference as ref
from tests.helpers import assert_same_rows, rows_of


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="seclog-test-")


def test_cleaned_auth_csv_round_trip(spark, data_dir):
    assert_same_rows(rows_of(q.sink_cleaned_csv(spark, data_dir)), rows_of(q.clean_auth(spark, data_dir)))


def test_cleaned_web_csv_round_trip(spark, data_dir):
    assert_same_rows(rows_of(q.scan_cleaned_csv(spark, data_dir)), rows_of(q.clean_web(spark, data_dir)))


def test_csv_keeps_awkward_text(spark):
    # Made-up events with commas, quotes, line breaks and user names that look like NULL.
    rows = [
        (None, "1.2.3.4", "Failed Login", "null", 'said "hi", then left'),
        (None, "127.0.0.1", "Session Opened", "NA", "two\nlines, and a \"quote\""),
        (None, "::1", "Failed Login", "Unknown", "  padded  "),
    ]
    df = spark.createDataFrame(rows, S.AUTH_EVENTS)
    path = f"{_scratch()}/out"
    csvfiles.write_csv(df, path)
    csvfiles.write_csv(df, path)
    assert_same_rows(rows_of(csvfiles.read_csv(spark, path, S.AUTH_EVENTS)), rows_of(df))


def _valid_web_count(data_dir):
    lines = pd.read_parquet(f"{data_dir}/web_lines.parquet")["line"]
    n = 0
    for p in map(ref.parse_web, lines):
        if p and all(v is not None for v in ref.clean_web(p)):
            n += 1
    return n


def test_append_tables_laws(spark, small_dir):
    wh = Warehouse(spark, f"{_scratch()}/wh", {"web_requests": q.tables.web_requests(spark, small_dir)})
    web = parse.web_events(q.tables.web_lines(spark, small_dir))
    auth = parse.auth_events(q.tables.auth_lines(spark, small_dir))
    first = {r.table_name: r for r in ingest.append_batches(wh, web, auth).collect()}
    second = {r.table_name: r for r in ingest.append_batches(wh, web, auth).collect()}
    stored = pd.read_parquet(f"{small_dir}/web_requests.parquet")
    assert first["web_requests"].rows_before == len(stored)
    assert first["web_requests"].rows_appended == _valid_web_count(small_dir)
    assert first["auth_events"].rows_before == 0
    for t in ("web_requests", "auth_events"):
        assert first[t].rows_after == first[t].rows_before + first[t].rows_appended
        assert second[t].rows_before == first[t].rows_after
        assert second[t].rows_appended == first[t].rows_appended
    ids = wh.read("web_requests").select("id")
    assert ids.distinct().count() == ids.count()


def test_ingest_web_appends_valid_lines_and_quarantines_the_rest(spark, small_dir):
    stored = pd.read_parquet(f"{small_dir}/web_requests.parquet")
    wh = Warehouse(spark, f"{_scratch()}/wh", {"web_requests": q.tables.web_requests(spark, small_dir)})
    lines = q.tables.web_lines(spark, small_dir)
    result = ingest.ingest_web_lines(wh, lines)
    got = result.appended.collect()
    assert len(got) == _valid_web_count(small_dir)
    assert min(r.id for r in got) > stored["id"].max()
    assert len({r.id for r in got}) == len(got)
    assert all(r.event_date == r.timestamp.date() for r in got)
    counts = {r.table_name: r.row_count for r in result.counts.collect()}
    assert counts["web_requests"] == len(stored) + len(got)
    bad = result.quarantined.collect()
    assert {r.reason for r in bad} <= {"no_match", "bad_time", "missing_value"}
    assert len(bad) + len(got) == lines.count()
    again = ingest.ingest_web_lines(wh, lines)
    assert again.appended.count() == len(got)
    assert wh.row_count("web_requests") == len(stored) + 2 * len(got)


def test_assign_ids_consecutive_in_content_order(spark, data_dir):
    out = q.assign_ids(spark, data_dir).toPandas()
    start = pd.read_parquet(f"{data_dir}/auth_events.parquet")["id"].max()
    assert sorted(out["id"]) == list(range(start + 1, start + 1 + len(out)))
    by_id = out.sort_values("id")
    keys = list(zip(*[by_id[c].map(lambda v: (v is not None and v == v, str(v))) for c in S.AUTH_COLUMNS]))
    assert keys == sorted(keys)


def test_merge_is_idempotent(spark, small_dir):
    wh = Warehouse(spark, f"{_scratch()}/wh", {"auth_events": q.tables.auth_events(spark, small_dir)})
    batch = parse.auth_events(q.tables.auth_lines(spark, small_dir))
    first = ingest.merge_auth_batch(wh, batch)
    n = first.count()
    valid = batch.where(F.col("timestamp").isNotNull()).select(*S.AUTH_COLUMNS).distinct().count()
    assert 0 < n <= valid
    assert ingest.merge_auth_batch(wh, batch).count() == 0
    assert wh.row_count("auth_events") == len(pd.read_parquet(f"{small_dir}/auth_events.parquet")) + n


def test_merge_web_skips_stored_content(spark, small_dir):
    wh = Warehouse(spark, f"{_scratch()}/wh")
    batch = parse.web_events(q.tables.web_lines(spark, small_dir))
    n = ingest.merge_web_batch(wh, batch).count()
    valid = batch.dropna().select(*S.WEB_COLUMNS).distinct().count()
    assert n == valid
    assert ingest.merge_web_batch(wh, batch.unionByName(batch)).count() == 0


def test_dashboard_datasets(spark, data_dir):
    counts = {r.dataset: r.row_count for r in q.dashboard_export(spark, data_dir).collect()}
    assert counts == {
        "tableau_traffic_timeline": q.report_traffic_timeline(spark, data_dir).count(),
        "tableau_ssh_attacks": q.report_auth_stats(spark, data_dir).count(),
        "tableau_web_attacks": q.report_web_attacks(spark, data_dir).count(),
    }
    lines = q.sink_dashboard_csv(spark, data_dir).where(F.col("dataset") == "tableau_ssh_attacks").collect()
    stats = q.report_auth_stats(spark, data_dir).collect()
    assert [r.line_no for r in lines] == list(range(1, len(stats) + 1))
    first = stats[0]
    assert lines[0].text == ",".join(
        [first.source_ip, first.auth_result, str(first.event_count),
         first.first_attempt.strftime("%Y-%m-%d %H:%M:%S"), first.last_attempt.strftime("%Y-%m-%d %H:%M:%S")]
    )


def test_directory_add(spark, data_dir):
    added = q.directory_add(spark, data_dir).toPandas()
    entries = pd.read_parquet(f"{data_dir}/directory_entries.parquet")
    req = pd.read_parquet(f"{data_dir}/directory_requests.parquet").sort_values("request_id")
    fields = ["username", "approved_ip", "employee_name", "department"]
    ok = req[fields].apply(lambda r: all(v is not None and v.strip() != "" for v in r), axis=1)
    accepted = req[ok]
    assert len(added) == len(accepted)
    assert added["entry_no"].is_unique and added["entry_no"].min() > entries["entry_no"].max()
    ordered = added.sort_values("entry_no")
    expected = accepted[fields].apply(lambda c: c.str.strip())
    assert ordered[fields].values.tolist() == expected.values.tolist()
    refused = directory.refused_requests(q.tables.directory_requests(spark, data_dir)).count()
    assert refused == len(req) - len(accepted)


def test_strict_ingest_refuses_a_bad_time(spark):
    # Made-up access lines; the second names no real date.
    rows = [
        ("w", "f", 1, None, '1.1.1.1 - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 1'),
        ("w", "f", 2, None, '1.1.1.1 - - [31/Feb/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 1'),
    ]
    lines = spark.createDataFrame(rows, S.RAW_LINES)
    wh = Warehouse(spark, f"{_scratch()}/wh")
    import pytest

    with pytest.raises(ValueError):
        ingest.ingest_web_lines(wh, lines, strict=True)
    assert not wh.exists("web_requests")
    assert ingest.ingest_web_lines(wh, lines).appended.count() == 1


def test_directory_csv_reader(spark):
    from seclog.operators.directory import current_directory, scan_directory
    from seclog.sources.directory import read_directory_csv

    root = _scratch()
    # A made-up allow-list with padding, a short row and a repeated username.
    text = (
        "username,approved_ip,employee_name,department\n"
        "  ann ,10.0.0.1,Ann A,IT\n"
        "bo,10.0.0.2\n"
        "cy,10.0.0.3,\"Cy, C\",HR\n"
        "ann,10.0.0.9,Ann A,IT\n"
    )
    with open(f"{root}/directory.csv", "w") as fh:
        fh.write(text)
    entries = read_directory_csv(spark, f"{root}/directory.csv")
    assert [r.entry_no for r in entries.orderBy("entry_no").collect()] == [1, 2, 3, 4]
    current = {r.username: r.approved_ip for r in current_directory(scan_directory(entries)).collect()}
    assert current == {"ann": "10.0.0.9", "cy": "10.0.0.3"}
    assert read_directory_csv(spark, f"{root}/missing.csv").count() == 0


def test_largest_id_from_marks_and_without_them(spark):
    wh = Warehouse(spark, f"{_scratch()}/wh")
    schema = "id long, v string, event_date date"
    batch = spark.createDataFrame([(f"r{i}",) for i in range(25)], "v string").withColumn(
        "event_date", F.to_date(F.lit("2026-03-02"))
    )
    assert wh.max_id("t") == 0
    first = wh.append_numbered(batch, "t").select("id").toPandas()
    assert sorted(first["id"]) == list(range(1, 26))
    assert wh.max_id("t") == 25
    wh.append_numbered(batch, "t")
    assert wh.max_id("t") == 50
    # Rows appended without a mark (as by a load that stopped before writing
    # it) are found by scanning the ids.
    wh.append(spark.createDataFrame([(90, "x", None)], schema), "t")
    assert wh.max_id("t") == 90
    third = wh.append_numbered(batch, "t").select("id").toPandas()
    assert sorted(third["id"]) == list(range(91, 116))
    ids = wh.read("t").select("id")
    assert ids.distinct().count() == ids.count() == 76


def test_largest_id_after_an_empty_append(spark):
    wh = Warehouse(spark, f"{_scratch()}/wh")
    batch = spark.createDataFrame([(f"r{i}",) for i in range(5)], "v string").withColumn(
        "event_date", F.to_date(F.lit("2026-03-02"))
    )
    wh.append_numbered(batch.where(F.lit(False)), "t")
    assert wh.max_id("t") == 0
    got = wh.append_numbered(batch, "t").select("id").toPandas()
    assert sorted(got["id"]) == [1, 2, 3, 4, 5]
    assert wh.max_id("t") == 5


def test_numbering_opens_no_file_of_marked_loads(spark):
    wh = Warehouse(spark, f"{_scratch()}/wh")
    batch = spark.range(5).select(F.col("id").alias("v"), F.to_date(F.lit("2026-03-02")).alias("event_date"))
    wh.append_numbered(batch, "t", load="load-a")
    for file in Path(wh.path("t")).rglob("*.parquet"):
        file.write_bytes(b"not a table any more")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    assert wh.max_id("t") == 5
    assert wh.max_id("t", without="load-a") == 0


def test_a_repeated_load_that_stops_midway_gives_no_id_twice(spark, monkeypatch):
    wh = Warehouse(spark, f"{_scratch()}/wh")
    batch = spark.range(5).select(F.col("id").alias("v"), F.to_date(F.lit("2026-03-02")).alias("event_date"))
    wh.append_numbered(batch, "t", load="load-a")
    with monkeypatch.context() as broken:
        broken.setattr(wh, "append", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.append_numbered(batch.limit(2), "t", load="load-a")
    wh.append_numbered(batch, "t", load="load-b")
    wh.append_numbered(batch, "t", load="load-a")
    ids = [r.id for r in wh.read("t").select("id").collect()]
    assert len(set(ids)) == len(ids) == 10


def test_append_parses_each_value_once(spark, tmp_path):
    # Made-up requests; the test for missing values must not parse the url again.
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def parse_url(url):
        parsed.add(1)
        return url

    rows = [("10.0.0.1", datetime(2026, 3, 2), "GET", f"/{i}" if i else None, 200, 1) for i in range(20)]
    web = spark.createDataFrame(rows, S.WEB_EVENTS).withColumn("url", parse_url("url"))
    auth = spark.createDataFrame([], S.AUTH_EVENTS)
    got = ingest.append_batches(Warehouse(spark, str(tmp_path)), web, auth).collect()
    assert [tuple(r) for r in got] == [("web_requests", 0, 19, 19), ("auth_events", 0, 0, 0)]
    assert parsed.value == 20
