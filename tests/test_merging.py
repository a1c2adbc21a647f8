"""Merging the small files of closed dates leaves every row as it was."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from seclog.plans import ingest
from seclog.sources.warehouse import REPLACED_FOLDER, Warehouse
from tests.helpers import assert_same_rows, rows_of

T0 = datetime(2026, 3, 2)
SCHEMA = "id bigint, timestamp timestamp_ntz, source_ip string, event_date date"


def _rows(spark, start, n, days=3):
    # Made-up events; every address occurs on every date.
    rows = []
    for i in range(start, start + n):
        at = T0 + timedelta(days=i % days, seconds=i)
        rows.append((i, at, f"10.0.{i * 7 % 50}.1", at.date()))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def stored(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for load in range(5):
        warehouse.append(_rows(spark, 100 * load, 100), "events", load=f"load-{load}")
    return warehouse


def _files(warehouse):
    return [r.files for r in warehouse.files_by_date("events").orderBy("event_date").collect()]


def test_rows_and_later_loads_survive(spark, stored):
    before = rows_of(stored.read("events"))
    assert _files(stored) == [5, 5, 5]
    stored.merge_closed_dates("events", "source_ip")
    assert _files(stored) == [1, 1, 5]
    assert_same_rows(rows_of(stored.read("events")), before)
    assert_same_rows(rows_of(stored.appended_by("events", "load-3")), rows_of(_rows(spark, 300, 100)))
    assert stored.appended("events", without="load-3").count() == 400
    stored.merge_closed_dates("events", "source_ip")
    assert _files(stored) == [1, 1, 5] and stored.max_id("events") == 499

    # A later load may add to a merged date, which can then be merged again.
    late = _rows(spark, 900, 30)
    stored.append(late, "events")
    assert _files(stored) == [2, 2, 6]
    for _ in range(2):
        assert_same_rows(rows_of(stored.read("events")), before + rows_of(late))
        stored.merge_closed_dates("events", "source_ip")
    assert _files(stored) == [1, 1, 6]


def test_a_run_that_stops_before_its_last_step_changes_nothing(stored, monkeypatch):
    before = rows_of(stored.read("events"))
    from pyspark.sql.readwriter import DataFrameWriter

    write = DataFrameWriter.parquet

    def fail(self, path, *args, **kwargs):
        if REPLACED_FOLDER in path:
            raise OSError("stopped")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", fail)
        with pytest.raises(OSError):
            stored.merge_closed_dates("events", "source_ip")
    assert_same_rows(rows_of(stored.read("events")), before)
    stored.merge_closed_dates("events", "source_ip")
    assert _files(stored) == [1, 1, 5]
    assert_same_rows(rows_of(stored.read("events")), before)


def test_large_dates_are_cut_between_addresses(stored):
    before = stored.files_by_date("events").orderBy("event_date").first()
    stored.merge_closed_dates("events", "source_ip", file_bytes=before.bytes // 3 + 1)
    found = stored._stored("events", F.col("_metadata.file_path").alias("file")).where("event_date = '2026-03-02'")
    ranges = found.groupBy("file").agg(F.min("source_ip").alias("low"), F.max("source_ip").alias("high")).orderBy("low").collect()
    assert len(ranges) == 3 and all(a.high <= b.low for a, b in zip(ranges, ranges[1:]))


def test_both_tables_are_reported(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for load in range(3):
        rows = _rows(spark, 100 * load, 100)
        warehouse.append(rows, ingest.AUTH_TABLE)
        warehouse.append(rows.withColumnRenamed("source_ip", "ip"), ingest.WEB_TABLE)
    got = ingest.compact_stored_tables(warehouse).collect()
    assert len(got) == 6 and sum(r.row_count for r in got) == 600
    assert sorted((r.files_before, r.files_after) for r in got) == [(3, 1)] * 4 + [(3, 3)] * 2
