"""Physical plans: no row-at-a-time Python, no cartesian products, filters and
column pruning reach the Parquet scan."""

import re

import pytest

from seclog.plans import queries as q

READ_ONLY_JOBS = [
    q.scan_log_lines,
    q.parse_web,
    q.clean_web,
    q.clean_web_utc,
    q.parse_syslog_header,
    q.parse_auth,
    q.clean_auth,
    q.validate_required,
    q.extract_login_attempts,
    q.filter_by_ip,
    q.unparsed_lines,
    q.dedupe_raw_lines,
    q.filter_by_action,
    q.hunt_brute_force,
    q.hunt_compromise,
    q.hunt_traversal,
    q.report_web_attacks,
    q.report_traffic_timeline,
    q.hunt_traffic_spikes,
    q.report_auth_stats,
    q.table_counts,
    q.traffic_spike_baseline,
    q.approx_active_ips_by_hour,
    q.approx_distinct_targeted_users,
    q.approx_top_failure_ips,
    q.cross_log_attackers,
    q.compromised_accounts,
    q.ip_threat_summary,
    q.detection_precision,
    q.dedupe_auth_events,
    q.failures_by_ip,
    q.audit_failed_logins,
    q.audit_successful_logins,
    q.live_audit,
    q.directory_current,
    q.directory_history,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_plan_shape(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, f"{node} in plan of {job.__name__}"


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_of(q.hunt_brute_force(spark, small_dir))
    assert "EqualTo(action,Failed Login)" in plan
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans and all("message" not in s and "event_date" not in s for s in scans)


def test_each_line_pattern_runs_once(spark, small_dir):
    plan = plan_of(q.parse_auth(spark, small_dir))
    # The sshd header pattern appears once in the test and once in the rewrite.
    assert plan.count("sshd\\[[0-9]+\\]") == 2
    assert plan.count("Failed password for(?: invalid user)?") == 1


def test_windows_are_partitioned(spark, small_dir):
    for job in (q.directory_history, q.traffic_spike_baseline, q.hunt_compromise):
        plan = plan_of(job(spark, small_dir))
        assert not re.search(r"Window \[[^\n]*\n(?:[^\n]*Sort[^\n]*\n)?[^\n]*Exchange SinglePartition", plan)


def test_directory_versions_use_no_window_over_a_whole_username(spark, small_dir):
    plan = plan_of(q.directory_history(spark, small_dir))
    windows = re.findall(r"Window \[[^\n]*", plan)
    # The only windows run over per-partition counts, keyed by the group column.
    assert windows and all("_id_group" in w for w in windows)


def test_merge_reads_only_the_batch_dates_of_a_partitioned_table(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from seclog import schemas as S
    from seclog.operators.dedupe import new_auth_events

    auth = spark.read.parquet(f"{small_dir}/auth_events.parquet")
    auth.write.partitionBy("event_date").parquet(str(tmp_path / "stored"))
    stored = spark.read.parquet(str(tmp_path / "stored"))
    first_day = auth.agg(F.min("event_date")).first()[0]
    batch = auth.where(F.col("event_date") == F.lit(first_day)).select(*S.AUTH_COLUMNS)
    out = new_auth_events(batch, stored)
    out.write.format("noop").mode("overwrite").save()
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Only the stored table has partition columns to filter by.
    stored_scans = [ln for ln in plan.split("\n") if "FileScan" in ln and "PartitionFilters: []" not in ln]
    assert stored_scans and all("dynamicpruningexpression" in ln for ln in stored_scans)
    assert out.count() == 0
