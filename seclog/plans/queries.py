"""Every job as a function of (spark, data_dir).

``data_dir`` is a folder with the project's tables as ``<table>.parquet``:
raw lines (``web_lines``, ``auth_lines``), stored tables (``web_requests``,
``auth_events``), the allow-list (``directory_entries``,
``directory_requests``) and analyst labels (``ip_verdicts``).  Jobs that write
use a fresh folder under the session's shared checkpoint folder; the given
stored tables serve as the read-only base of a warehouse there, so appends
never touch the data folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators import audit, campaigns, chains, classifier, dedupe, detect, directory, lateral, networks, parse
from seclog.operators import profile, quantiles, reports, sessions, sweeps, templates, tooling
from seclog.operators.ids import next_ids
from seclog.plans import audit as audits
from seclog.plans import export, hunt, ingest, refresh
from seclog.session import job_dir, shared_dir
from seclog.sources import csvfiles, logs, tables
from seclog.sources.warehouse import Warehouse

YEAR = parse.DEFAULT_YEAR
WATCHED_IP = "203.0.113.77"


def _warehouse(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    base = {
        ingest.WEB_TABLE: tables.web_requests(spark, data_dir),
        ingest.AUTH_TABLE: tables.auth_events(spark, data_dir),
    }
    return Warehouse(spark, job_dir(spark, name), base)


def _auth_events_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.auth_events(tables.auth_lines(spark, data_dir), YEAR)


def _web_events_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.web_events(tables.web_lines(spark, data_dir))


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.login_attempts(parse.lenient_lines(tables.auth_lines(spark, data_dir).select("line")))


def _current_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.current_directory(directory.scan_directory(tables.directory_entries(spark, data_dir)))


# --- scans ------------------------------------------------------------------


def scan_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.scan_log_lines(tables.web_lines(spark, data_dir), tables.auth_lines(spark, data_dir))


def scan_log_lines_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.scan_lenient(tables.auth_lines(spark, data_dir))


def scan_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.scan_directory(tables.directory_entries(spark, data_dir))


def sql_over_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """An analyst's SQL over the registered views: events per day and table."""
    tables.register_views(spark, tables.web_requests(spark, data_dir), tables.auth_events(spark, data_dir))
    return spark.sql(
        """
        SELECT 'web_logs' AS table_name, event_date, count(*) AS events, count(DISTINCT ip) AS addresses
        FROM web_logs GROUP BY event_date
        UNION ALL
        SELECT 'auth_logs', event_date, count(*), count(DISTINCT source_ip)
        FROM auth_logs GROUP BY event_date
        """
    )


# --- parsing ----------------------------------------------------------------


def parse_web(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_web(tables.web_lines(spark, data_dir))


def clean_web(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.clean_web(parse.parse_web(tables.web_lines(spark, data_dir)))


def clean_web_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.clean_web(parse.parse_web(tables.web_lines(spark, data_dir)), to_utc=True)


def parse_syslog_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_syslog_header(tables.auth_lines(spark, data_dir), YEAR)


def parse_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_auth(parse.parse_syslog_header(tables.auth_lines(spark, data_dir), YEAR))


def clean_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    return _auth_events_from_lines(spark, data_dir)


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.validate_required(_auth_events_from_lines(spark, data_dir))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = parse.split_valid(_auth_events_from_lines(spark, data_dir))
    order = [F.col(c).asc_nulls_first() for c in S.AUTH_COLUMNS]
    return next_ids(valid, tables.auth_events(spark, data_dir), order_by=order)


def extract_login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attempts(spark, data_dir)


def filter_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.for_ip(_attempts(spark, data_dir), WATCHED_IP)


def unparsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw lines that ingestion would not store, and count them by reason."""
    path = f"{job_dir(spark, 'unparsed_lines')}/quarantined_lines"
    lines = parse.unparsed_lines(tables.web_lines(spark, data_dir), tables.auth_lines(spark, data_dir), YEAR)
    lines.write.parquet(path)
    return parse.count_by_reason(spark.read.parquet(path))


def dedupe_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.dedupe_raw_lines(tables.auth_lines(spark, data_dir))


# --- stored-table detections and reports -------------------------------------


def filter_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.with_action(tables.auth_events(spark, data_dir), S.FAILED_LOGIN)


def hunt_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.brute_force(tables.auth_events(spark, data_dir))


def hunt_compromise(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.compromise(tables.auth_events(spark, data_dir))


def hunt_traversal(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.traversal(tables.web_requests(spark, data_dir))


def report_web_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.web_attacks(tables.web_requests(spark, data_dir))


def report_traffic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_timeline(tables.web_requests(spark, data_dir))


def hunt_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_spikes(tables.web_requests(spark, data_dir))


def report_auth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.auth_stats(tables.auth_events(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_counts(tables.web_requests(spark, data_dir), tables.auth_events(spark, data_dir))


def traffic_spike_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spike_baseline(tables.web_requests(spark, data_dir))


def failure_spike_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failure_spike_baseline(tables.auth_events(spark, data_dir))


def password_spray(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.password_spray(tables.auth_events(spark, data_dir))


def approx_active_ips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_active_ips_by_hour(tables.web_requests(spark, data_dir))


def approx_distinct_targeted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_targeted_users(tables.auth_events(spark, data_dir))


def approx_top_failure_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_top_failure_ips(tables.auth_events(spark, data_dir))


def cross_log_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.cross_log_attackers(tables.auth_events(spark, data_dir), tables.web_requests(spark, data_dir))


def hunt_web_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.web_scanners(tables.web_requests(spark, data_dir))


def first_seen_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.first_seen_logins(_auth_events_from_lines(spark, data_dir), tables.auth_events(spark, data_dir))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_durations(tables.session_lines(spark, data_dir), YEAR)


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweeps.concurrent_sessions(session_durations(spark, data_dir))


def burst_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweeps.burst_brute_force(tables.auth_events(spark, data_dir))


def attack_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    web = parse.web_events(tables.web_lines(spark, data_dir), to_utc=True)
    return chains.attack_chains(_auth_events_from_lines(spark, data_dir), web)


def verdict_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.verdict_by_network(
        tables.ip_verdicts(spark, data_dir), tables.auth_events(spark, data_dir), tables.web_requests(spark, data_dir)
    )


def line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return templates.line_templates(tables.auth_lines(spark, data_dir), YEAR)


def lateral_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateral.lateral_movement(tables.auth_events(spark, data_dir))


def shared_tooling(spark: SparkSession, data_dir: str) -> DataFrame:
    return tooling.shared_tooling(tables.web_requests(spark, data_dir))


def response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the requests' hourly sketches and answer from those alone."""
    path = f"{job_dir(spark, 'response_sizes')}/hourly"
    quantiles.store_size_sketches(tables.web_requests(spark, data_dir), path)
    return quantiles.response_size_quantiles(spark, path)


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.access_review(_current_directory(spark, data_dir), tables.auth_events(spark, data_dir))


def compromised_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    current = directory.maintained_directory(
        tables.directory_entries(spark, data_dir), tables.directory_requests(spark, data_dir)
    )
    return detect.compromised_accounts(tables.auth_events(spark, data_dir), current)


def ip_threat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.ip_threat_summary(
        tables.auth_events(spark, data_dir), tables.web_requests(spark, data_dir), tables.ip_verdicts(spark, data_dir)
    )


def detection_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.detection_precision(tables.auth_events(spark, data_dir), tables.ip_verdicts(spark, data_dir))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.attack_campaigns(tables.auth_events(spark, data_dir))


def ip_verdict_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.ip_verdict_classifier(
        tables.auth_events(spark, data_dir), tables.web_requests(spark, data_dir), tables.ip_verdicts(spark, data_dir)
    )


def dedupe_auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.dedupe_stored(tables.auth_events(spark, data_dir))


def detect_compromise_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw lines once, keep the compact login events in the shared
    folder, and run the compromise detection on them."""
    shared_dir(spark)
    events = (
        _auth_events_from_lines(spark, data_dir)
        .where(F.col("timestamp").isNotNull() & F.col("action").isin(S.FAILED_LOGIN, S.SUCCESSFUL_LOGIN))
        .select("timestamp", "source_ip", "action", "target_user")
        .checkpoint(eager=True)
    )
    return detect.compromise(events)


# --- allow-list audit --------------------------------------------------------


def failures_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.failures_by_ip(_attempts(spark, data_dir))


def audit_failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_failures(_attempts(spark, data_dir), _current_directory(spark, data_dir))


def audit_successful_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_successes(_attempts(spark, data_dir), _current_directory(spark, data_dir))


def live_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.live_audit(tables.auth_lines(spark, data_dir), _current_directory(spark, data_dir))


def login_audit_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.login_audit_as_of(
        _auth_events_from_lines(spark, data_dir),
        tables.directory_entries(spark, data_dir),
        tables.directory_requests(spark, data_dir),
        f"{job_dir(spark, 'login_audit')}/allow_list",
    )


def directory_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current_directory(spark, data_dir)


def directory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.directory_history(
        tables.directory_entries(spark, data_dir), tables.directory_requests(spark, data_dir)
    )


def _stored_directory(entries: DataFrame, requests: DataFrame, out: str) -> DataFrame:
    """Store the directory with the accepted requests after its own rows; returns the added rows."""
    added = directory.add_employees(entries, requests).checkpoint()
    entries.select(*added.columns).write.parquet(f"{out}/directory_entries")
    added.write.mode("append").parquet(f"{out}/directory_entries")
    return added


def directory_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted submissions to a stored copy of the directory; list refusals."""
    entries = tables.directory_entries(spark, data_dir)
    requests = tables.directory_requests(spark, data_dir)
    out = job_dir(spark, "directory_add")
    added = _stored_directory(entries, requests, out)
    directory.refused_requests(requests).write.mode("overwrite").parquet(f"{out}/refused_requests")
    return added


def directory_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply accepted submissions and publish the current directory."""
    entries = tables.directory_entries(spark, data_dir)
    requests = tables.directory_requests(spark, data_dir)
    out = job_dir(spark, "directory_maintenance")
    _stored_directory(entries, requests, out)
    directory.refused_requests(requests).write.mode("overwrite").parquet(f"{out}/refused_requests")
    current = directory.maintained_directory(entries, requests)
    current.write.mode("overwrite").parquet(f"{out}/directory_current")
    return spark.read.parquet(f"{out}/directory_current")


# --- files and stored tables -------------------------------------------------


def sink_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{job_dir(spark, 'cleaned_auth_csv')}/cleaned_auth_logs"
    csvfiles.write_csv(_auth_events_from_lines(spark, data_dir), path)
    return csvfiles.read_csv(spark, path, S.AUTH_EVENTS)


def scan_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{job_dir(spark, 'cleaned_web_csv')}/cleaned_web_logs"
    csvfiles.write_csv(_web_events_from_lines(spark, data_dir), path)
    return csvfiles.read_csv(spark, path, S.WEB_EVENTS)


def sink_append_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "append_tables")
    return ingest.append_batches(wh, _web_events_from_lines(spark, data_dir), _auth_events_from_lines(spark, data_dir))


def sink_dashboard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "dashboards")
    export.export_dashboards(tables.web_requests(spark, data_dir), tables.auth_events(spark, data_dir), out)
    return export.read_back_lines(spark, out)


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "dashboards")
    return export.export_dashboards(tables.web_requests(spark, data_dir), tables.auth_events(spark, data_dir), out)


def ingest_web_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "ingest_web")
    return ingest.ingest_web_lines(wh, tables.web_lines(spark, data_dir)).appended


def ingest_auth_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "ingest_auth")
    return ingest.ingest_auth_lines(wh, tables.auth_lines(spark, data_dir), YEAR).appended


def merge_auth_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "merge_auth")
    return ingest.merge_auth_batch(wh, _auth_events_from_lines(spark, data_dir))


def merge_web_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "merge_web")
    return ingest.merge_web_batch(wh, _web_events_from_lines(spark, data_dir))


def threat_hunt_run(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "threat_hunt")
    return hunt.threat_hunt(tables.web_requests(spark, data_dir), tables.auth_events(spark, data_dir), out)


def hunt_new_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "new_findings")
    return hunt.hunt_new_findings(wh, tables.web_lines(spark, data_dir), tables.auth_lines(spark, data_dir), YEAR)


def blocklist_export(spark: SparkSession, data_dir: str) -> DataFrame:
    current = directory.maintained_directory(
        tables.directory_entries(spark, data_dir), tables.directory_requests(spark, data_dir)
    )
    return hunt.blocklist_export(
        tables.auth_events(spark, data_dir),
        tables.web_requests(spark, data_dir),
        current,
        tables.ip_verdicts(spark, data_dir),
        f"{job_dir(spark, 'blocklist')}/addresses",
    )


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "full_refresh")
    return refresh.full_refresh(
        spark, wh, tables.web_lines(spark, data_dir), tables.auth_lines(spark, data_dir), f"{wh.root}/outputs"
    )
