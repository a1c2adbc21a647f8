"""Detections over the stored auth and web tables.

Every detection aggregates before it joins, so a join side holds at most one
row per address and a hot address cannot fan out.  Join strategies are left
to adaptive execution.  It only splits a skewed partition when both join sides
come straight from a shuffle, so the aggregated side is checkpointed first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.functions.text import ascii_lower
from seclog.functions.timeparse import hour_start
from seclog.session import shared_dir

# Path-traversal and system-file markers looked for in request URLs.
TRAVERSAL_MARKERS = ("..", "/etc/", "/win.ini", "boot.ini")

BRUTE_FORCE_THRESHOLD = 5


def has_traversal_marker(url: Column, markers: Sequence[str] = TRAVERSAL_MARKERS) -> Column:
    """True when the URL contains a marker, ASCII letters compared without case.

    Nothing is decoded, so ``%2e%2e`` is no marker; non-ASCII characters are
    compared exactly.
    """
    folded = ascii_lower(url)
    cond = F.lit(False)
    for m in markers:
        cond = cond | folded.contains(m.lower())
    return cond


def sorted_join(values: Column, sep: str) -> Column:
    """Distinct values joined in code-point order; NULL when there are none."""
    arr = F.array_sort(values)
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def with_action(auth: DataFrame, action: str = S.FAILED_LOGIN) -> DataFrame:
    """Stored auth events of one action, compared exactly."""
    return auth.where(F.col("action") == F.lit(action))


def failure_summary(auth: DataFrame, threshold: int = BRUTE_FORCE_THRESHOLD, users: bool = True) -> DataFrame:
    """Per address with more than ``threshold`` failures: count, first, last, users.

    Every failed-login row counts, with no time window.  ``users`` adds the
    sorted distinct users joined by ``,``; callers that do not need the set
    leave it out so no per-address set is built.
    """
    aggs = [
        F.count(F.lit(1)).alias("failed_attempts"),
        F.min("timestamp").alias("attack_start"),
        F.max("timestamp").alias("attack_end"),
    ]
    if users:
        aggs.append(sorted_join(F.collect_set("target_user"), ",").alias("targeted_users"))
    return (
        with_action(auth, S.FAILED_LOGIN)
        .groupBy("source_ip")
        .agg(*aggs)
        .where(F.col("failed_attempts") > threshold)
    )


def brute_force_from_pairs(pairs: DataFrame, threshold: int = BRUTE_FORCE_THRESHOLD) -> DataFrame:
    """``brute_force`` from failure counts per (source_ip, target_user).

    ``pairs`` has columns n, first and last per pair, as an incremental job
    keeps them; the result is the same as from the events themselves.
    """
    return (
        pairs.groupBy("source_ip")
        .agg(
            F.sum("n").alias("failed_attempts"),
            F.min("first").alias("attack_start"),
            F.max("last").alias("attack_end"),
            sorted_join(F.collect_list("target_user"), ",").alias("targeted_users"),
        )
        .where(F.col("failed_attempts") > threshold)
    )


def failure_pairs(auth: DataFrame) -> DataFrame:
    """Failed logins counted per (source_ip, target_user), with first and last time."""
    return (
        with_action(auth, S.FAILED_LOGIN)
        .groupBy("source_ip", "target_user")
        .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )


def brute_force(auth: DataFrame, threshold: int = BRUTE_FORCE_THRESHOLD) -> DataFrame:
    """Addresses with more than ``threshold`` failed logins over all history.

    Failures are counted per (address, user) first, so each user of a very
    busy address reaches its final row once, not once from every task.
    """
    return brute_force_from_pairs(failure_pairs(auth), threshold).orderBy(F.desc("failed_attempts"), "source_ip")


def password_spray(
    auth: DataFrame, min_users: int = 10, max_per_user: int = 3, min_share: float = 0.8
) -> DataFrame:
    """Addresses whose failures spread over many accounts with few tries each.

    A spray stays under per-account lockouts, so a threshold on one account
    misses it.  Listed: addresses that failed against at least ``min_users``
    distinct (non-NULL) accounts, at least ``min_share`` of which were tried
    no more than ``max_per_user`` times.  Failures are counted per (address,
    account) first, so no per-address set is built.
    """
    pairs = failure_pairs(auth)
    named = F.col("target_user").isNotNull()
    per_ip = pairs.groupBy("source_ip").agg(
        F.sum("n").alias("failed_attempts"),
        F.count_if(named).alias("distinct_users"),
        F.count_if(named & (F.col("n") <= max_per_user)).alias("sprayed_users"),
        F.min("first").alias("first_attempt"),
        F.max("last").alias("last_attempt"),
    )
    return (
        per_ip.where(
            (F.col("distinct_users") >= min_users)
            & (F.col("sprayed_users") >= F.lit(min_share) * F.col("distinct_users"))
        )
        .select(
            "source_ip", "failed_attempts", "distinct_users", "sprayed_users", "first_attempt", "last_attempt"
        )
        .orderBy(F.desc("distinct_users"), "source_ip")
    )


def compromise(auth: DataFrame, threshold: int = BRUTE_FORCE_THRESHOLD) -> DataFrame:
    """Each brute-forcing address paired with every success from it at or
    after its first failure (no upper bound; the user need not be targeted)."""
    shared_dir(auth.sparkSession)
    # Checkpointed, so that an address with very many successes is split in the join.
    attackers = (
        failure_summary(auth, threshold, users=False)
        .select(
            "source_ip",
            F.col("failed_attempts").alias("failed_count"),
            F.col("attack_start").alias("first_fail"),
            F.col("attack_end").alias("last_fail"),
        )
        .checkpoint()
    )
    successes = with_action(auth, S.SUCCESSFUL_LOGIN).select(
        "source_ip", F.col("timestamp").alias("success_time"), "target_user"
    )
    return (
        attackers.join(successes, "source_ip")
        .where(F.col("success_time") >= F.col("first_fail"))
        .select("source_ip", "failed_count", "first_fail", "last_fail", "success_time", "target_user")
        .orderBy(F.desc("failed_count"), "source_ip", "first_fail", "last_fail", "success_time", "target_user")
    )


def traversal(web: DataFrame, markers: Sequence[str] = TRAVERSAL_MARKERS) -> DataFrame:
    """Stored web requests whose URL holds a traversal or system-file marker."""
    return (
        web.where(has_traversal_marker(F.col("url"), markers))
        .select(*S.WEB_COLUMNS)
        .orderBy("timestamp", "ip", "method", "url", "status", "bytes")
    )


def web_attacks(web: DataFrame) -> DataFrame:
    """Traversal requests in the dashboard's shape: renamed, without bytes."""
    cols = ["attacker_ip", "timestamp", "method", "requested_path", "http_status"]
    return (
        web.where(has_traversal_marker(F.col("url")))
        .select(
            F.col("ip").alias("attacker_ip"),
            "timestamp",
            "method",
            F.col("url").alias("requested_path"),
            F.col("status").alias("http_status"),
        )
        .orderBy("timestamp", *[c for c in cols if c != "timestamp"])
    )


def cross_log_attackers(auth: DataFrame, web: DataFrame, threshold: int = BRUTE_FORCE_THRESHOLD) -> DataFrame:
    """Addresses that both brute-forced SSH and probed for traversal paths."""
    ssh = failure_summary(auth, threshold, users=False)
    probes = (
        web.where(has_traversal_marker(F.col("url")))
        .groupBy(F.col("ip").alias("source_ip"))
        .agg(
            F.count(F.lit(1)).alias("traversal_requests"),
            F.min("timestamp").alias("probe_start"),
            F.max("timestamp").alias("probe_end"),
        )
    )
    return ssh.join(probes, "source_ip").select(
        F.col("source_ip").alias("ip"),
        "failed_attempts",
        "traversal_requests",
        F.least("attack_start", "probe_start").alias("first_seen"),
        F.greatest("attack_end", "probe_end").alias("last_seen"),
    )


def compromised_accounts(auth: DataFrame, directory: DataFrame, threshold: int = BRUTE_FORCE_THRESHOLD) -> DataFrame:
    """Employee accounts that logged in from a brute-forcing address after its
    attack began, one row per (account, address).

    ``directory`` is the current allow-list (one row per username).
    """
    pairs = (
        compromise(auth, threshold)
        .groupBy("target_user", "source_ip")
        .agg(
            F.min("success_time").alias("first_success"),
            F.max("success_time").alias("last_success"),
            F.count(F.lit(1)).alias("successes"),
        )
    )
    emp = directory.select(
        F.col("username").alias("target_user"), "employee_name", "department", "approved_ip"
    )
    return pairs.join(emp, "target_user").select(
        "target_user",
        "source_ip",
        "first_success",
        "last_success",
        "successes",
        "employee_name",
        "department",
        "approved_ip",
        (F.col("source_ip") == F.col("approved_ip")).alias("from_approved_ip"),
    )


def web_scanners(web: DataFrame, threshold: int = 5) -> DataFrame:
    """Addresses refused (status 400 to 499) on more than ``threshold`` distinct
    paths within one clock hour: a search for hidden content.

    A path is the url before its first ``?``.  Requests are first counted per
    path, so a busy scanner is added up from many tasks.
    """
    refused = F.col("status").between(400, 499)
    per_path = (
        web.where(F.col("timestamp").isNotNull())
        .groupBy(
            "ip",
            hour_start(F.col("timestamp")).alias("hour_bucket"),
            F.when(refused, F.substring_index("url", "?", 1)).alias("path"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(refused).alias("refused"))
    )
    hourly = per_path.groupBy("ip", "hour_bucket").agg(
        F.count("path").alias("refused_paths"),
        F.sum("refused").alias("refused_requests"),
        F.sum("n").alias("total_requests"),
    )
    return hourly.where(F.col("refused_paths") > threshold).orderBy(F.desc("refused_paths"), "ip", "hour_bucket")


def first_seen_logins(new_events: DataFrame, stored: DataFrame) -> DataFrame:
    """Successful logins from an address the account never used in the stored history.

    One row per new (account, address) with its first login, its number of
    logins and how many addresses the account was known to use.  Both sides
    are reduced to one row per pair before they meet.
    """
    pair = ["target_user", "source_ip"]
    new = (
        with_action(new_events, S.SUCCESSFUL_LOGIN)
        .where(F.col("timestamp").isNotNull())
        .groupBy(*pair)
        .agg(F.min("timestamp").alias("first_login"), F.count(F.lit(1)).alias("logins"))
    )
    known = (
        with_action(stored, S.SUCCESSFUL_LOGIN).where(F.col("target_user").isNotNull()).select(*pair).distinct()
    )
    addresses = known.groupBy("target_user").agg(F.count("source_ip").alias("known_addresses"))
    return (
        new.join(known, pair, "left_anti")
        .join(addresses, "target_user", "left")
        .select(*pair, "first_login", "logins", F.coalesce("known_addresses", F.lit(0)).alias("known_addresses"))
    )
