"""Allow-list audit of password logins.

Works on login attempts found by ``parse.login_attempts`` and the current
employee directory (one row per username).  Failures are reduced to one row
per (address, user) before the directory lookup, so the lookup never sees
more rows than there are distinct pairs, and the per-address step uses
partial aggregation, which keeps a hot address from landing whole on one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators.asof import with_largest_so_far
from seclog.operators.detect import BRUTE_FORCE_THRESHOLD, sorted_join

RISK_CRITICAL = "CRITICAL - ANOMALOUS IP TARGETING EMPLOYEE ACCOUNT"
RISK_LOW = "LOW RISK - EMPLOYEE FAT-FINGER TYPO"
RISK_HIGH = "HIGH RISK - UNKNOWN SOURCE"

APPROVED = "APPROVED"
IP_MISMATCH = "IP_MISMATCH"
UNKNOWN = "UNKNOWN_USER"


def _failure_pairs(attempts: DataFrame) -> DataFrame:
    return (
        attempts.where(~F.col("success"))
        .groupBy("ip", "user")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def failures_by_ip(attempts: DataFrame) -> DataFrame:
    """Per address: failed attempts and the distinct users tried, joined by ', '."""
    return (
        _failure_pairs(attempts)
        .groupBy("ip")
        .agg(
            F.sum("n").alias("failed_count"),
            sorted_join(F.collect_list("user"), ", ").alias("users"),
        )
    )


def audit_failures(
    attempts: DataFrame,
    directory: DataFrame,
    threshold: int = BRUTE_FORCE_THRESHOLD,
    on_conflict: str = "critical",
) -> DataFrame:
    """Triage each address with failures against the allow-list.

    ``own``: some targeted employee is approved for this address; ``other``:
    some targeted employee is approved elsewhere.  Risk is CRITICAL when
    ``other`` holds (``on_conflict='low'`` lets ``own`` win instead), LOW when
    only ``own`` holds and HIGH otherwise.  ``brute_force`` is count >
    ``threshold`` unless the risk is LOW; ``ambiguous`` marks both holding.
    The count includes failures against non-employees.
    """
    return triage_pairs(_failure_pairs(attempts), directory, threshold, on_conflict)


def triage_pairs(
    pairs: DataFrame,
    directory: DataFrame,
    threshold: int = BRUTE_FORCE_THRESHOLD,
    on_conflict: str = "critical",
) -> DataFrame:
    """``audit_failures`` from failure counts per (ip, user) in column ``n``."""
    emp = directory.select(F.col("username").alias("user"), "approved_ip")
    looked_up = pairs.join(emp, "user", "left")
    is_emp = F.col("approved_ip").isNotNull()
    per_ip = looked_up.groupBy("ip").agg(
        F.sum("n").alias("failed_count"),
        sorted_join(F.collect_list("user"), ", ").alias("users"),
        F.bool_or(is_emp & (F.col("approved_ip") == F.col("ip"))).alias("own"),
        F.bool_or(is_emp & (F.col("approved_ip") != F.col("ip"))).alias("other"),
    )
    own, other = F.col("own"), F.col("other")
    if on_conflict == "low":
        risk = F.when(own, F.lit(RISK_LOW)).when(other, F.lit(RISK_CRITICAL)).otherwise(F.lit(RISK_HIGH))
    else:
        risk = F.when(other, F.lit(RISK_CRITICAL)).when(own, F.lit(RISK_LOW)).otherwise(F.lit(RISK_HIGH))
    return per_ip.select(
        "ip",
        "failed_count",
        "users",
        risk.alias("risk"),
        ((F.col("failed_count") > threshold) & (risk != F.lit(RISK_LOW))).alias("brute_force"),
        (own & other).alias("ambiguous"),
    )


def audit_successes(attempts: DataFrame, directory: DataFrame) -> DataFrame:
    """Label each successful login APPROVED, IP_MISMATCH or UNKNOWN_USER.

    Name and department are filled only for APPROVED.  Every success row is
    kept, repeated ones included.
    """
    emp = directory.select(
        F.col("username").alias("user"), "approved_ip", "employee_name", "department"
    )
    joined = attempts.where(F.col("success")).select("user", "ip").join(emp, "user", "left")
    approved = F.col("approved_ip").isNotNull() & (F.col("ip") == F.col("approved_ip"))
    status = (
        F.when(approved, F.lit(APPROVED))
        .when(F.col("approved_ip").isNotNull(), F.lit(IP_MISMATCH))
        .otherwise(F.lit(UNKNOWN))
    )
    return joined.select(
        "user",
        "ip",
        status.alias("status"),
        F.when(approved, F.col("employee_name")).alias("employee_name"),
        F.when(approved, F.col("department")).alias("department"),
    )


def audit_as_of(logins: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Label each login by the allow-list as it stood at that moment.

    ``logins`` has login_time, user and source_ip.  ``allow_list`` has the
    directory fields, ``submitted_at`` (NULL for entries that always held) and
    ``place``, which orders the listings: of those that held at the login, the
    user's last one counts.  A later listing never changes an earlier login.
    """
    listing = F.struct("place", "approved_ip", "employee_name", "department")
    listed = allow_list.select(
        F.col("username").alias("user"),
        # A listing submitted at the very moment of a login already holds.
        F.struct(F.col("submitted_at").alias("at"), F.lit(0).alias("turn")).alias("moment"),
        listing.alias("listing"),
        F.lit(None).cast("string").alias("source_ip"),
    )
    asked = logins.select(
        "user",
        F.struct(F.col("login_time").alias("at"), F.lit(1).alias("turn")).alias("moment"),
        F.lit(None).cast(listed.schema["listing"].dataType).alias("listing"),
        "source_ip",
    )
    held = with_largest_so_far(listed.unionByName(asked), "user", "moment", "listing").where("moment.turn = 1")
    approved = F.coalesce(F.col("listing.approved_ip") == F.col("source_ip"), F.lit(False))
    return held.select(
        F.col("moment.at").alias("login_time"),
        "user",
        "source_ip",
        F.when(approved, APPROVED).when(F.col("listing").isNull(), UNKNOWN).otherwise(IP_MISMATCH).alias("status"),
        F.when(approved, F.col("listing.employee_name")).alias("employee_name"),
        F.when(approved, F.col("listing.department")).alias("department"),
    )


def access_review(directory: DataFrame, stored: DataFrame) -> DataFrame:
    """How each allow-listed account really logs in.

    Counts logins from the approved address and from others, names the address
    used most (ties to the smallest) and the last login.  An account without
    logins has zero counts.  ``stored`` are stored auth events; copies of a
    login loaded twice count once.
    """
    logins = (
        stored.where(F.col("action") == S.SUCCESSFUL_LOGIN)
        .select(*S.AUTH_COLUMNS)
        .distinct()
        .groupBy(F.col("target_user").alias("username"), "source_ip")
        .agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last"))
    )
    approved = F.col("source_ip") == F.col("approved_ip")
    return (
        directory.select("username", "approved_ip")
        .join(logins, "username", "left")
        .groupBy("username", "approved_ip")
        .agg(
            F.coalesce(F.sum(F.when(approved, F.col("n"))), F.lit(0)).alias("approved_logins"),
            F.coalesce(F.sum(F.when(~approved, F.col("n"))), F.lit(0)).alias("other_logins"),
            F.count_if(~approved).alias("other_addresses"),
            F.min(F.when(F.col("n").isNotNull(), F.struct(-F.col("n"), "source_ip")))["source_ip"].alias("main_address"),
            F.max("last").alias("last_login"),
        )
    )
