"""Employee allow-list upkeep: reading, adding, versions and the current list.

A later entry for a username replaces earlier ones.  Order comes from the
entry number of the file rows and, for submitted additions, from their
request id; additions always follow the file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclog.functions.text import trim_ws
from seclog.operators.ids import with_group_numbers
from seclog.schemas import DIRECTORY_FIELDS


def _all_set(cols: list[Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


def scan_directory(entries: DataFrame) -> DataFrame:
    """Directory rows with all four fields present, each value trimmed.

    Rows with a NULL field are skipped; blank values stay empty strings.
    """
    return entries.where(_all_set([F.col(c) for c in DIRECTORY_FIELDS])).select(
        "entry_no", *[trim_ws(c).alias(c) for c in DIRECTORY_FIELDS]
    )


def current_directory(scanned: DataFrame, order_col: str = "entry_no") -> DataFrame:
    """One row per username (exact, case-sensitive): its last entry wins."""
    latest = F.max_by(F.struct(*DIRECTORY_FIELDS), F.col(order_col))
    return scanned.groupBy("username").agg(latest.alias("e")).select(
        *[F.col("e")[c].alias(c) for c in DIRECTORY_FIELDS]
    )


def review_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Submitted additions, trimmed, with ``accepted`` false for any blank field.

    Columns named in ``keep`` stay as they are.
    """
    trimmed = requests.select(
        "request_id", *keep, *[trim_ws(c).alias(c) for c in DIRECTORY_FIELDS]
    )
    ok = F.lit(True)
    for c in DIRECTORY_FIELDS:
        ok = ok & F.col(c).isNotNull() & (F.col(c) != "")
    return trimmed.withColumn("accepted", ok)


def accepted_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return review_requests(requests, keep).where("accepted").drop("accepted")


def refused_requests(requests: DataFrame) -> DataFrame:
    return review_requests(requests).where(~F.col("accepted")).drop("accepted")


def dated_listings(entries: DataFrame) -> DataFrame:
    """File entries as listings that always held, placed by entry number."""
    place = F.struct(F.lit(0).alias("part"), F.col("entry_no").alias("number"))
    always = F.lit(None).cast("timestamp_ntz").alias("submitted_at")
    return scan_directory(entries).select(place.alias("place"), always, *DIRECTORY_FIELDS)


def dated_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests as listings that hold from their submission on; they
    come after all file entries.  One without a time never holds."""
    place = F.struct(F.lit(1).alias("part"), F.col("request_id").alias("number"))
    accepted = accepted_requests(requests.where("submitted_at is not null"), keep=["submitted_at"])
    return accepted.select(place.alias("place"), "submitted_at", *DIRECTORY_FIELDS)


def add_employees(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Directory rows appended for accepted requests, with new entry numbers.

    Entry numbers continue after the largest existing one and follow the
    request ids, so they are unique and ordered without sorting the requests.
    """
    last_entry = F.coalesce(entries.agg(F.max("entry_no")).scalar(), F.lit(0))
    first_request = requests.agg(F.min("request_id")).scalar()
    return accepted_requests(requests).select(
        (last_entry + F.col("request_id") - first_request + 1).alias("entry_no"),
        *DIRECTORY_FIELDS,
    )


def _versions(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """File entries then accepted requests, with (source, rank, position) order."""
    from_file = scan_directory(entries).select(
        *DIRECTORY_FIELDS,
        F.lit("entry").alias("source"),
        F.struct(F.lit(0).alias("part"), F.col("entry_no").alias("pos")).alias("_order"),
    )
    from_requests = accepted_requests(requests).select(
        *DIRECTORY_FIELDS,
        F.lit("request").alias("source"),
        F.struct(F.lit(1).alias("part"), F.col("request_id").alias("pos")).alias("_order"),
    )
    return from_file.unionByName(from_requests)


def directory_history(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Every version of each username, numbered from 1, the last one current.

    Versions are numbered without a per-username window, so a username with
    very many versions is still spread over several tasks.
    """
    numbered = with_group_numbers(_versions(entries, requests), "username", ["_order"], "_version", "_versions")
    return numbered.select(
        "username",
        F.col("_version").cast("int").alias("version"),
        "approved_ip",
        "employee_name",
        "department",
        "source",
        (F.col("_version") == F.col("_versions")).alias("is_current"),
    )


def maintained_directory(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Current directory after applying accepted requests: one row per username."""
    return current_directory(_versions(entries, requests), order_col="_order")
