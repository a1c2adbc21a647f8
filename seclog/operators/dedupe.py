"""Removing copies: raw lines shipped twice, stored rows loaded twice, and
batch rows that the stored table already holds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.schemas import AUTH_COLUMNS, RAW_LINES, WEB_COLUMNS
from seclog.session import shared_dir


def dedupe_raw_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct shipped line (host, file, position, arrival, text)."""
    return lines.dropDuplicates(RAW_LINES.fieldNames())


def dedupe_stored(stored: DataFrame, content: Sequence[str] = AUTH_COLUMNS) -> DataFrame:
    """Keep the first-loaded (smallest id) row of each group of equal content.

    NULLs compare equal.  The other columns, such as the date of the event
    time, follow from the content, so grouping by them too changes no group
    and leaves one number to aggregate, which needs no sort.
    """
    others = [c for c in stored.columns if c not in content and c != "id"]
    return stored.groupBy(*content, *others).agg(F.min("id").alias("id")).select(stored.columns)


def new_content(batch: DataFrame, stored: DataFrame, content: Sequence[str]) -> DataFrame:
    """Distinct batch rows whose content the stored table does not hold yet.

    Both sides carry ``event_date`` (the date of the event time).  The stored
    rows are first limited to the dates the batch holds, by a semi-join on
    ``event_date``: on a stored table partitioned by date, dynamic partition
    pruning then reads only those dates.  The stored side is then reduced to
    distinct content (map-side), so content stored many times over cannot
    skew the join.  Content NULLs compare equal; a row without a date is
    never found stored.

    The distinct batch is checkpointed, as its dates and its rows are both
    needed and a batch is often raw text still to be parsed.
    """
    shared_dir(batch.sparkSession)
    keys = [*content, "event_date"]
    dated = batch.select(*content).dropDuplicates().withColumn("event_date", F.to_date("timestamp")).checkpoint()
    first = dated.agg(F.min("event_date")).first()[0]
    # Spark prunes the stored dates only by a side that has a filter of its own.
    dates = dated.where(F.col("event_date") >= F.lit(first)).select("event_date").distinct()
    held = stored.select(*keys).join(dates, "event_date", "left_semi").dropDuplicates()
    cond = [dated[c].eqNullSafe(held[c]) for c in content] + [dated["event_date"] == held["event_date"]]
    return dated.join(held, cond, "left_anti")


def new_auth_events(batch: DataFrame, stored: DataFrame) -> DataFrame:
    return new_content(batch, stored, AUTH_COLUMNS)


def new_web_requests(batch: DataFrame, stored: DataFrame) -> DataFrame:
    return new_content(batch, stored, WEB_COLUMNS)
