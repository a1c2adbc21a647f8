"""Stream source, runner and batch-versioned result tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seclog.schemas import RAW_LINES
from seclog.sources.tables import read_or_none

BATCH = "batch_id"


# Session settings that every streaming job follows.
INTERVAL = "seclog.streaming.interval"
FILES_PER_BATCH = "seclog.streaming.filesPerBatch"


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Shipped raw lines as a stream, files taken in arrival order.

    A batch takes at most ``max_files_per_trigger`` files, by default what
    ``seclog.streaming.filesPerBatch`` says (1000), so a first run over a long
    history is many batches of bounded size.
    """
    files = max_files_per_trigger or int(spark.conf.get(FILES_PER_BATCH, "1000"))
    return spark.readStream.schema(RAW_LINES).option("maxFilesPerTrigger", files).parquet(landing_dir)


def run_stream(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Run a streaming job; its progress is checkpointed.

    It processes everything that has arrived, then stops.  With
    ``seclog.streaming.interval`` set (such as ``1 minute``) it goes on
    instead, one batch an interval, until the query is stopped.
    """
    interval = spark.conf.get(INTERVAL, None)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", checkpoint).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``.

    Only the partitions this batch writes are replaced, so a batch that is
    run again after a restart replaces its own earlier output and nothing
    else: the table holds every batch exactly once.
    """
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, *partition_by)
        .parquet(path)
    )


def read_batches(
    spark: SparkSession, path: str, before: int | None = None, schema: T.StructType | None = None
) -> DataFrame | None:
    """All batches written to ``path`` (only those before ``before`` if given).

    With no batch written yet this is None, or an empty table when ``schema``
    (the rows' schema without ``batch_id``) is given.
    """
    df = read_or_none(spark, path)
    if df is None:
        if schema is None:
            return None
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df


def latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from its latest batch (update-mode results)."""
    values = [c for c in df.columns if c not in keys and c != BATCH]
    pick = F.max_by(F.struct(*values), F.col(BATCH))
    return df.groupBy(*keys).agg(pick.alias("_v")).select(*keys, *[F.col("_v")[c].alias(c) for c in values])


# Update-mode results are folded into a snapshot every this many batches.
COMPACT_EVERY = 32
SNAPSHOTS = "_snapshots"


def snapshots_path(path: str) -> str:
    return path.rstrip("/") + SNAPSHOTS


def read_latest(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    before: int | None = None,
    schema: T.StructType | None = None,
    only: DataFrame | None = None,
) -> DataFrame | None:
    """Latest row per key over the batches before ``before`` (all if None).

    Starts from the newest snapshot taken before ``before`` and adds only the
    batches written after it; older batch folders are pruned from the scan.
    With ``only`` (a table of keys), other keys are dropped before the
    per-key reduction.
    """
    batches = read_batches(spark, path, before, schema)
    if batches is None:
        return None
    snaps = read_batches(spark, snapshots_path(path), before)
    if snaps is not None:
        point = snaps.agg(F.max(BATCH)).first()[0]
        if point is not None:
            batches = snaps.where(F.col(BATCH) == point).unionByName(batches.where(F.col(BATCH) > point))
    if only is not None:
        batches = batches.join(only, list(keys), "left_semi")
    return latest(batches, keys)


def compact(spark: SparkSession, path: str, keys: Sequence[str], batch_id: int) -> None:
    """Snapshot the latest row per key as of ``batch_id`` (inclusive).

    The snapshot is written as that batch's partition of the snapshot table,
    so taking it again after a restart replaces it with the same rows.  No
    batch is removed; readers simply start from the newest snapshot.
    """
    current = read_latest(spark, path, keys, before=batch_id + 1)
    if current is not None:
        write_batch(current, snapshots_path(path), batch_id)


def updates_sink(
    path: str, keys: Sequence[str] | None = None, compact_every: int | None = COMPACT_EVERY
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that stores each batch's updated aggregate rows.

    With ``keys``, every ``compact_every``-th batch also snapshots the result.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        if keys and compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, path, keys, batch_id)

    return sink
