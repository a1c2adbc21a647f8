"""Consecutive row ids without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here each partition numbers its own rows, a tiny per-partition count table
(one row per partition, so its size is bounded by the partition count) gives
each partition its offset, and a broadcast join adds it.  The numbered rows
are checkpointed to the shared folder first, so both passes see the same rows
in the same order even if an executor is lost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from seclog.session import shared_dir


def with_consecutive_ids(
    df: DataFrame,
    start: Column | int,
    order_by: Sequence[Column | str] | None = None,
    id_col: str = "id",
    pinned: bool = False,
) -> DataFrame:
    """Add ids start+1, start+2, ... without gaps.

    With ``order_by`` the ids follow that order (a range partitioning plus a
    sort within partitions); without it they follow the input partitions.
    ``start`` may be a scalar column such as the largest stored id.
    ``pinned`` says the input is already materialized (read straight from a
    checkpoint with only narrow steps since), so it is not checkpointed again.
    """
    shared_dir(df.sparkSession)
    columns = df.columns
    if order_by:
        # Rows with equal sort keys are ordered by their input position, so a
        # group of equal keys (copies of one line) spreads over several range
        # partitions instead of landing in one task.
        order = [*order_by, "_id_input"]
        df = (
            df.withColumn("_id_input", F.monotonically_increasing_id())
            .repartitionByRange(*order)
            .sortWithinPartitions(*order)
        )
        pinned = False
    tagged = df.select(
        "*",
        F.spark_partition_id().alias("_id_part"),
        F.monotonically_increasing_id().alias("_id_pos"),
    )
    if not pinned:
        tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_id_part").agg(F.count(F.lit(1)).alias("_id_n"), F.min("_id_pos").alias("_id_first"))
    offsets = counts.select(
        "_id_part",
        "_id_first",
        (F.sum("_id_n").over(Window.orderBy("_id_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_id_before"),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_id_part").withColumn(
        id_col,
        (base + F.coalesce(F.col("_id_before"), F.lit(0)) + (F.col("_id_pos") - F.col("_id_first")) + 1).cast("bigint"),
    )
    return numbered.select(id_col, *columns)


def next_ids(batch: DataFrame, stored: DataFrame, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Number batch rows after the stored table's largest id (0 if empty)."""
    start = F.coalesce(stored.agg(F.max("id")).scalar(), F.lit(0)).cast("bigint")
    return with_consecutive_ids(batch, start, order_by)


def with_group_numbers(
    df: DataFrame,
    group: str,
    order_by: Sequence[Column | str],
    number_col: str = "number",
    size_col: str = "group_size",
) -> DataFrame:
    """Number rows 1, 2, ... within each ``group`` value, in ``order_by`` order.

    Unlike ``row_number()`` over a window partitioned by the group, one group
    does not have to fit in one task: rows are range partitioned on (group,
    order, input position), so a large group spans several partitions.  Each
    partition counts its rows per group; a window over those counts (one row
    per group and partition) gives every (partition, group) its offset.
    ``size_col`` holds the group's row count.
    """
    shared_dir(df.sparkSession)
    columns = df.columns
    order = [group, *order_by, "_id_input"]
    tagged = (
        df.withColumn("_id_input", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            "*",
            F.spark_partition_id().alias("_id_part"),
            F.monotonically_increasing_id().alias("_id_pos"),
        )
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_id_part", F.col(group).alias("_id_group")).agg(
        F.count(F.lit(1)).alias("_id_n"), F.min("_id_pos").alias("_id_first")
    )
    by_group = Window.partitionBy("_id_group")
    offsets = counts.select(
        "_id_part",
        "_id_group",
        "_id_first",
        F.coalesce(
            F.sum("_id_n").over(by_group.orderBy("_id_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_id_before"),
        F.sum("_id_n").over(by_group).alias("_id_total"),
    )
    joined = tagged.join(
        offsets,
        (tagged["_id_part"] == offsets["_id_part"]) & tagged[group].eqNullSafe(offsets["_id_group"]),
    )
    return joined.select(
        *[tagged[c] for c in columns],
        (F.col("_id_before") + (tagged["_id_pos"] - F.col("_id_first")) + 1).cast("bigint").alias(number_col),
        F.col("_id_total").cast("bigint").alias(size_col),
    )
