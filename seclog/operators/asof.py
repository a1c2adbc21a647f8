"""Looking up the value that held at a moment, without one task per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclog.session import shared_dir


def with_largest_so_far(rows: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Replace ``value`` by its largest among the key's rows up to this one.

    Rows are taken in ``order``; those equal in it see each other or not, so
    make it tell them apart where that matters.  NULL values are passed over.

    Rows are range partitioned by (key, order, input position), so a key with
    very many rows spans several partitions.  Each partition works out its own
    largest values, and a table with one row per partition and key carries on
    what earlier partitions saw.
    """
    shared_dir(rows.sparkSession)
    by = [key, order, "_input"]
    dealt = (
        rows.withColumn("_input", F.monotonically_increasing_id())
        .repartitionByRange(*by)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    so_far = Window.partitionBy("_part", key).orderBy(order, "_input")
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        dealt.groupBy("_part", key)
        .agg(F.max(value).alias("_largest"))
        .select("_part", key, F.max("_largest").over(earlier).alias("_carried"))
        .where("_carried is not null")
    )
    here = dealt.withColumn(value, F.max(value).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    joined = here.join(carried, ["_part", key], "left")
    return joined.withColumn(value, F.greatest(value, "_carried")).select(*rows.columns)
