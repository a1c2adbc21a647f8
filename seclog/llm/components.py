"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b) that is not itself
    its component's smallest node; ``component`` is that smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    The number of links never grows, and a chain of n nodes takes about
    log(n) rounds.  Links with a null end are ignored.
    """
    shared_dir(links.sparkSession)

    def checked(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = df.distinct().checkpoint()
        return df, tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())

    stars, state = checked(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    )
    while state[0]:
        # Larger neighbours to the smallest.
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
        wide = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        wide = wide.checkpoint()
        # Smaller neighbours, and the node itself, to the smallest.
        least = wide.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
        moved = wide.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars, after = checked(moved.union(least.select("hi", F.col("m").alias("lo"))))
        if after == state:
            break
        state = after
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
