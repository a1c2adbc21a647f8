"""Scanning addresses that try nearly the same paths, grouped by likely tool.

Addresses with exactly the same set of paths are one node from the start, since
a popular word list may be used by very many.  Of the different sets, those that
share a band of MinHash values are looked at: sorted by their other hashes, each
is compared with a few before it and with the first, so a large band costs no
more than its size.  Every comparison is then made exactly, on the paths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclog.operators.campaigns import connected_components
from seclog.session import shared_dir

BANDS = 12
ROWS_PER_BAND = 4
# How many sets before it in its band a set is compared with.
NEIGHBOURS = 3


def refused_paths(web: DataFrame, threshold: int = 5) -> DataFrame:
    """Distinct (ip, path) of refused requests (status 400 to 499), for addresses
    with more than ``threshold`` paths.  A path ends at the first ``?``."""
    pairs = (
        web.where(F.col("status").between(400, 499)).select("ip", F.substring_index("url", "?", 1).alias("path")).distinct()
    ).checkpoint()
    many = pairs.groupBy("ip").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > threshold)
    return pairs.join(many.select("ip"), "ip", "left_semi")


def _hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "path")


def _candidates(sets: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of sets that are near each other in some band."""

    def key(band: int) -> Column:
        first = band * ROWS_PER_BAND
        return F.xxhash64(*[f"m{i}" for i in range(first, first + ROWS_PER_BAND)])

    bands = F.array(*[F.struct(F.lit(b).alias("band"), key(b).alias("key")) for b in range(BANDS)])
    signature = F.array(*[f"m{i}" for i in range(BANDS * ROWS_PER_BAND)])
    banded = sets.select("tools", signature.alias("signature"), F.inline(bands))
    in_order = Window.partitionBy("band", "key").orderBy("signature", "tools")
    near = [F.lag("tools", k).over(in_order) for k in range(1, NEIGHBOURS + 1)]
    pairs = banded.select("tools", F.array(F.first("tools").over(in_order), *near).alias("others"))
    return pairs.select(F.col("tools").alias("a"), F.explode("others").alias("b")).where("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def shared_tooling(web: DataFrame, threshold: int = 5, percent: int = 80) -> DataFrame:
    """Groups of addresses linked by at least ``percent`` percent shared paths:
    ip, refused_paths, tool_group (smallest member) and group_size."""
    shared_dir(web.sparkSession)
    paths = refused_paths(web, threshold).checkpoint()
    # A set is known by its size, two sums of hashes and its smallest hashes.
    minima = [F.min(_hash(i)).alias(f"m{i}") for i in range(BANDS * ROWS_PER_BAND)]
    sums = [F.sum(_hash(-k).cast("decimal(20,0)")).cast("string") for k in (1, 2)]
    scanners = (
        paths.groupBy("ip")
        .agg(F.count(F.lit(1)).alias("n"), F.concat_ws("/", F.count(F.lit(1)), *sums).alias("tools"), *minima)
        .checkpoint()
    )
    hashes = [F.first(f"m{i}").alias(f"m{i}") for i in range(BANDS * ROWS_PER_BAND)]
    sets = scanners.groupBy("tools").agg(F.min("ip").alias("ip"), F.first("n").alias("n"), *hashes).checkpoint()
    pairs = _candidates(sets).checkpoint()
    # The paths of one member stand for the set.
    held = paths.join(sets.select("ip", "tools", "n"), "ip").select("tools", "path", "n").checkpoint()
    a = held.select(F.col("tools").alias("a"), "path", F.col("n").alias("n_a"))
    b = held.select(F.col("tools").alias("b"), "path", F.col("n").alias("n_b"))
    common = pairs.join(a, "a").join(b, ["b", "path"]).groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n"))
    either = F.col("n_a") + F.col("n_b") - F.col("n")
    alike = common.where(100 * F.col("n") >= percent * either)
    links = alike.select(F.concat_ws("|", "a", "b").alias("via"), F.array("a", "b").alias("both"))
    ends = links.select("via", F.explode("both").alias("tools")).join(sets.select("tools", "ip"), "tools")
    edges = scanners.select(F.col("ip").alias("node"), F.col("tools").alias("via")).union(
        ends.select(F.col("ip").alias("node"), "via")
    )
    groups = connected_components(scanners.select(F.col("ip").alias("node")), edges)
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).checkpoint()
    return (
        groups.join(sizes, "label")
        .join(scanners.select(F.col("ip").alias("node"), F.col("n").alias("refused_paths")), "node")
        .select(F.col("node").alias("ip"), "refused_paths", F.col("label").alias("tool_group"), "group_size")
    )
