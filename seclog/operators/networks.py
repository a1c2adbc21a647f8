"""Judging addresses by the narrowest network around them with analyst labels.

Addresses become fixed-width bit strings, so the network of a given prefix
length is the start of that string.  In sorted order, the labelled address that
shares the longest prefix with another address is its neighbour on one side, so
two look-ups find the network, and no address is compared with all labels.
"""

import ipaddress

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from seclog import schemas as S
from seclog.operators.asof import with_largest_so_far
from seclog.session import shared_dir

# The widest networks that say something about an address.
WIDEST = {4: 16, 6: 32}
BENIGN, MALICIOUS = "benign", "malicious"


@pandas_udf(StringType())
def address_bits(texts: pd.Series) -> pd.Series:
    """The version (4 or 6) followed by all 32 or 128 bits; NULL for other text."""

    def bits(text: str | None) -> str | None:
        try:
            address = ipaddress.ip_address(text or "")
        except ValueError:
            return None
        if getattr(address, "scope_id", None):
            return None
        return f"{address.version}{int(address):0{address.max_prefixlen}b}"

    return texts.map(bits)


def _shared_bits(a: str, b: str) -> Column:
    """Length of the longest prefix, without the version, that two different
    addresses share; NULL if either is missing.

    Found by halving: if a prefix fits, so does every shorter one.
    """
    return F.expr(
        "aggregate(array(64, 32, 16, 8, 4, 2, 1), 1,"
        f" (n, step) -> if(left({a}, n + step) = left({b}, n + step) and n + step < length({a}), n + step, n)) - 1"
    )


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """(bits, verdict) of every labelled address, whatever its spelling."""
    return (
        verdicts.select(address_bits("ip").alias("bits"), "verdict", F.struct("labeled_at", "verdict_id").alias("newest"))
        .where("bits is not null")
        .groupBy("bits")
        .agg(F.max_by("verdict", "newest").alias("verdict"))
    )


def _narrowest_networks(labelled: DataFrame, addresses: DataFrame) -> DataFrame:
    """(bits, prefix_length) of every address that shares a prefix with a label."""
    version = F.left("bits", F.lit(1)).alias("version")
    rows = labelled.select(version, "bits", F.col("bits").alias("label")).union(
        addresses.select(version, "bits", F.lit(None).cast("string"))
    )
    below = with_largest_so_far(rows, "version", "bits", "label")
    # Swapping 0 and 1 turns the order round, which finds the neighbour above.
    swapped = [F.translate(c, "01", "10").alias(c) for c in ("bits", "label")]
    above = with_largest_so_far(rows.select("version", *swapped), "version", "bits", "label").select("version", *swapped)
    return (
        below.union(above)
        .join(labelled.select("bits"), "bits", "left_anti")
        .groupBy("bits")
        .agg(F.max(_shared_bits("bits", "label")).alias("prefix_length"))
        .where("prefix_length is not null")
    )


def verdict_by_network(verdicts: DataFrame, auth: DataFrame, web: DataFrame) -> DataFrame:
    """A verdict for every unlabelled address text seen in either log, from the
    labels in the longest prefix around it that holds any.

    Networks wider than /16 (IPv4) or /32 (IPv6) say nothing, so an address may
    have no row.  As many labels of one kind as of the other give a NULL verdict.
    """
    shared_dir(auth.sparkSession)
    labelled = latest_verdicts(verdicts).checkpoint()
    texts = auth.select(F.col("source_ip").alias("ip")).union(web.select("ip")).where(F.col("ip") != S.LOCAL_ADDRESS)
    seen = texts.distinct().select("ip", address_bits("ip").alias("bits")).where("bits is not null").checkpoint()
    widest = F.when(F.left("bits", F.lit(1)) == "4", WIDEST[4]).otherwise(WIDEST[6])
    network = F.left("bits", F.col("prefix_length") + 1).alias("network")
    judged = (
        _narrowest_networks(labelled, seen.select("bits").distinct())
        .where(F.col("prefix_length") >= widest)
        .select("bits", "prefix_length", network)
    )
    # A label counts in each network around it, 96 at most.
    lengths = F.explode(F.sequence(widest, F.length("bits") - 2)).alias("prefix_length")
    counts = (
        labelled.select("bits", "verdict", lengths)
        .groupBy(network)
        .agg(*[F.count_if(F.col("verdict") == v).alias(v) for v in (MALICIOUS, BENIGN)])
    )
    more = F.when(F.col(MALICIOUS) > F.col(BENIGN), MALICIOUS).when(F.col(MALICIOUS) < F.col(BENIGN), BENIGN)
    return (
        seen.join(judged, "bits")
        .join(counts, "network")
        .select("ip", F.col("prefix_length").cast("int").alias("prefix_length"), MALICIOUS, BENIGN, more.alias("verdict"))
    )
