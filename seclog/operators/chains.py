"""Addresses that probe the web server, then fail SSH logins, then log in.

Finding the chains of an address means walking its events in order with a small
state machine: wait for a probe, then for a failure, then for a login.  Sorted
events are dealt by address and time, so a busy address spans several tasks.
No task knows what an earlier one left off waiting for, so each walks its events
three times, once from every state.  A second pass, over the ends of those walks
only, tells which of the three happened.
"""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seclog import schemas as S
from seclog.functions.rowstreams import read_rows, write_rows
from seclog.operators.detect import has_traversal_marker
from seclog.session import shared_dir

PROBE, FAILURE, LOGIN = range(3)  # What each state waits for.



def _schema(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


# One walk's chains in order; the last is unfinished and has ``waits_for``.  Times
# before the walk began are NULL.
_WALKS = _schema(
    task=T.IntegerType(),
    ip=T.StringType(),
    began_with=T.IntegerType(),
    number=T.LongType(),
    waits_for=T.IntegerType(),
    probe_time=T.TimestampNTZType(),
    failure_time=T.TimestampNTZType(),
    login_time=T.TimestampNTZType(),
    target_user=T.StringType(),
)
# Where each task really began, and what the address had open there.
_BEGINNINGS = _schema(
    task=T.IntegerType(),
    ip=T.StringType(),
    began_with=T.IntegerType(),
    chains_before=T.LongType(),
    open_probe=T.TimestampNTZType(),
    open_failure=T.TimestampNTZType(),
)


def chain_events(auth: DataFrame, web: DataFrame) -> DataFrame:
    """Distinct (ip, timestamp, kind, target_user) of addresses that probed.

    ``auth`` and ``web`` are cleaned events with UTC times.  A user is only kept
    for logins.
    """
    probes = (
        web.where(has_traversal_marker(F.col("url")) & F.col("timestamp").isNotNull())
        .select("ip", "timestamp", F.lit(PROBE).alias("kind"), F.lit(None).cast("string").alias("target_user"))
        .distinct()
        .checkpoint()
    )
    login = F.col("action") == S.SUCCESSFUL_LOGIN
    ssh = (
        auth.where((login | (F.col("action") == S.FAILED_LOGIN)) & F.col("timestamp").isNotNull())
        .select(
            F.col("source_ip").alias("ip"),
            "timestamp",
            F.when(login, LOGIN).otherwise(FAILURE).alias("kind"),
            F.when(login, F.col("target_user")).alias("target_user"),
        )
        .join(probes.select("ip").distinct(), "ip", "left_semi")
        .distinct()
    )
    return probes.union(ssh)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def chains() -> Iterator[tuple]:
        for (task, ip), events in groupby(read_rows(batches), key=lambda row: row[:2]):
            # Per beginning: what is waited for, chains so far, open probe and failure.
            walks = [[state, 0, None, None] for state in (PROBE, FAILURE, LOGIN)]
            for _, _, time, kind, user in events:
                for began_with, walk in enumerate(walks):
                    if kind != walk[0]:
                        continue
                    if kind == LOGIN:
                        yield task, ip, began_with, walk[1], None, walk[2], walk[3], time, user
                        walk[:] = PROBE, walk[1] + 1, None, None
                    else:
                        walk[0], walk[2 + kind] = kind + 1, time
            for began_with, (waits_for, number, probe, failure) in enumerate(walks):
                yield task, ip, began_with, number, waits_for, probe, failure, None, None

    yield from write_rows(chains(), _WALKS)


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def beginnings() -> Iterator[tuple]:
        for ip, ends in groupby(read_rows(batches), key=lambda row: row[1]):
            state, chains, probe, failure = PROBE, 0, None, None
            for task, walks in groupby(ends, key=lambda row: row[0]):
                yield task, ip, state, chains, probe, failure
                _, _, _, number, state, new_probe, new_failure = next(w for w in walks if w[2] == state)
                # Without a finished chain, what was open before still is.
                probe, failure = (new_probe, new_failure) if number else (new_probe or probe, new_failure or failure)
                chains += number

    yield from write_rows(beginnings(), _BEGINNINGS)


def attack_chains(auth: DataFrame, web: DataFrame) -> DataFrame:
    """Every complete chain: an address's first probe, its first failure after
    that and its first login after that; the next chain starts after the login.

    At equal times probes come first, then failures, then logins by user.
    """
    shared_dir(auth.sparkSession)
    order = ["ip", "timestamp", "kind", "target_user"]
    events = (
        chain_events(auth, web)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(F.spark_partition_id().alias("task"), *order)
    )
    walks = events.mapInArrow(_walk, _WALKS).checkpoint()
    ends = walks.where("waits_for is not null").drop("login_time", "target_user")
    beginnings = (
        ends.repartition("ip").sortWithinPartitions("ip", "task", "began_with").mapInArrow(_connect, _BEGINNINGS)
    )
    first = F.col("number") == 0
    return (
        walks.where("waits_for is null")
        .join(beginnings, ["task", "ip", "began_with"])
        .select(
            "ip",
            (F.col("chains_before") + F.col("number") + 1).alias("chain_no"),
            F.coalesce("probe_time", F.when(first, F.col("open_probe"))).alias("probe_time"),
            F.coalesce("failure_time", F.when(first, F.col("open_failure"))).alias("failure_time"),
            "login_time",
            "target_user",
        )
    )
