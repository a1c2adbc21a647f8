"""Accounts an intruder could have reached through shared login addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog import schemas as S
from seclog.operators.detect import BRUTE_FORCE_THRESHOLD, compromise, with_action
from seclog.session import shared_dir


def reachable(logins: DataFrame, starts: DataFrame) -> DataFrame:
    """(target_user, steps, origin) by breadth-first search from all ``starts``.

    ``logins`` has distinct (target_user, source_ip); two accounts are one step
    apart if they share an address.  A step goes from the newest accounts to
    their addresses and on to those addresses' accounts, so accounts are never
    paired.  Addresses are used once: all their accounts are reached then.
    """
    found = starts.select("target_user", F.lit(0).cast("bigint").alias("steps"), F.col("target_user").alias("origin"))
    found = newest = found.checkpoint()
    unused, step = logins, 0
    while not newest.isEmpty():
        step += 1
        # Checkpointed, so that an address or account with very many logins is split in the join.
        opened = unused.join(newest, "target_user").groupBy("source_ip").agg(F.min("origin").alias("origin")).checkpoint()
        reached = unused.join(opened, "source_ip").groupBy("target_user").agg(F.min("origin").alias("origin"))
        newest = (
            reached.join(found, "target_user", "left_anti")
            .select("target_user", F.lit(step).cast("bigint").alias("steps"), "origin")
            .checkpoint()
        )
        unused = unused.join(opened, "source_ip", "left_anti").checkpoint()
        found = found.union(newest).checkpoint()
    return found


def lateral_movement(auth: DataFrame, threshold: int = BRUTE_FORCE_THRESHOLD) -> DataFrame:
    """Accounts reachable from compromised ones, with the fewest steps and the
    smallest compromised account that many steps away.  A missing name is no account."""
    shared_dir(auth.sparkSession)
    named = F.col("target_user") != S.UNKNOWN_USER
    logins = with_action(auth, S.SUCCESSFUL_LOGIN).where(named).select("target_user", "source_ip").distinct().checkpoint()
    starts = compromise(auth, threshold).where(named).select("target_user").distinct()
    return reachable(logins, starts)
