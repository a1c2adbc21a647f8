"""Grouping brute-forcing addresses into campaigns.

Two addresses are linked when both failed logins against the same account.
Rather than pairing the addresses that share an account (which grows with the
square of a popular account's attackers), the links are kept as the
bipartite address-account graph and connected components are found by
minimum-label propagation with pointer jumping: each round sends labels
address -> account -> address, then replaces a label by its own label.  Each
round is a few joins and partial aggregations; labels are checkpointed to the
shared folder every round so lineage stays short and lost executors only
redo one round.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.operators.detect import BRUTE_FORCE_THRESHOLD, failure_pairs, failure_summary
from seclog.session import shared_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (smallest node id) of each node.

    ``nodes`` has ``node``; ``edges`` has ``node`` and ``via``, a hub that
    links every node it touches.  Runs until no label changes.
    """
    shared_dir(nodes.sparkSession)
    edges = edges.select("node", "via").dropDuplicates().checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        # Checkpointed, so that a hub or label with very many rows is split in the next join.
        hub = edges.join(labels, "node").groupBy("via").agg(F.min("label").alias("hub_label")).checkpoint()
        reached = edges.join(hub, "via").groupBy("node").agg(F.min("hub_label").alias("cand"))
        stepped = (
            labels.join(reached, "node", "left")
            .select("node", F.least("label", F.coalesce("cand", "label")).alias("label"))
            .checkpoint()
        )
        jump = stepped.select(F.col("node").alias("label"), F.col("label").alias("jumped"))
        new = (
            stepped.join(jump, "label", "left")
            .select("node", F.coalesce("jumped", "label").alias("label"))
            .checkpoint(eager=True)
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            return labels


def attack_campaigns(auth: DataFrame, threshold: int = BRUTE_FORCE_THRESHOLD) -> DataFrame:
    """Brute-forcing addresses with a campaign id (smallest member) and size."""
    shared_dir(auth.sparkSession)
    nodes = failure_summary(auth, threshold, users=False).select(F.col("source_ip").alias("node")).checkpoint()
    edges = (
        failure_pairs(auth)
        .where(F.col("target_user").isNotNull())
        .select(F.col("source_ip").alias("node"), F.col("target_user").alias("via"))
        .join(nodes, "node", "left_semi")
    )
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("campaign_size")).checkpoint()
    return labels.join(sizes, "label").select(
        F.col("node").alias("source_ip"), F.col("label").alias("campaign_id"), "campaign_size"
    )
