"""Mixing sources to target shares by whole documents.

A source that should give 1.4 times its words wants 1.4 copies of each of its
documents.  The whole copies are certain; the fractions are rounded in pairs:
one document hands expected words to the other until either fraction becomes
0 or 1 (pivotal rounding).  The source's expected words never change, so they
are met up to one document, and every document keeps its own expected copies.

Documents are paired in blocks; each block leaves at most one open fraction
and a few small documents, and these are paired again in blocks, level by level,
until one block is left for each source.  A large document that stays open to
the end is rounded, and what that adds or takes is made up by other documents.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclog.llm.words import word_count
from seclog.operators.ids import with_consecutive_ids
from seclog.session import shared_dir

BLOCK_DOCS = 4_096
MAX_REPEATS = 3
SEED = 20_240


def share_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target`` in words to (source, source_size, weight).

    The total of all sizes is shared by weight, at most ``max_repeats`` times a
    source's size, with the excess shared among the others until none is above.
    Only sums over all sources come to the driver.
    """
    most, share = max_repeats * F.col("source_size"), 0.0
    while True:
        # Words for each unit of weight; sources it would overfill are full.
        full = F.lit(share) * F.col("weight") > most
        total, taken, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        reached = (total - taken) / weight if weight else share
        if reached == share:
            return sources.withColumn("target", F.when(full, most).otherwise(F.lit(share) * F.col("weight")).cast("double"))
        share = reached


def round_in_pairs(sizes: list[int], shares: list[float], draws: list[float]) -> tuple[list[int], int | None, float]:
    """Round each share to 0 or 1, keeping the sum of size * share.

    Returns the rounded shares, and the place and share of the one document
    that may be left open.  ``draws`` are uniform random numbers.
    """
    rounded = [0] * len(sizes)
    held, p = None, 0.0
    for i, (size, q, draw) in enumerate(zip(sizes, shares, draws)):
        if held is None:
            held, p = i, q
        else:
            a = sizes[held]
            to_held = min((1 - p) * a, q * size)
            to_new = min(p * a, (1 - q) * size)
            gains = draw * (to_held + to_new) < to_new
            moved = to_held if gains else -to_new
            p, q = p + moved / a, q - moved / size
            if min(p, 1 - p) <= min(q, 1 - q):
                rounded[held] = round(p)
                held, p = i, q
            else:
                rounded[i] = round(q)
        if min(p, 1 - p) < 1e-12:
            rounded[held] = round(p)
            held = None
    return rounded, held, p


def even_out(sizes: np.ndarray, rounded: np.ndarray, excess: float) -> None:
    """Change as few roundings as bring the taken words nearest to the target.

    Each step changes the one or two documents that leave the least of
    ``excess``, until no change helps.
    """
    while len(sizes):
        change = np.where(rounded == 1, -sizes, sizes)
        order = np.argsort(change, kind="stable")
        ordered = change[order]
        # The best partner of each document is next to the sum it lacks.
        at = np.searchsorted(ordered, -excess - change)
        partners = np.stack([order[np.clip(at + k, 0, len(order) - 1)] for k in (-1, 0)])
        alone = np.abs(excess + change)
        paired = np.where(partners == np.arange(len(sizes)), np.inf, np.abs(excess + change + change[partners]))
        best = min(alone.min(), paired.min())
        if best >= abs(excess) - 1e-6:
            return
        if alone.min() <= best:
            chosen = [int(alone.argmin())]
        else:
            side, first = np.unravel_index(paired.argmin(), paired.shape)
            chosen = [int(first), int(partners[side, first])]
        excess += change[chosen].sum()
        rounded[chosen] = 1 - rounded[chosen]


def _round_block(spare: int):
    """Rounds one block, all but its ``spare`` smallest documents, which stay
    open for the next level; the last block leaves none."""

    def round_block(rows: pa.Table) -> pa.Table:
        # Large documents first, so that many smaller ones even out their shares.
        ascending = [(c, "ascending") for c in ("draw", "doc_id", "text_id")]
        rows = rows.sort_by([("size", "descending"), *ascending])
        last = rows["last"][0].as_py()
        sizes, shares = rows["size"].to_pylist(), rows["share"].to_pylist()
        now = len(sizes) if last else max(0, len(sizes) - spare)
        extra: list[int | None]
        extra, held, share = round_in_pairs(sizes[:now], shares[:now], rows["draw"].to_pylist()[:now])
        if held is not None:
            shares[held] = share
            extra[held] = round(share) if last else None
            if last:
                rounded = np.array(extra)
                even_out(np.array(sizes), rounded, (extra[held] - share) * sizes[held])
                extra = rounded.tolist()
        extra += [None] * (len(sizes) - now)
        rows = rows.set_column(rows.column_names.index("share"), "share", pa.array(shares, pa.float64()))
        return rows.append_column("extra", pa.array(extra, pa.int64()))

    return round_block


def plan_mix(
    docs: DataFrame, weight_cycle: tuple[float, ...] = (5, 2, 1), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """doc_id, text_id (a hash of the text), source, size in words,
    source_size, target (its source's, in words) and copies, per input row.

    Sources take the weights in turn by code point order, null last; together
    they give as many words as there are.  Documents without words (null or
    empty texts) are never copied.  The same rows give the same mix whatever
    their partitions.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id", F.xxhash64("text").alias("text_id"), "source", word_count(F.col("text")).alias("size")
    ).checkpoint()
    found = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n"))
    numbered = with_consecutive_ids(found, -1, [F.col("source").asc_nulls_last()], "number")
    weights = F.array(*[F.lit(float(w)) for w in weight_cycle])
    numbered = numbered.withColumn("weight", F.get(weights, F.col("number") % len(weight_cycle)))
    sources = share_targets(numbered.checkpoint()).select(
        F.col("source").alias("name"),
        "source_size",
        "target",
        F.greatest(F.ceil(F.col("n") / block_docs), F.lit(1)).alias("blocks"),
    )
    draw = F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "text_id"), F.lit(1 << 40)) / float(1 << 40)
    rate = F.when(F.col("size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MAX_REPEATS))))
    rows = (
        sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("rate", F.coalesce(rate, F.lit(0.0)))
        .withColumn("whole", F.floor("rate"))
        .withColumn("share", F.col("rate") - F.col("whole"))
        .withColumn("draw", draw)
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "text_id"), "blocks"))
        .drop("name", "rate")
    )
    done = [rows.where("share = 0").withColumn("extra", F.lit(0).cast("bigint"))]
    still_open = rows.where("share > 0")
    most = sources.agg(F.max("blocks")).first()[0] or 0
    # Open documents that a block hands on, and so the blocks that fit into one.
    spare = block_docs // 512
    merged = max(2, block_docs // (spare + 1))
    while most:
        still_open = still_open.withColumn("last", F.col("blocks") == 1)
        paired = still_open.groupBy("source", "block").applyInArrow(
            _round_block(spare), still_open.withColumn("extra", F.lit(None).cast("bigint")).schema
        )
        paired = paired.checkpoint()
        done.append(paired.where("extra is not null").drop("last"))
        still_open = (
            paired.where("extra is null")
            .drop("extra")
            .withColumn("block", F.floor(F.col("block") / merged))
            .withColumn("blocks", F.ceil(F.col("blocks") / merged))
        )
        most = math.ceil(most / merged) if most > 1 else 0
    mixed = done[0]
    for part in done[1:]:
        mixed = mixed.unionByName(part)
    copies = (F.col("whole") + F.col("extra")).alias("copies")
    return mixed.select("doc_id", "text_id", "source", "size", "source_size", "target", copies)


def mix_documents(docs: DataFrame, weight_cycle: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """The mix itself: every document as often as planned, in the input's own
    columns.  Rows that repeat a document share its copies."""
    plan = plan_mix(docs, weight_cycle).groupBy(F.struct("doc_id", "text_id").alias("key"))
    copies = plan.agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    key = F.struct("doc_id", F.xxhash64("text").alias("text_id"))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    one_each = rows.join(copies, "key").withColumn("copy", copy).where("copy = 1")
    return one_each.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
