"""Spreading linked documents over shards of equal size, few links cut.

Documents start in a shard of their own hash and then follow their links.  In
each round, a group of linked documents votes for the shard that already holds
most of it and has room for all of it: a table of (link, shard) counts carries
the votes, so the work does not grow with the number of pairs in a group.  A
group larger than a shard is first cut into pieces that fill one.

Large groups go first and claim their room exactly, the largest first, whatever
else lies there; there are few of them, as each takes a good part of a shard.
Small ones then move in such numbers that no shard overflows.  Groups that found
no room are laid side by side into what is left, so only those at a shard's end
are cut.  At the end, documents without links fill the shards up to exactly
equal counts.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclog.operators.ids import with_consecutive_ids, with_group_numbers
from seclog.session import shared_dir

ROUNDS = 4
# A group claims its room exactly if this many of its size would overfill a shard.
LARGE = 16


def _by_shard(values: list[float], shard: Column | str) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), F.col(shard) if isinstance(shard, str) else shard)


def _shard_at(place: Column, room: list[int]) -> Column:
    """The shard of a place counted from 0 through the room of all shards."""
    return F.size(F.filter(F.array(*[F.lit(end) for end in accumulate(room)]), lambda end: end <= place))


def _coin(*seed: Column | str | int) -> Column:
    return F.pmod(F.xxhash64(*[F.lit(s) if isinstance(s, int) else s for s in seed]), F.lit(1 << 30)) / float(1 << 30)


def settle_groups(nodes: DataFrame, room: list[int], least: float) -> DataFrame:
    """(link, home) of the groups with ``least`` rows or more that find room.

    ``nodes`` has link and shard.  Each round, groups vote for a shard, and each
    shard takes in the largest groups that fit; the others vote again among the
    shards that still have room.  Takes what they need out of ``room``.  At most
    LARGE groups a shard are handled here, however many rows they have.
    """
    cells = nodes.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    sizes = cells.groupBy("link").agg(F.sum("n").alias("total")).where(F.col("total") >= least)
    votes = cells.join(sizes, "link").checkpoint()
    homes = votes.select("link", F.col("shard").alias("home")).limit(0)
    while True:
        # The emptiest shard is open to all; the fuller of equals is taken first.
        emptiest = max(range(len(room)), key=room.__getitem__)
        anywhere = votes.select("link", F.lit(emptiest).alias("shard"), F.lit(0).cast("bigint").alias("n"), "total").distinct()
        fitting = votes.unionByName(anywhere).where(F.col("total") <= _by_shard(room, "shard"))
        wish = F.max_by("shard", F.struct("n", -_by_shard(room, "shard"), -F.col("shard"))).alias("home")
        in_turn = Window.partitionBy("home").orderBy(F.desc("total"), "link")
        wishes = fitting.groupBy("link", "total").agg(wish).withColumn("filled", F.sum("total").over(in_turn))
        moved = wishes.where(F.col("filled") <= _by_shard(room, "home")).checkpoint()
        taken = dict(moved.groupBy("home").agg(F.sum("total")).collect())
        if not taken:
            return homes
        for shard, rows in taken.items():
            room[shard] -= rows
        homes = homes.union(moved.select("link", "home"))
        votes = votes.join(moved.select("link"), "link", "left_anti").checkpoint()


def gather_links(nodes: DataFrame, room: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Bring the rows (doc_id, link, shard) of each link together in one shard.

    A shard takes at most about ``room`` linked rows.  Where the groups fill
    nearly all of it, one group per shard may be cut.
    """
    linked = F.col("link").isNotNull()
    for turn in range(rounds):
        cells = nodes.where(linked).groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n")).checkpoint()
        load = dict(cells.groupBy("shard").agg(F.sum("n")).collect())
        left = [max(0, r - load.get(s, 0)) for s, r in enumerate(room)]
        sizes = cells.groupBy("link").agg(F.sum("n").alias("total"))
        ranked = cells.join(sizes, "link").withColumn("movers", F.col("total") - F.col("n"))
        order = F.struct("n", _by_shard(left, "shard"), -F.col("shard"))
        goals = ranked.where((F.col("movers") > 0) & (F.col("movers") <= _by_shard(left, "shard"))).groupBy("link")
        goals = goals.agg(F.max_by("shard", order).alias("goal"), F.max_by("movers", order).alias("movers")).checkpoint()
        demand = dict(goals.groupBy("goal").agg(F.sum("movers")).collect())
        if not demand:
            break
        # Where not all have room, half of it is dealt by chance, so that no shard overflows.
        chances = [1.0 if demand.get(s, 0) <= r else r / demand[s] / 2 for s, r in enumerate(left)]
        nodes = (
            nodes.join(goals, "link", "left")
            .withColumn("shard", F.when(_coin("link", turn) < _by_shard(chances, "goal"), F.col("goal")).otherwise(F.col("shard")))
            .drop("goal", "movers")
            .checkpoint()
        )
    split = nodes.where(linked).groupBy("link").agg((F.min("shard") < F.max("shard")).alias("split")).where("split")
    split = split.checkpoint()
    if split.isEmpty():
        return nodes
    nodes = nodes.join(split, "link", "left").checkpoint()
    whole = nodes.where("split is null").drop("split")
    load = dict(whole.where(linked).groupBy("shard").count().collect())
    left = [max(0, r - load.get(s, 0)) for s, r in enumerate(room)]
    laid = with_consecutive_ids(nodes.where("split").drop("split"), -1, ["link"], id_col="place")
    return whole.unionByName(laid.withColumn("shard", _shard_at(F.col("place"), left)).drop("place"))


def assign_shards(docs: DataFrame, link: Column, n_shards: int, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text), text_crc32, shard and slot per row.

    Rows with equal ``link`` values are linked; a null link links nothing.
    Shard counts differ by one at most, and slots number a shard's rows from 0
    without gaps.  A null text has size 0 and the checksum of an empty text.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        link.alias("link"),
        F.xxhash64("doc_id", text).alias("start"),
    ).checkpoint()
    total = rows.count()
    quotas = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    groups = rows.where("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    # A link and the number of its piece, which is 0 unless it outgrows a shard.
    quota = max(1, quotas[-1])
    rows = rows.join(groups.checkpoint(), "link", "left").checkpoint()
    outgrown = F.coalesce(F.col("rows") > quota, F.lit(False))
    pieces = with_group_numbers(rows.where(outgrown), "link", ["doc_id"])
    piece = F.floor((F.col("number") - 1) / quota)
    rows = (
        rows.where(~outgrown)
        .withColumn("piece", F.lit(0).cast("bigint"))
        .unionByName(pieces.withColumn("piece", piece).drop("number", "group_size"))
        .withColumn("link", F.when(F.col("rows") > 1, F.struct("link", "piece")))
        .drop("rows", "piece")
        .withColumn("shard", F.pmod("start", F.lit(n_shards)).cast("int"))
        .checkpoint()
    )
    room = list(quotas)
    homes = settle_groups(rows.where("link is not null"), room, quota / LARGE).checkpoint()
    # At most LARGE homes a shard.
    rows = rows.join(F.broadcast(homes), "link", "left").checkpoint()
    # Whoever lies where a large group has moved in starts anew in the room left.
    start = _shard_at(F.pmod("start", F.lit(max(1, sum(room)))), room)
    small = rows.where("home is null").withColumn("shard", start).drop("start", "home")
    large = rows.where("home is not null").withColumn("shard", F.col("home")).drop("start", "home")
    placed = gather_links(small, room, rounds).unionByName(large)

    # Linked rows come first, group by group, so what is over a quota is mostly free to go anywhere.
    placed = with_group_numbers(placed.withColumn("free", F.col("link").isNull()), "shard", ["free", "link", "doc_id"])
    placed = placed.drop("free", "link", "group_size").checkpoint()
    fits = F.col("number") <= _by_shard(quotas, "shard")
    held = dict(placed.groupBy("shard").count().collect())
    taken = [min(quotas[s], held.get(s, 0)) for s in range(n_shards)]
    gaps = [q - t for q, t in zip(quotas, taken)]
    before = [sum(gaps[:s]) for s in range(n_shards)]
    over = with_consecutive_ids(placed.where(~fits).drop("shard", "number"), -1, id_col="place")
    moved = over.withColumn("shard", _shard_at(F.col("place"), gaps)).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("place") - _by_shard(before, "shard") + _by_shard(taken, "shard")).alias("slot"),
    )
    stayed = placed.where(fits).select("doc_id", "size", "text_crc32", "shard", (F.col("number") - 1).alias("slot"))
    return stayed.unionByName(moved)
