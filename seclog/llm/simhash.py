"""Near-duplicate documents by 64-bit SimHash fingerprints.

A document's fingerprint is the bitwise majority of its shingles' hashes;
fingerprints that differ in few bits belong together.

To find such pairs without comparing all, a fingerprint is cut into segments
and mapped to its number of set bits per segment.  The Manhattan distance of
two such maps is never more than the number of differing bits, so candidates
come from a range join in that coarser space: the segments form more blocks
than the distance allows to differ, hence near maps share whole blocks, the
grid cells of the join.  The more fingerprints there are, the more blocks a
cell spans, so that cells stay small.  Each candidate is then compared bit by
bit.
"""

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclog.llm.batches import hand_over_few_texts
from seclog.llm.components import connected_components
from seclog.llm.words import words
from seclog.session import shared_dir

SEED = 42
BITS = 64
MAX_SHARED_BLOCKS = 8
# How often two random fingerprints set equally many bits of a two-bit segment.
EQUAL_SEGMENT = 3 / 8
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle: int) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 without words."""
    found = words(text, lower=True)
    if not found:
        return 0
    grams = zip(*(found[i:] for i in range(shingle))) if len(found) > shingle else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams], dtype=np.uint64)
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash over word shingles (repeats count), words with A-Z lower-cased."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle) for t in texts], type=pa.int64())

    return prints(text)


def segment_counts(value: str) -> str:
    """SQL: the set bits of each two-bit segment, written as 00, 01 or 11.

    In this notation the Manhattan distance of two maps is the number of
    differing bits.
    """
    low = 0x5555555555555555
    both = f"({value} & shiftrightunsigned({value}, 1) & {low}L)"
    any_ = f"(({value} | shiftrightunsigned({value}, 1)) & {low}L)"
    return f"(shiftleft({both}, 1) | {any_})"


def shared_blocks(n_prints: int, max_bits: int) -> int:
    """How many whole blocks near maps are asked to share.

    More blocks mean more copies of each fingerprint but fewer chance meetings
    in its cells; this number makes the sum of both least.
    """

    def rows(shared: int) -> float:
        n = max_bits + shared
        return comb(n, shared) * (1 + n_prints * EQUAL_SEGMENT ** (BITS / 2 * shared / n))

    return min(range(1, MAX_SHARED_BLOCKS + 1), key=rows)


def _cells(max_bits: int, shared: int) -> list[int]:
    """Masks over the segment map: each leaves the blocks that one choice of
    differing blocks would not touch.  Near maps agree on at least one mask."""
    n = max_bits + shared
    edges = [2 * round(i * BITS / 2 / n) for i in range(n + 1)]
    blocks = [((1 << b) - 1) & ~((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(same) for same in combinations(blocks, shared)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def cell_mates(prints: DataFrame, max_bits: int, shared: int) -> DataFrame:
    """Pairs a < b of distinct ``fingerprint`` values that share a grid cell,
    each with its segment map; once for every cell they share."""
    masks = F.array(*[F.lit(m) for m in _cells(max_bits, shared)])
    points = prints.select("fingerprint", F.expr(segment_counts("fingerprint")).alias("counts"))
    cells = points.select("fingerprint", "counts", F.posexplode(masks).alias("grid", "mask")).select(
        "grid", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"), "counts", "fingerprint"
    )
    a, b = cells.alias("a"), cells.alias("b")
    return a.join(b, F.expr("a.grid = b.grid AND a.cell = b.cell AND a.fingerprint < b.fingerprint")).select(
        F.col("a.fingerprint").alias("a"),
        F.col("b.fingerprint").alias("b"),
        F.col("a.counts").alias("a_counts"),
        F.col("b.counts").alias("b_counts"),
    )


def near_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of the given distinct ``fingerprint`` values that differ in
    1 to ``max_bits`` bits, each once or more."""
    mates = cell_mates(prints, max_bits, shared_blocks(prints.count(), max_bits))
    near = f"bit_count(a_counts ^ b_counts) <= {max_bits} AND bit_count(a ^ b) <= {max_bits}"
    return mates.where(near).select("a", "b")


def _components(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    shared_dir(docs.sparkSession)
    hand_over_few_texts(docs.sparkSession)
    prints = docs.select(
        "doc_id", F.xxhash64("text").alias("text_id"), fingerprint(F.col("text"), shingle).alias("fingerprint")
    ).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    named = groups.where(F.col("first_doc").isNotNull())
    a_docs = named.select(F.col("fingerprint").alias("a"), F.col("first_doc").alias("a_doc"))
    b_docs = named.select(F.col("fingerprint").alias("b"), F.col("first_doc").alias("b_doc"))
    pairs = near_fingerprints(named, max_bits).join(a_docs, "a").join(b_docs, "b")
    merged = connected_components(pairs.select(F.col("a_doc").alias("a"), F.col("b_doc").alias("b")))
    # Checkpointed, so that a fingerprint with very many rows can be split in the join.
    components = (
        groups.join(merged, F.col("first_doc") == F.col("node"), "left")
        .select("fingerprint", F.coalesce("component", "first_doc").alias("component_id"))
        .checkpoint()
    )
    return prints.join(components, "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (signed 64-bit) and component_id per input row: the
    smallest doc_id reachable through fingerprints at most ``max_bits`` apart.

    Texts without words (null, empty, blank) all have fingerprint 0 and are
    linked like any other.  Rows with a null doc_id belong to the component of
    their fingerprint but have no name to give it: without a named row it is
    null.
    """
    return _components(docs, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each component, the one with the smallest doc_id, in the
    input's own columns.  Of rows that repeat that doc_id one stays."""
    first = _components(docs, shingle, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    unnamed = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    keepers = first.groupBy(F.col("component_id").alias("doc_id"), unnamed.alias("unnamed")).agg(
        F.min("text_id").alias("text_id")
    )
    key = F.struct("doc_id", F.xxhash64("text").alias("text_id"))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    kept = rows.join(keepers.select(F.struct("doc_id", "text_id").alias("key")).distinct(), "key", "left_semi")
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return kept.withColumn("copy", copy).where("copy = 1").select("row.*")
