"""Removing lines that many documents share, keeping one copy.

Only hashes travel: each long enough line becomes a hash with its document and
position.  The hashes are range partitioned and sorted by (hash, document from
the largest id down, position), so one pass over each partition meets the copy
to keep first and tells all later ones to go.

A line held by a large share of all documents would fill a task.  A sketch
names such hashes; they are partitioned by blocks of document ids too, and only
their few totals are joined to their copies afterwards.

The answer is a bitmap per document, not text: 64 lines to a word, and only
the words in which a line is dropped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclog.llm.words import BLANKS, lower_ascii
from seclog.session import shared_dir

WORD_BITS = 64
# Hashes of over one in so many lines are split by blocks of 2^12 document ids.
FREQUENT_SHARE = 1_000
SKETCH_ITEMS = 10_000
ID_BLOCK_BITS = 12
STRETCH = ("h1", "h2", "id_block")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _identity() -> list[Column]:
    """Documents are told apart by id and text, so rows that repeat an id with
    another text keep their own lines."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_id")]


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, text_id, position and a 128-bit hash of every line whose key (A-Z
    lower-cased, outer blanks stripped) has ``min_chars`` code points or more."""
    keys = F.transform(_lines(lower_ascii(F.col("text"))), lambda line: F.btrim(line, F.lit(BLANKS)))
    lines = F.transform(
        keys,
        lambda key, i: F.when(
            F.length(key) >= min_chars,
            F.struct(i.alias("position"), F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")),
        ),
    )
    held = docs.select(*_identity(), F.explode(F.array_compact(lines)).alias("line"))
    return held.select("doc_id", "text_id", "line.*")


def frequent_hashes(hashes: DataFrame) -> DataFrame:
    """h1 of the hashes that make up more than one in FREQUENT_SHARE lines, so
    never more than that many rows; ``frequent`` is true."""
    top = F.expr(f"approx_top_k(h1, {FREQUENT_SHARE}, {SKETCH_ITEMS})")
    found = hashes.agg(top.alias("top"), F.count("h1").alias("n")).select("n", F.explode("top").alias("top"))
    return found.where(F.col("top.count") * FREQUENT_SHARE > F.col("n")).select(
        F.col("top.item").alias("h1"), F.lit(True).alias("frequent")
    )


def first_copies(hashes: DataFrame) -> DataFrame:
    """The hashes with ``keeper``, the first document met in their stretch, and
    ``docs``, how many documents the stretch has.

    A stretch is all of a hash or, if it is ``frequent``, its part in one block
    of ids.  Its rows lie together in one sorted partition.
    """
    in_order = Window.partitionBy(*STRETCH).orderBy(F.desc("doc_id"))
    return (
        hashes.join(F.broadcast(frequent_hashes(hashes)), "h1", "left")
        .withColumn("frequent", F.col("frequent").isNotNull())
        .withColumn("id_block", F.when(F.col("frequent"), F.shiftright("doc_id", ID_BLOCK_BITS)))
        .repartitionByRange(*STRETCH)
        .sortWithinPartitions(*STRETCH, F.desc("doc_id"), "text_id", "position")
        .withColumn("keeper", F.first("doc_id").over(in_order))
        .withColumn("nth_doc", F.dense_rank().over(in_order))
        .withColumn("docs", F.max("nth_doc").over(Window.partitionBy(*STRETCH)))
    )


def shared_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines each document keeps: doc_id, text_id and ``words``, an array
    of (word, bits) in which bit i of word w is 1 if line 64 * w + i stays.

    A key found in ``min_docs`` documents or more loses all its lines except
    those in the largest doc_id that holds it.  Documents that keep every line
    have no row, and words that keep all their lines are left out.  A null
    doc_id counts as one document, smaller than any other.
    """
    shared_dir(docs.sparkSession)
    # Range partitioning reads its input twice, so the texts are hashed before.
    hashes = line_hashes(docs, min_chars).checkpoint()
    found = first_copies(hashes)
    later_copy = ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    found = found.where(F.col("frequent") | (later_copy & (F.col("docs") >= min_docs))).checkpoint()
    # The stretches of a frequent hash add up to one row, so these are few.
    whole = (
        found.where("frequent")
        .groupBy(*STRETCH)
        .agg(F.max("docs").alias("docs"), F.max("keeper").alias("keeper"))
        .groupBy("h1", "h2")
        .agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))
    )
    spread = found.where("frequent").drop("docs", "keeper").join(F.broadcast(whole), ["h1", "h2"])
    place = ["doc_id", "text_id", "position"]
    spread = spread.where(later_copy & (F.col("docs") >= min_docs)).select(*place)
    dropped = found.where("NOT frequent").select(*place).union(spread)
    bit = F.expr(f"shiftleft(1L, position % {WORD_BITS})")
    words = (
        dropped.withColumn("word", F.floor(F.col("position") / WORD_BITS).cast("int"))
        .groupBy("doc_id", "text_id", "word")
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    )
    return words.groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Each input row as a struct ``row``, with n_lines (before dropping),
    n_dropped and kept_text, the remaining lines joined by newlines.

    A null or empty text is one empty line, which stays.
    """
    # One entry per word up to the last that drops a line, to look bits up by place.
    dense = F.expr("transform(sequence(0, element_at(words, -1).word), w -> coalesce(by_word[w], -1L))")
    maps = bitmaps.withColumn("by_word", F.map_from_entries("words")).select(
        F.struct("doc_id", "text_id").alias("document"),
        dense.alias("bits"),
        F.expr(f"aggregate(words, 0L, (n, w) -> n + {WORD_BITS} - bit_count(w.bits))").alias("n_dropped"),
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(*_identity()).alias("id"))
    joined = rows.join(maps, F.col("id") == F.col("document"), "left").withColumn(
        "lines", _lines(F.col("row.text"))
    )
    stays = f"shiftright(coalesce(get(bits, i div {WORD_BITS}), -1L), i % {WORD_BITS}) & 1 = 1"
    kept = F.array_join(F.expr(f"filter(lines, (line, i) -> {stays})"), "\n")
    return joined.select(
        "row",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(F.col("bits").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(kept).alias("kept_text"),
    )


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The documents in their own columns without the lines they share with
    others; ``n_chars``, if there, is counted anew.  No document is removed."""
    rows = apply_bitmaps(docs, shared_line_bitmaps(docs, min_chars, min_docs))
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint")}
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
