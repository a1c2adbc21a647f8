"""Exact token budgets for every context limit, from one length histogram.

Documents are first reduced to one row per encoded length.  Sums over the
longer lengths then answer, for any limit, how many documents reach it, how
many tokens they hold and how many tokens remain if every document is cut
there.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclog.session import shared_dir

# Lengths are summed in spans of this many, then the spans among themselves,
# so no task has to hold the histogram of a corpus with very long documents.
SPAN = 4096


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """One row per distinct length: n_tokens and docs."""
    return docs.select(length.cast("bigint").alias("n_tokens")).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("docs"))


def context_totals(histogram: DataFrame, limits: Sequence[int] = ()) -> DataFrame:
    """For each length L in the histogram and each context limit L in ``limits``,
    whether or not a document has that length, ordered by nothing in particular:

    docs: documents of exactly L tokens;
    docs_at_least, tokens_at_least: documents of L tokens or more, their tokens;
    truncated_tokens: tokens left when every document is cut at L;
    quantile: share of all documents with at most L tokens.

    A length of null counts as 0.  An empty histogram gives no rows.
    """
    sizes = histogram.select(F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), "docs")
    if limits:
        asked = F.explode(F.array(*[F.lit(limit).cast("bigint") for limit in limits]))
        sizes = sizes.union(histogram.sparkSession.range(1).select(asked, F.lit(0).cast("bigint")))
    sizes = sizes.withColumn("span", F.floor(F.col("n_tokens") / SPAN))
    # Both sides of the join below read it; without a checkpoint every text would be encoded twice.
    shared_dir(histogram.sparkSession)
    sizes = sizes.groupBy("span", "n_tokens").agg(F.sum("docs").alias("docs")).checkpoint()
    tokens = F.col("n_tokens") * F.col("docs")
    spans = sizes.groupBy("span").agg(F.sum("docs").alias("span_docs"), F.sum(tokens).alias("span_tokens"))
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spans = spans.select(
        "span",
        F.coalesce(F.sum("span_docs").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("span_tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("span_docs").over(everything).alias("all_docs"),
        F.sum("span_tokens").over(everything).alias("all_tokens"),
    )
    here = Window.partitionBy("span").orderBy(F.desc("n_tokens"))
    suffix = sizes.join(spans, "span").select(
        "n_tokens",
        "docs",
        "all_docs",
        "all_tokens",
        (F.sum("docs").over(here) + F.col("later_docs")).alias("docs_at_least"),
        (F.sum(tokens).over(here) + F.col("later_tokens")).alias("tokens_at_least"),
    )
    shorter = F.col("all_tokens") - F.col("tokens_at_least")
    return suffix.where("all_docs > 0").select(
        "n_tokens",
        "docs",
        "docs_at_least",
        "tokens_at_least",
        (shorter + F.col("docs_at_least") * F.col("n_tokens")).alias("truncated_tokens"),
        ((F.col("all_docs") - F.col("docs_at_least") + F.col("docs")) / F.col("all_docs")).alias("quantile"),
    )
