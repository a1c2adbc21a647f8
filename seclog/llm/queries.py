"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir) and returns the operator's result over
the whole table, with digests in place of long texts and id lists.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm import (
    length_histogram,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    ngram_lm,
    quality,
    resampling,
    sharding,
    simhash,
    tokenizer,
    url_filter,
)
from seclog.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
N_SHARDS = 40
CONTEXT_LIMITS = (512, 1_024, 2_048, 4_096, 8_192, 32_768, 131_072)
# What a stored record takes besides its text.
RECORD_BYTES = 16

SITE_RULES = (
    url_filter.site_rule("org", "/", url_filter.ALLOW),
    url_filter.site_rule("example.org", "/es/", url_filter.BLOCK),
    url_filter.site_rule("example.org", "/en/1", url_filter.BLOCK),
    url_filter.site_rule("com", "/fr/", url_filter.ALLOW),
    url_filter.site_rule("com", "/de/", url_filter.BLOCK),
)
# Spam hosts, and pages that hold forms or files instead of text.
GENERAL_RULES = tuple(
    url_filter.general_rule(glob, url_filter.BLOCK)
    for glob in (
        "*casino*/**",
        "*pills*/**",
        "*porn*/**",
        "**/cart/**",
        "**/login*",
        "**/wp-admin/**",
        "**.exe",
        "**.zip",
    )
)


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The vocabulary's path, in the given folder or the one TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector id."""
    return neighbours.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url with its host, path, site rule and verdict."""
    judged = url_filter.judge_urls(read_table(spark, data_dir, "pages"), [*SITE_RULES, *GENERAL_RULES])
    site = F.col("rule").isin([r.name for r in SITE_RULES])
    return judged.select(
        "page_id",
        "host",
        "path",
        F.when(site, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~site, F.col("rule")).alias("general_rule"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal count, equal texts side by side."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(docs, F.xxhash64("text"), N_SHARDS).select(
        "doc_id",
        (F.col("size") + RECORD_BYTES).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_documents(read_table(spark, data_dir, "documents")).drop("clean_text")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every text, a tenth of them held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return ngram_lm.score_documents(read_table(spark, data_dir, "documents"), held_out)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with set source weights takes."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, those dropped as shared, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.apply_bitmaps(docs, line_dedup.shared_line_bitmaps(docs)).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every text's ids and of what they decode to."""
    ranks = tokenizer.load_ranks(spark, rank_file(tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", tokenizer.round_trip(ranks)("text").alias("t")).select(
        "doc_id",
        F.size("t.ids").cast("bigint").alias("n_tokens"),
        tokenizer.ids_digest(F.col("t.ids")).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_budgets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents and tokens at or beyond every encoded length and common context
    limit, and what a context limit of that length would leave."""
    count = tokenizer.token_count(tokenizer.load_ranks(spark, rank_file(tokenizer_dir)))
    docs = read_table(spark, data_dir, "documents")
    return length_histogram.context_totals(length_histogram.length_histogram(docs, count("text")), CONTEXT_LIMITS)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, with the places of the plain phrases."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
