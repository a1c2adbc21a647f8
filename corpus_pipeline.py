"""From raw documents to training tokens.

Each stage takes the documents its predecessor kept and returns them in the
same columns; the last returns token ids.  Stages are written to the shared
folder in between, so a lost executor never repeats more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm import line_dedup, mixing, quality, simhash, tokenizer
from seclog.llm.queries import rank_file
from seclog.session import job_dir
from seclog.sources.tables import read_table


def clean_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failing lines and reject documents of low quality."""
    return quality.clean_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one copy of every line that five or more documents share."""
    return line_dedup.drop_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target shares."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with their number and a digest of the
    bytes they decode to, which tells whether the text came through whole."""
    round_trip = tokenizer.round_trip(tokenizer.load_ranks(spark, rank_file()))
    tokens = docs.select("doc_id", "source", "lang", round_trip("text").alias("t"))
    return tokens.select(
        "doc_id",
        "source",
        "lang",
        "t.ids",
        F.size("t.ids").alias("n_tokens"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality rules", clean_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
