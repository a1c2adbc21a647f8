"""Drawing documents that resemble a target collection.

Words and runs of words are hashed into buckets.  A bucket's gain says how much
more common its features are in the target than in the corpus, and a document's
weight is the mean gain of its features.  Adding Gumbel noise to the weights and
taking the highest sums draws without replacement, likelier documents more
often.  The noise comes from each document's id, so a draw can be repeated.

Texts are split once, by the tokenizers library's pre-tokenizer: a plain regular
expression that returns words with their offsets, nothing trained.  What is
kept of a text is its list of bucket numbers, written to the shared folder.
"""

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Regex, pre_tokenizers

from seclog.llm.batches import hand_over_few_texts
from seclog.llm.words import lower_ascii
from seclog.operators.ids import with_consecutive_ids
from seclog.session import job_dir

# ASCII characters other than letters and digits stand between words.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
# A longer text is split in pieces, so its words never lie in memory all at once.
PIECE_CHARS = 100_000
REMEMBERED_FEATURES = 500_000


def word_spans(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[tuple[int, int]]:
    """Start and end of every word, in characters."""
    split = pre_tokenizers.Split(Regex(SEPARATOR + "+"), "removed")
    between = re.compile(SEPARATOR)
    start = 0
    while start < len(text):
        cut = between.search(text, start + piece_chars)
        end = cut.start() if cut else len(text)
        for _, (a, b) in split.pre_tokenize_str(text[start:end]):
            yield start + a, start + b
        start = end


class FeatureBuckets:
    """Bucket numbers of a text's features: all runs of 1 to ``longest`` words,
    each joined by single spaces."""

    def __init__(self, n_buckets: int, longest: int):
        self.n_buckets = n_buckets
        self.longest = longest
        self.known: dict[str, int] = {}

    def _bucket(self, feature: str) -> int:
        found = self.known.get(feature)
        if found is None:
            if len(self.known) >= REMEMBERED_FEATURES:
                self.known.clear()
            found = self.known[feature] = zlib.crc32(feature.encode()) % self.n_buckets
        return found

    def __call__(self, text: str) -> tuple[int, np.ndarray]:
        """Number of words, and the bucket of each feature."""
        n_words = 0
        window: list[str] = []
        buckets: list[int] = []
        for a, b in word_spans(text):
            n_words += 1
            window = [*window[1 - self.longest :], text[a:b]] if self.longest > 1 else [text[a:b]]
            buckets.extend(self._bucket(" ".join(window[k:])) for k in range(len(window)))
        return n_words, np.array(buckets, dtype=np.int32)


def feature_buckets(docs: DataFrame, n_buckets: int, longest: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns in ``keep``, n_words and ``buckets`` of every row of ``docs``."""
    hand_over_few_texts(docs.sparkSession)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = FeatureBuckets(n_buckets, longest)
        for batch in batches:
            found = [of(text) for text in batch.column("text").to_pylist()]
            counts = pa.array([n for n, _ in found], pa.int64())
            lists = pa.array([b for _, b in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), counts, lists], names=[*keep, "n_words", "buckets"])

    texts = docs.select(*keep, lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    types = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return texts.mapInArrow(split, f"{types}n_words bigint, buckets array<int>")


def bucket_counts(features: DataFrame, n_buckets: int) -> np.ndarray:
    """Features in each bucket; what reaches the driver is one number a bucket."""
    counts = np.zeros(n_buckets, dtype=np.int64)
    for bucket, n in features.select(F.explode("buckets").alias("b")).groupBy("b").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier a bucket is in the target, floored."""
    n, total, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = [
        float(t + 1) * float(total + n) / (float(s + 1) * float(wanted + n)) for s, t in zip(corpus.tolist(), target.tolist())
    ]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    n_buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Weight every document and draw ``percent`` percent of those with
    ``min_words`` words or more.

    Returns doc_id, n_features, weight, score and rank (1 for the first drawn,
    NULL if not drawn), one row per input row.  Equal scores go to the smaller
    doc_id.  A null or empty text has no features and weight 0; repeated rows
    are drawn one by one; a null doc_id counts as an empty one.  Empty tables
    are allowed on either side.  A text takes memory in proportion to its
    length, about five bytes a word beyond the text itself.
    """
    path = f"{job_dir(docs.sparkSession, 'resample')}/features"
    feature_buckets(docs, n_buckets, longest, ("doc_id",)).write.parquet(path)
    features = docs.sparkSession.read.parquet(path)
    wanted = bucket_counts(feature_buckets(target, n_buckets, longest), n_buckets)
    gains = bucket_gains(bucket_counts(features, n_buckets), wanted)

    @pandas_udf("bigint")
    def mean_gain(buckets: pd.Series) -> pd.Series:
        return pd.Series([int(gains[b].sum()) // len(b) if len(b) else 0 for b in buckets])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.left(F.sha2(key, 256), F.lit(8)), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    scored = features.select(
        "doc_id", F.size("buckets").cast("bigint").alias("n_features"), "n_words", mean_gain("buckets").alias("weight")
    ).withColumn("score", F.col("weight") + noise)
    # Scored rows are a few numbers each, and needed three times.
    scored = scored.checkpoint()
    long_enough = F.col("n_words") >= min_words
    drawn = percent * scored.where(long_enough).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = with_consecutive_ids(
        scored.where(long_enough).select(*columns), 0, [F.desc("score"), "doc_id", "weight", "n_features"], "rank"
    )
    place = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    others = scored.where(~long_enough).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    return ranked.select(*columns, place).unionByName(others)
