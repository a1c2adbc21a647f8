"""Scoring texts with a bigram model learned from the corpus itself.

The model is an automaton.  Its states are words; a state has an arc for each
word seen after it in training and a failure arc for all others, which costs
the smoothing weight and falls back to the word's own frequency.  A text is
read once from left to right, carrying the state and adding up log10
probabilities.

Corpus counts have no size bound, so no task ever holds them all.  Texts are
packed into blocks of bounded size; each block lists the words and bigrams it
needs with its own training counts, those lists are added up by ranges of
their hashes, and every block gets back the totals of just its own part of the
automaton.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclog.llm.batches import hand_over_few_texts
from seclog.llm.words import words
from seclog.session import job_dir

BLOCK_BYTES = 4 << 20
RANGE_TOKENS = 1 << 21
# Words are told apart by 64-bit hashes.  The end of a text is a token of its
# own and also the state in which the next text starts.
END = b" "
ADDED = 0.1
# How many training tokens the fallback distribution counts for in each state.
STRENGTH = 50.0

_BLOCK = pa.schema(
    [
        ("block", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("held_out", pa.list_(pa.bool_())),
        ("n_tokens", pa.int64()),
        ("train_tokens", pa.int64()),
        ("tokens", pa.binary()),
        ("vocabulary", pa.binary()),
    ]
)
_BLOCK_SQL = (
    "block bigint, doc_ids array<bigint>, held_out array<boolean>, n_tokens bigint, train_tokens bigint,"
    " tokens binary, vocabulary binary"
)


def pack(values: np.ndarray) -> bytes:
    """The bytes of all values, first bytes first: high bytes are mostly equal
    and so compress well when Spark shuffles or writes them."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(raw: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(raw, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack (doc_id, held_out, text) rows into blocks of word numbers."""
    task = TaskContext.get().partitionId() << 32
    index, ids, held, tokens, trained, size, made = {END: 0}, [], [], [], 0, 0, 0

    def block() -> pa.RecordBatch:
        flat = np.concatenate(tokens)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in index], dtype=np.uint64)
        row = [task + made, ids, held, len(flat), trained, pack(flat), pack(hashes)]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCK)], schema=_BLOCK)

    for batch in batches:
        for doc_id, out, text in zip(*batch.columns):
            text = text.as_py()
            found = words(text, lower=True)
            known = [index.setdefault(w, len(index)) for w in found]
            ids.append(doc_id.as_py())
            held.append(out.as_py())
            tokens.append(np.array([*known, 0], dtype=np.uint32))
            trained += 0 if held[-1] else len(known) + 1
            size += len(text or "")
            if size >= BLOCK_BYTES:
                yield block()
                index, ids, held, tokens, trained, size, made = {END: 0}, [], [], [], 0, 0, made + 1
    if ids:
        yield block()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class BlockAutomaton:
    """One block's words, arcs and texts."""

    def __init__(self, block: dict):
        self.tokens = unpack(block["tokens"], np.uint32)
        hashes = unpack(block["vocabulary"], np.uint64)
        ends = np.flatnonzero(self.tokens == 0)
        self.first = np.concatenate([[0], ends[:-1] + 1])
        self.lengths = np.diff(np.concatenate([[-1], ends]))
        states = np.concatenate([[0], self.tokens[:-1]]).astype(np.uint64)
        arcs, self.steps = np.unique(states << np.uint64(32) | self.tokens, return_inverse=True)
        self.state, self.word = arcs >> np.uint64(32), arcs & np.uint64(0xFFFFFFFF)
        # The lowest bit tells words from bigrams.
        bigrams = _mixed(_mixed(hashes[self.state]) + hashes[self.word]) & ~np.uint64(1)
        keys = np.concatenate([_mixed(hashes) | np.uint64(1), bigrams])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.train = np.repeat(~np.array(block["held_out"], dtype=bool), self.lengths)
        self.n_words = len(hashes)

    def training_counts(self) -> np.ndarray:
        counts = np.concatenate(
            [
                np.bincount(self.tokens[self.train], minlength=self.n_words),
                np.bincount(self.steps[self.train], minlength=len(self.state)),
            ]
        )
        return counts[self.order].astype(np.uint32)

    def score(self, totals: np.ndarray, n_train: int, n_distinct: int, strength: float) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, the frequency score and the model's.

        ``totals`` are the corpus counts of ``keys``.
        """
        counts = np.empty(len(totals))
        counts[self.order] = totals
        seen, followed = counts[: self.n_words], counts[self.n_words :]
        frequency = (seen + ADDED) / (n_train + ADDED * (n_distinct + 1))
        # A word's count is also how often anything followed it.
        fallback = strength / (seen[self.state] + strength)
        arc = np.log10(followed / (seen[self.state] + strength) + fallback * frequency[self.word])
        add = lambda by_token: np.add.reduceat(by_token, self.first)
        return {
            "n_tokens": self.lengths,
            "n_known": add((seen[self.tokens] > 0).astype(np.int64)),
            "base_score": add(np.log10(frequency)[self.tokens]),
            "score": add(arc[self.steps]),
        }


def _requests(n_ranges: int):
    shift = np.uint64(64 - n_ranges.bit_length() + 1)

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                automaton = BlockAutomaton(block)
                keys, counts = automaton.keys, automaton.training_counts()
                ranges = keys >> shift if n_ranges > 1 else np.zeros(len(keys), dtype=np.uint64)
                edges = np.searchsorted(ranges, np.arange(n_ranges + 1, dtype=np.uint64))
                filled = [(r, a, b) for r, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield pa.RecordBatch.from_pydict(
                    {
                        "range": [r for r, _, _ in filled],
                        "block": [block["block"]] * len(filled),
                        "keys": [pack(keys[a:b]) for _, a, b in filled],
                        "counts": [pack(counts[a:b]) for _, a, b in filled],
                    }
                )

    return list_keys


def add_up_range(rows: pa.Table) -> pa.Table:
    """Total the counts of one range of keys, and answer every block."""
    keys = [unpack(k, np.uint64) for k in rows["keys"].to_pylist()]
    counts = np.concatenate([unpack(c, np.uint32) for c in rows["counts"].to_pylist()])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.uint64)
    n_words = int(np.count_nonzero(totals[(distinct & np.uint64(1)) == 1]))
    answers = np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])
    return pa.table(
        {
            "range": rows["range"],
            "block": rows["block"],
            "totals": pa.array([pack(a) for a in answers], pa.binary()),
            "train_words": pa.array([n_words] * len(answers), pa.int64()),
        }
    )


_SCORES = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


def score_documents(docs: DataFrame, held_out: Column, strength: float = STRENGTH) -> DataFrame:
    """Learn from the rows where ``held_out`` is false and score every row.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens (all of training), base_score (log10
    probability by smoothed word frequencies alone) and score (by the model).

    A null or empty text is just its end.  A null ``held_out`` counts as true.
    Repeated rows are all learned from and all scored.  Without any training
    text every token has the same probability.
    """
    spark = docs.sparkSession
    hand_over_few_texts(spark)
    folder = job_dir(spark, "language_model")
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "text")
    rows.mapInArrow(tokenize_blocks, _BLOCK_SQL).write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(_BLOCK_SQL).parquet(f"{folder}/blocks")
    n_tokens, n_train = blocks.agg(F.sum("n_tokens"), F.sum("train_tokens")).first()
    n_ranges = 1 << max(0, ((n_tokens or 0) // RANGE_TOKENS).bit_length())
    totals_sql = "range bigint, block bigint, totals binary, train_words bigint"
    (
        blocks.mapInArrow(_requests(n_ranges), "range bigint, block bigint, keys binary, counts binary")
        .groupBy("range")
        .applyInArrow(add_up_range, totals_sql)
        .write.parquet(f"{folder}/totals")
    )
    # Parquet compresses the counts to a fraction of what a checkpoint takes.
    totals = spark.read.schema(totals_sql).parquet(f"{folder}/totals")
    by_range = totals.groupBy("range").agg(F.max("train_words").alias("n"))
    n_distinct = by_range.agg(F.sum("n")).first()[0] or 0

    def score_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        answers = answers.sort_by("range")
        found = np.concatenate([unpack(t, np.uint64) for t in answers["totals"].to_pylist()])
        scores = BlockAutomaton(row).score(found, n_train, n_distinct, strength)
        n = len(row["doc_ids"])
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "held_out": pa.array(row["held_out"], pa.bool_()),
                "n_tokens": scores["n_tokens"].astype(np.int64),
                "n_known": scores["n_known"],
                "train_tokens": pa.array([n_train] * n, pa.int64()),
                "base_score": scores["base_score"],
                "score": scores["score"],
            }
        )

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score_block, _SCORES)
