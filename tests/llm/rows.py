"""Invented documents for the corpus tests, odd rows among them."""

import random

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint,"
    # Names that the operators use for columns of their own.
    " shard int, size string, row string, key string, words string, copies string, r string"
)
VOCABULARY = ["river", "stone", "Light", "über", "night", "café", "walks", "under", "green", "voices", "日本", "a", "of"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n)) + "."


def texts(seed: int = 1, n: int = 60) -> list[str | None]:
    rng = random.Random(seed)
    plain = ["\n".join(sentence(rng, rng.randint(3, 20)) for _ in range(rng.randint(1, 6))) for _ in range(n)]
    shared = "The same passage of text stands in many of these documents."
    with_shared = [f"{sentence(rng, 12)}\n  {shared.upper() if i % 2 else shared}\t\n{shared}" for i in range(8)]
    odd = [None, "", " \n\t ", "\n\n", "word", "two words", "x" * 5_000, "é" * 99, sentence(rng, 4_000)]
    return plain + with_shared + odd + plain[:5] + [None, ""]


def documents(spark, values: list[str | None], ids: list[int | None] | None = None):
    ids = ids if ids is not None else list(range(1, len(values) + 1))
    sources = ["b", "a", None, "a", "a"]
    rows = [
        (i, t, "en", sources[k % 5], None if t is None else len(t), 7, "s", "r", "k", "w", "c", "x")
        for k, (i, t) in enumerate(zip(ids, values))
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
