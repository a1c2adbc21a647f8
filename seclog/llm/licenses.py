"""Finding licence statements in texts.

Two tests run side by side.  Short phrases that name a licence must stand in
the text word for word.  Longer notices are often cut, reworded or wrapped, so
they are found by set similarity: a text is cut into overlapping blocks of
words, and a block holds a notice if it contains at least four fifths of the
notice's distinct words.

That join is exact but looks at few pairs.  All notice words are put in order
of how many documents hold them, rarest first.  A block and a notice that share
enough words must share one of the first few in that order (prefix filter); a
block with too few notice words is left out (length filter); and a shared word
too far down either list leaves too few to come (positional filter).

Everything runs as Spark expressions.  Words are runs of ASCII letters and
digits and of characters beyond ASCII, A-Z lower-cased.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclog.llm.words import lower_ascii
from seclog.session import shared_dir

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence by themselves.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# How the common licence notices open.  Licences that differ in one word of
# their notice (versions, variants) share a label.
NOTICES = (
    ("gpl", "licensed under the gnu general public license version 3"),
    (
        "gpl",
        "redistribute it and or modify it under the terms of the gnu general public license"
        " as published by the free software foundation",
    ),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files",
    ),
    (
        "apache-2",
        "licensed under the apache license version 2 0 you may not use this file except in compliance"
        " with the license",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
    ),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("creative-commons", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
)


@dataclass(frozen=True)
class _Notice:
    label: str
    tokens: tuple[str, ...]  # distinct words, rarest first
    need: int  # shared words that make a match


def words_of(text: Column) -> Column:
    """The text's words as an array; a null text has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _literals(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _need(notice: str, threshold: float) -> int:
    return math.ceil(threshold * len(set(notice.split())) - 1e-9)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(label: str, phrase: str) -> Column:
    """Where a phrase stands in ``plain``, NULL if nowhere."""
    whole, plain = f" {phrase} ", F.col("plain")
    before = F.left(plain, F.instr(plain, whole))
    after = F.substring_index(plain, whole, -1)
    return F.when(
        F.contains(plain, F.lit(whole)),
        F.struct(
            F.lit(label).alias("label"),
            F.regexp_count(plain, F.lit(f" (?={phrase} )")).cast("bigint").alias("n"),
            (_spaces(before) - 1).cast("bigint").alias("first"),
            (F.size("words") - _spaces(after) - len(phrase.split())).cast("bigint").alias("last"),
        ),
    )


def survey(
    docs: DataFrame, phrases: Mapping[str, str], notices: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Everything the search needs, from one reading of the texts.

    doc_id; n_words; ``found``, the phrases with their places; ``held``, the
    distinct notice words in the text; and ``blocks``, the distinct notice words
    of each block that could hold a notice.  Blocks are twice as long as the
    longest notice and overlap by half, so any run of that many words lies in
    one.  Only texts that hold enough words of some notice are cut into blocks.
    """
    vocabulary = _literals(sorted({w for _, text in notices for w in text.split()}))
    step = max(len(text.split()) for _, text in notices)
    least = min(_need(text, threshold) for _, text in notices)
    may_hold = F.lit(False)
    for _, text in notices:
        shared = F.size(F.array_intersect("held", _literals(sorted(set(text.split())))))
        may_hold = may_hold | (shared >= _need(text, threshold))
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(step))
    blocks = F.transform(starts, lambda i: F.array_intersect(F.slice("words", i, 2 * step), vocabulary))
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    # Words joined by single spaces, with one at each end.
    plain = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("plain")
    held = words.select("doc_id", "words", plain, F.array_intersect("words", vocabulary).alias("held"))
    return held.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.array_compact(F.array(*[_places(*p) for p in phrases.items()])).alias("found"),
        "held",
        F.when(may_hold, F.filter(blocks, lambda b: F.size(b) >= least)).alias("blocks"),
    )


def _rarest_first(held: DataFrame, notices: Sequence[tuple[str, str]], threshold: float) -> tuple[list[str], list[_Notice]]:
    """Notice words by the number of documents that hold them, and the notices
    in that order.  One number per notice word is brought to the driver."""
    counts = {r["word"]: r["count"] for r in held.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    order = sorted({w for _, text in notices for w in text.split()}, key=lambda w: (counts.get(w, 0), w))
    found = [
        _Notice(label, tuple(w for w in order if w in text.split()), _need(text, threshold)) for label, text in notices
    ]
    return order, found


def matching_notices(surveyed: DataFrame, notices: Sequence[tuple[str, str]], threshold: float) -> DataFrame:
    """(row, label, score) for every surveyed row and label with a matching
    block; ``score`` is the largest share of a notice found in one block."""
    order, found = _rarest_first(surveyed, notices, threshold)
    blocks = surveyed.select("row", F.explode("blocks").alias("block"))
    # array_intersect keeps the first array's order: rarest words first.
    ordered = blocks.select("row", F.array_intersect(_literals(order), F.col("block")).alias("tokens"))
    prefixes = ordered.select("row", "tokens", F.posexplode("tokens").alias("at", "token"))
    index = [
        F.struct(
            F.lit(token).alias("token"),
            F.lit(at).alias("notice_at"),
            F.lit(n.label).alias("label"),
            _literals(n.tokens).alias("notice"),
            F.lit(n.need).alias("need"),
        )
        for n in found
        for at, token in enumerate(n.tokens[: len(n.tokens) - n.need + 1])
    ]
    # A few rows for each notice, whatever the size of the corpus.
    openings = F.broadcast(surveyed.sparkSession.range(1).select(F.inline(F.array(*index))))
    to_come = F.least(F.size("tokens") - F.col("at"), F.size("notice") - F.col("notice_at"))
    pairs = prefixes.join(openings, "token").where(to_come >= F.col("need"))
    shared = F.size(F.array_intersect("tokens", "notice"))
    matches = pairs.select("row", "label", "need", shared.alias("shared"), F.size("notice").alias("size"))
    return (
        matches.where(F.col("shared") >= F.col("need"))
        .groupBy("row", "label")
        .agg(F.max(F.col("shared") / F.col("size")).alias("score"))
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    threshold: float = 0.8,
) -> DataFrame:
    """Licences named in each document: one row per input row.

    doc_id, n_words, n_base, first_word, last_word, base_labels and labels
    (sorted arrays; ``labels`` adds those of matching notices), and score: 1
    where a phrase stands, else the best share of a notice found, else 0.

    A null or empty text has no words and no label.  Rows with the same id and
    text get the same answer each; an empty table gives an empty one.
    """
    shared_dir(docs.sparkSession)
    # Texts are read once; numbering the written rows gives each its own answer.
    surveyed = (
        survey(docs, phrases, notices, threshold).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    )
    per_row = (
        matching_notices(surveyed, notices, threshold)
        .groupBy("row")
        .agg(F.collect_set("label").alias("noticed"), F.max("score").alias("score"))
    )
    named = F.array_distinct("found.label")
    noticed = F.coalesce("noticed", F.array().cast("array<string>"))
    return surveyed.join(per_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.aggregate("found", F.lit(0).cast("bigint"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min("found.first").alias("first_word"),
        F.array_max("found.last").alias("last_word"),
        F.array_sort(named).alias("base_labels"),
        F.array_sort(F.array_union(named, noticed)).alias("labels"),
        F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )
