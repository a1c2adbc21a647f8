"""Resampling towards a target, against a plain version."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from seclog.llm.resampling import resample, word_spans
from tests.llm.rows import documents, sentence, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TARGET = ["green river stone", "The river, the river!", None, "", "café walks"]


def _features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _expected(values, longest, n_buckets, percent, min_words):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % n_buckets

    found = {i: _features(t, longest) for i, t in enumerate(values, 1)}
    s = Counter(bucket(f) for _, features in found.values() for f in features)
    t = Counter(bucket(f) for text in TARGET for f in _features(text, longest)[1])
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + n_buckets) / ((s[b] + 1) * (t.total() + n_buckets))))
        for b in range(n_buckets)
    ]
    rows = {}
    for i, (n_words, features) in found.items():
        weight = sum(gain[bucket(f)] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in rows if found[i][0] >= min_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: percent * len(able) // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("longest, n_buckets", [(1, 10_000), (3, 97)])
def test_draw_equals_a_plain_version(spark, longest, n_buckets):
    values = texts(n=80)
    got = resample(documents(spark, values), documents(spark, TARGET), 30, 20, longest, n_buckets)
    expected = _expected(values, longest, n_buckets, 30, 20)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == expected


def test_documents_like_the_target_are_drawn_more_often(spark):
    alike = ["green river stone walks " * 8] * 100
    other = ["night voices under light " * 8] * 300
    got = resample(documents(spark, alike + other), documents(spark, TARGET), percent=20)
    drawn = [r.doc_id for r in got.where("rank is not null").collect()]
    # By chance a quarter of the drawn would be alike.
    assert len(drawn) == 80 and sum(i <= 100 for i in drawn) > 40


def test_words_are_the_same_however_a_text_is_cut():
    import random

    text = sentence(random.Random(4), 500) + "x" * 300 + ",;日本 \x00a"
    whole = [text[a:b] for a, b in word_spans(text)]
    assert whole == WORD.findall(text)
    assert [text[a:b] for a, b in word_spans(text, piece_chars=7)] == whole


def test_empty_tables(spark):
    none = documents(spark, [])
    assert resample(none, none).count() == 0
    assert [r.weight for r in resample(documents(spark, [None, ""]), none).collect()] == [0, 0]
