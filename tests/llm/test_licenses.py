"""Licence statements found in made-up texts, against a plain search."""

import random
import re

from seclog.llm.licenses import NOTICES, PHRASES, scan_licenses
from tests.llm.rows import documents, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text):
    """n_words, places, labels of phrases and of notices, from every block."""
    words = _words(text)
    places = []
    for label, phrase in PHRASES.items():
        p = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    step = max(len(n.split()) for _, n in NOTICES)
    best = {}
    for start in range(0, len(words), step):
        block = set(words[start : start + 2 * step])
        for label, notice in NOTICES:
            share = len(block & set(notice.split())) / len(set(notice.split()))
            if share >= 0.8:
                best[label] = max(best.get(label, 0), share)
    score = 1.0 if places else max(best.values(), default=0.0)
    base = sorted({label for _, label in places})
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), base, sorted({*base, *best}), score


def _texts():
    rng = random.Random(3)
    found = texts(n=30)
    for _, notice in NOTICES:
        words = notice.split()
        filler = [rng.choice(["river", "the", "use", "Ünder", "of"]) for _ in range(120)]
        for lost in range(6):
            kept = [w.upper() if rng.random() < 0.3 else w for w in words if rng.random() >= lost / 20]
            at = rng.randrange(100)
            found.append(" ,\n".join(filler[:at] + kept + filler[at:]))
    return found + [
        "Under the MIT License. Under the MIT license, cc-by-nc cc by nc: CC BY NC",
        "cc by ncé and xcc by nc",
        "under the mit licenſe, K",
        "license version 2 apache",
        "\x00under\x7fthe(mit)license",
    ]


def test_phrases_and_notices_equal_a_plain_search(spark):
    values = _texts()
    got = {r.doc_id: tuple(r)[1:] for r in scan_licenses(documents(spark, values)).collect()}
    assert len(got) == len(values)
    for i, text in enumerate(values, 1):
        assert got[i] == _expected(text), text
    assert {label for row in got.values() for label in row[5]} == {label for label, _ in NOTICES} | set(PHRASES)


def test_repeated_ids_and_empty_tables(spark):
    values = ["under the mit license", "nothing here", None, "under the mit license"]
    got = scan_licenses(documents(spark, values, [None, 7, 7, 7])).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.labels) for r in got) == [(0, 4, ["mit"]), (7, 0, []), (7, 2, []), (7, 4, ["mit"])]
    assert scan_licenses(documents(spark, [])).count() == 0
