"""Corpus operators on texts against plain brute-force versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from seclog.llm import length_histogram, line_dedup, ngram_lm, quality, simhash, tokenizer
from seclog.llm.queries import rank_file
from seclog.llm.words import word_count
from tests.llm.rows import documents, sentence, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def values():
    return texts()


@pytest.fixture(scope="module")
def docs(spark, values):
    return documents(spark, values).cache()


@pytest.fixture(scope="module")
def ranks(spark):
    return tokenizer.load_ranks(spark, rank_file())


def test_word_count(docs, values):
    got = dict(docs.select("doc_id", word_count(F.col("text"))).collect())
    assert got == {i: len(WORD.findall(t or "")) for i, t in enumerate(values, 1)}


def test_quality_measures(docs, values):
    got = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert len(got) == len(values)
    for i, text in enumerate(values, 1):
        text = text or ""
        found = WORD.findall(text)
        windows = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(found), sum(map(len, found)), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))
        assert not (r.base_failed and r.kept)


def test_quality_lines(spark):
    prose = "The river rose in the night, and by morning the lower fields were under water."
    more = "Nobody had thought of moving the boats, so most of them were lost."
    menu = "Home | News | Sport | Weather | Contact"
    noise = "Buy$$$ now!!! cheap### deals%%% today***"
    notice = "Please enable JavaScript to view the comments."
    mixed = "\n".join([prose, menu, "", more, notice])
    cleaned = quality.clean_documents(documents(spark, [mixed, "\n".join([prose, menu, noise, menu + " | Shop | Map"]), None]))
    rows = cleaned.collect()
    assert [r.text for r in rows] == ["\n".join([prose, "", more])]
    assert rows[0].n_chars == len(rows[0].text) and rows[0].key == "k"
    assert cleaned.columns == documents(spark, []).columns


def test_menus_of_one_entry_a_line_go_and_headings_stay():
    rules = quality.LineRules()
    prose = "The river rose in the night, and by morning the lower fields were under water."
    verse = ["The river rose,", "the river fell,", "and no one knew", "where it would go."]
    menu = ["Home", "News", "", "About us", "Privacy policy", "Letters & opinion"]
    page = [*menu, prose, "The flood", "", prose, "After the flood", "What was lost", prose, *verse, "Home", "News", "Contact"]
    assert quality.keep_lines(page, rules) == ["", *page[len(menu) : -3]]
    assert quality.keep_lines(["日本語の文章には空白がないので一行がそのまま一つの長い単語として数えられる"] * 4, rules) != []
    words = "Home News Sport Weather Travel Culture Money Science Shop Jobs Contact Help".split()
    assert not quality.judge_text("\n".join(words), rules)["kept"]
    assert quality.judge_text(" ".join(words), rules)["kept"]


def test_lists_and_tables_in_an_article_stay():
    rules = quality.LineRules()
    prose = "The river rose in the night, and by morning the lower fields were under water."
    capitals = ["France Paris", "Germany Berlin", "New Zealand Wellington", "Peru Lima", "Kenya Nairobi"] * 6
    boats = ["Heron", "Otter", "Kingfisher", "Old Swan"]
    for article in ([prose, *capitals], [prose, *boats, prose], ["These boats were lost:", "", *boats]):
        assert quality.keep_lines(article, rules) == article


def test_boilerplate_is_learned_in_any_language(spark):
    rng = random.Random(6)
    notices = [
        "© 2024 Alle Rechte vorbehalten",
        "Diese Seite verwendet Cookies, um Inhalte anzupassen.",
        "Ce site utilise des cookies pour mesurer son audience.",
        "Todos los derechos reservados.",
    ]
    # Made-up pages: 25 for each notice, with years that differ.
    pages = [f"{sentence(rng, 15)}\n{sentence(rng, 30)}" for _ in range(100)]
    texts_ = [
        f"{p}\n {notices[i % 4].replace('2024', str(2000 + i))}\t" if i % 8 < 4 else f"{notices[i % 4]}\n\n{p}"
        for i, p in enumerate(pages)
    ]
    # Copies of one page share their last line with each other only.
    copied = f"{sentence(rng, 40)}\nThe end of a page that was copied."
    docs = documents(spark, [*texts_, *[copied] * 30, None, ""])
    learned = quality.edge_boilerplate(docs)
    assert learned == {n.replace("2024", "0").translate(quality._LOWER) for n in notices}
    cleaned = {r.doc_id: r.text.strip() for r in quality.clean_documents(docs).collect()}
    assert cleaned and all(cleaned[i] == (pages[i - 1] if i <= 100 else copied) for i in cleaned)
    assert {101, 130} < set(cleaned) and len(cleaned) > 100
    assert quality.edge_boilerplate(documents(spark, [])) == frozenset()


def brute_line_dedup(values, ids, min_docs=5):
    strip = " \t\n\x0b\x0c\r"
    split = [(t or "").split("\n") for t in values]
    keys = [[lowered(x).strip(strip) for x in lines] for lines in split]
    holders = defaultdict(set)
    for i, ks in zip(ids, keys):
        for k in ks:
            if len(k) >= 40:
                holders[k].add(i)
    gone = {(k, i) for k, h in holders.items() if len(h) >= min_docs for i in h if i != max(h)}
    out = {}
    for i, lines, ks in zip(ids, split, keys):
        kept = [x for x, k in zip(lines, ks) if (k, i) not in gone]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_line_dedup(docs, values):
    got = line_dedup.apply_bitmaps(docs, line_dedup.shared_line_bitmaps(docs))
    got = {r[0]: tuple(r[1:]) for r in got.select("row.doc_id", "n_lines", "n_dropped", "kept_text").collect()}
    expected = brute_line_dedup(values, range(1, len(values) + 1))
    assert got == expected and sum(x[1] for x in got.values()) > 10


def test_line_dedup_splits_a_line_that_every_document_holds(spark):
    common = "This one line is found in each of the many documents here."
    own = ["\n".join([f"line {i} " + "z" * 40, common, "", common] * 40) for i in range(300)]
    docs = documents(spark, own).repartition(6)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the few rows meet in one partition
    try:
        got = line_dedup.apply_bitmaps(docs, line_dedup.shared_line_bitmaps(docs))
        got = {r[0]: tuple(r[1:]) for r in got.select("row.doc_id", "n_lines", "n_dropped", "kept_text").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert got == brute_line_dedup(own, range(1, 301))


def test_line_dedup_of_rare_lines_takes_one_shuffle_of_hashes(spark):
    rng = random.Random(5)
    # 2,500 lines, each in 1 to 7 documents and so below the share of frequent ones.
    held = [[] for _ in range(200)]
    for i in range(2_500):
        for doc in rng.sample(held, rng.randint(1, 7)):
            doc.append(f"passage number {i} " + "y" * 40)
    values = ["\n".join(lines) for lines in held]
    docs = documents(spark, values)
    hashes = line_dedup.line_hashes(docs, 40)
    assert line_dedup.frequent_hashes(hashes).count() == 0
    plan = line_dedup.first_copies(hashes)._jdf.queryExecution().executedPlan().toString()
    plan = plan.split("Initial Plan")[-1]
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
    assert plan.count("Sort [") == 1 and "Python" not in plan
    got = line_dedup.apply_bitmaps(docs, line_dedup.shared_line_bitmaps(docs))
    got = {r[0]: tuple(r[1:]) for r in got.select("row.doc_id", "n_lines", "n_dropped", "kept_text").collect()}
    assert got == brute_line_dedup(values, range(1, 201))


def test_dropping_lines_keeps_every_document(docs):
    out = line_dedup.drop_shared_lines(docs)
    assert out.columns == docs.columns and out.count() == docs.count()


def test_line_dedup_with_repeated_and_missing_ids(spark):
    line = "A passage that is long enough to be looked at, shared by all."
    values = [line, line + "\nown", line, line, line, line]
    out = line_dedup.drop_shared_lines(documents(spark, values, [None, 2, 2, 3, 4, 5])).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in out) == [
        (False, 2, ""), (False, 2, "own"), (False, 3, ""), (False, 4, ""), (False, 5, line), (True, 0, ""),
    ]


def brute_fingerprint(text, n=3):
    found = WORD.findall(lowered(text or ""))
    grams = [found[i : i + n] for i in range(len(found) - n + 1)] if len(found) >= n else [found] * bool(found)
    hashes = [xxhash.xxh64_intdigest(" ".join(g).encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies():
    """Long texts and copies in which one or two words differ."""
    rng = random.Random(4)
    out = []
    for _ in range(6):
        base = sentence(rng, 300).split(" ")
        out.append(" ".join(base))
        for change in range(6):
            copy = list(base)
            copy[rng.randrange(300)] = f"word{change}"
            out.append(" ".join(copy))
    return out


def test_simhash_components(spark, values):
    values = values + near_copies()
    prints = {i: brute_fingerprint(t) for i, t in enumerate(values, 1)}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a], changed = root[b], True
    docs = documents(spark, values)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_one_row_stays_of_repeated_rows(spark):
    value = "one text that is repeated under the same id and without any"
    out = simhash.drop_near_duplicates(documents(spark, [value] * 4 + ["Another text of its own."] * 2, [7, 7, None, 9, None, None]))
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == [(0, "Another text of its own."), (7, value)]


@pytest.mark.parametrize("max_bits", [1, 3, 6])
def test_near_fingerprints_lose_no_pair(spark, monkeypatch, max_bits):
    rng = random.Random(8)
    base = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    values = {b ^ sum(1 << k for k in rng.sample(range(64), d)) for b in base for d in range(8) for _ in range(3)}
    expected = {tuple(sorted((a, b))) for a in values for b in values if a != b and (a ^ b).bit_count() <= max_bits}
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    prints = spark.createDataFrame(signed, "fingerprint bigint")
    for shared in (1, 2, 5):
        monkeypatch.setattr(simhash, "shared_blocks", lambda *_: shared)
        got = simhash.near_fingerprints(prints, max_bits).collect()
        assert {tuple(sorted((a % 2**64, b % 2**64))) for a, b in got} == expected


def test_fingerprint_cells_fit_the_table(spark):
    assert [simhash.shared_blocks(10**n, 3) for n in (2, 4, 8, 10)] == [1, 2, 5, 8]
    pairs = []
    for n in (2_000, 32_000):
        prints = spark.range(n).select(F.xxhash64("id").alias("fingerprint"))
        pairs.append(simhash.cell_mates(prints, 3, simhash.shared_blocks(n, 3)).count())
    # Sixteen times the fingerprints; comparing within fixed cells would take 256 times the pairs.
    assert pairs[1] < 16 * pairs[0]


def test_language_model(docs, values):
    held = {i for i in range(1, len(values) + 1) if zlib.crc32(str(i).encode()) % 10 == 0}
    tokens = {i: WORD.findall(lowered(t or "")) + [None] for i, t in enumerate(values, 1)}
    train = [t for i, t in tokens.items() if i not in held]
    count = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip([None, *t], t))
    n, v, s = sum(count.values()), len(count), ngram_lm.STRENGTH
    p = lambda w: (count[w] + 0.1) / (n + 0.1 * (v + 1))
    model = lambda h, w: (pairs[h, w] + s * p(w)) / (count[h] + s)
    got = ngram_lm.score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0).collect()
    assert len(got) == len(values)
    for r in got:
        t = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(t), n)
        assert r.n_known == sum(count[w] > 0 for w in t)
        assert math.isclose(r.base_score, sum(math.log10(p(w)) for w in t), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(model(h, w)) for h, w in zip([None, *t], t)), rel_tol=1e-9)
    # Every state's probabilities add up to one over all words and one unseen.
    assert math.isclose(sum(model("river", w) for w in [*count, "unseen"]), 1)


def test_language_model_over_many_blocks(docs, monkeypatch):
    held = F.col("doc_id") % 3 == 0
    whole = {r.doc_id: r.score for r in ngram_lm.score_documents(docs, held).collect()}
    monkeypatch.setattr(ngram_lm, "RANGE_TOKENS", 500)
    split = {r.doc_id: r.score for r in ngram_lm.score_documents(docs.repartition(9), held).collect()}
    assert whole.keys() == split.keys() and all(math.isclose(whole[i], split[i]) for i in whole)


def test_tokens_match_the_rank_file(docs, values, ranks):
    values = [*values, "Tabs\t\tand  spaces \n\n end ", "naïve 🙂👩‍👩‍👧 ԙ՘ ऄ", "it's we'll 12345 !!??", " \x85\x1c"]
    docs = documents(docs.sparkSession, values)
    library = tiktoken.Encoding(
        "expected", pat_str=tokenizer.SPLIT_PATTERN, mergeable_ranks=tokenizer.read_ranks(ranks), special_tokens={}
    )
    encode, decode = tokenizer.encoder(ranks), tokenizer.decoder(ranks)
    ids = docs.select("doc_id", encode("text").alias("ids"))
    rows = ids.select("doc_id", "ids", decode("ids").alias("back"), tokenizer.ids_digest(F.col("ids")).alias("sha")).collect()
    assert len(rows) == len(values)
    for r in rows:
        text = values[r.doc_id - 1] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.back) == text.encode()
        assert r.sha == hashlib.sha256(" ".join(map(str, r.ids)).encode()).hexdigest()


def test_token_offsets_point_into_the_text(ranks, spark):
    text = "naïve 🙂 ᚠᛇ walks"
    row = documents(spark, [text]).select(tokenizer.encoder_with_offsets(ranks)("text").alias("e")).first().e
    bpe = tokenizer.ByteBpe(ranks)
    at = 0
    for i, start in zip(row.ids, row.starts):
        raw = text.encode()[:at]
        assert start == len(raw.decode(errors="ignore"))
        at += len(bpe.bytes_by_id[i])


def test_length_histogram(docs, values, monkeypatch):
    monkeypatch.setattr(length_histogram, "SPAN", 7)
    lengths = [len(WORD.findall(t or "")) for t in values]
    got = length_histogram.context_totals(length_histogram.length_histogram(docs, word_count(F.col("text")))).collect()
    assert sorted(r.n_tokens for r in got) == sorted(set(lengths))
    for r in got:
        longer = [n for n in lengths if n >= r.n_tokens]
        assert (r.docs, r.docs_at_least, r.tokens_at_least) == (lengths.count(r.n_tokens), len(longer), sum(longer))
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert math.isclose(r.quantile, sum(n <= r.n_tokens for n in lengths) / len(lengths))


def test_context_limits_that_no_document_has(docs, values, monkeypatch):
    monkeypatch.setattr(length_histogram, "SPAN", 7)
    lengths = [len(WORD.findall(t or "")) for t in values]
    limits = [3, max(lengths), 501, 10**6]
    histogram = length_histogram.length_histogram(docs, word_count(F.col("text")))
    got = {r.n_tokens: r for r in length_histogram.context_totals(histogram, limits).collect()}
    assert sorted(got) == sorted({*lengths, *limits})
    for limit in limits:
        assert got[limit].docs == lengths.count(limit)
        assert got[limit].truncated_tokens == sum(min(n, limit) for n in lengths)
        assert math.isclose(got[limit].quantile, sum(n <= limit for n in lengths) / len(lengths))
    assert length_histogram.context_totals(histogram.limit(0), limits).count() == 0


def test_empty_tables(spark, ranks):
    empty = documents(spark, [])
    assert quality.judge_documents(empty).count() == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert ngram_lm.score_documents(empty, F.lit(False)).count() == 0
    assert empty.select(tokenizer.encoder(ranks)("text")).count() == 0
    assert length_histogram.context_totals(length_histogram.length_histogram(empty, F.lit(1))).count() == 0
