"""URL rules, shards, mixes and nearest vectors against brute-force versions."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seclog.llm import mixing, neighbours, sharding, url_filter
from seclog.sources.tables import read_table
from tests.conftest import data_root
from tests.llm.rows import documents, texts


def glob_regex(glob: str) -> re.Pattern:
    parts = re.findall(r"\\.|\*\*|\*|\?|[^\\*?]", glob)
    spell = {"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}
    return re.compile("".join(spell.get(p) or re.escape(p[-1]) for p in parts))


def test_globs_match_like_patterns():
    rng = random.Random(3)
    globs = {"".join(rng.choice(["a", "b", "/", ".", "*", "**", "?", "é"]) for _ in range(rng.randint(1, 9))) for _ in range(60)}
    globs |= {r"a\*b**", r"\?*", "**", "*"}
    automaton = url_filter.WildcardAutomaton([url_filter.general_rule(g, "block") for g in globs])
    assert len(automaton.start) > 3
    urls = ["".join(rng.choice("ab/.é*?z") for _ in range(rng.randint(0, 12))) for _ in range(800)] + ["a" * 5_000 + "/b"]
    patterns = [glob_regex(r.name) for r in automaton.rules]
    expected = [next((k for k, p in enumerate(patterns) if p.fullmatch(u)), -1) for u in urls]
    assert automaton.match(urls).tolist() == expected
    assert automaton.match([]).tolist() == []


RULES = [("org", "/", "allow"), ("a.org", "/es/", "block"), ("a.org", "/en/1", "block"), ("com", "/fr/", "allow")]


def brute_verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    verdict = best[2] if best else "block" if not host or "spam" in host else "allow"
    return host, path, best and best[0] + best[1], verdict


def test_judged_urls(spark):
    urls = [
        "https://A.org/es/x?q#f", "http://www.a.org/en/17", "http://ba.org/es/", "https://a.org", "https://a.org?x=/es/",
        "ftp://x.COM/fr/a://b/c", "http://com/fr/", "x.net://spam-x.net/org/", "no address", "", None, "http://É.org/é\n?",
        "http://a.org/es/" + "x" * 40_000, "://", "https://a.org/es/x?q#f",
    ]
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(urls)], "page_id int, url string, host string, rule string")
    rules = [url_filter.site_rule(*r) for r in RULES] + [url_filter.general_rule("*spam*/**", "block")]
    judged = url_filter.judge_urls(pages, rules).collect()
    names = {h + p for h, p, _ in RULES}
    assert {r.page_id: (r.host, r.path, r.rule if r.rule in names else None, r.verdict) for r in judged} == {
        i: brute_verdict(u) for i, u in enumerate(urls)
    }
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert url_filter.judge_urls(pages, []).where("verdict = 'block'").count() == 4


@pytest.mark.parametrize("hot", [0, 200])
def test_shards_are_even_and_keep_copies_together(spark, hot):
    rng = random.Random(5)
    values = texts() + [f"text {rng.randrange(120)}" for _ in range(300)] + ["one text that has very many copies"] * hot
    rows = sharding.assign_shards(documents(spark, values), F.xxhash64("text"), 7).collect()
    assert Counter(r.doc_id for r in rows) == Counter(range(1, len(values) + 1))
    shards = defaultdict(list)
    cut = defaultdict(set)
    for r in rows:
        text = values[r.doc_id - 1] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()), zlib.crc32(text.encode()))
        shards[r.shard].append(r.slot)
        cut[values[r.doc_id - 1]].add(r.shard)
    counts = [len(shards[s]) for s in range(7)]
    assert sum(counts) == len(values) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    copies = Counter(values)
    whole = [t for t, n in copies.items() if n > 1 and len(cut[t]) == 1]
    # By chance a group of three would stay whole once in 49 times.
    assert len(whole) > 0.6 * sum(n > 1 for n in copies.values())


def shards_by_text(spark, values, n_shards):
    rows = sharding.assign_shards(documents(spark, values), F.xxhash64("text"), n_shards).collect()
    counts = Counter(r.shard for r in rows)
    assert sum(counts.values()) == len(values) and max(counts.values()) - min(counts.values()) <= 1
    found = defaultdict(set)
    for r in rows:
        found[values[r.doc_id - 1]].add(r.shard)
    return found


def test_a_group_larger_than_a_shard_fills_as_few_as_it_needs(spark):
    values = ["copied"] * 400 + ["copied less"] * 230 + [f"pair {i % 40}" for i in range(80)] + [f"own {i}" for i in range(490)]
    found = shards_by_text(spark, values, 12)
    assert len(found["copied"]) == 4 and len(found["copied less"]) == 3
    assert all(len(found[f"pair {i}"]) == 1 for i in range(40))


@pytest.mark.parametrize(
    "n_shards, sizes, fewest",
    [
        (4, [5, 5, 5, 5], 0),
        (5, [6, 4, 4, 3, 3, 2, 2], 0),
        # Three shards of six: with a four in each, nothing is left for a three.
        (3, [4, 4, 4, 3, 3], 1),
        (6, [13, 2, 2, 2], 0),
    ],
)
def test_small_tables_cut_no_more_than_they_must(spark, n_shards, sizes, fewest):
    """``fewest`` is what the best possible deal cuts, beyond the shards a group fills."""
    values = [f"group {g}" for g, size in enumerate(sizes) for _ in range(size)]
    values += [f"own {i}" for i in range(-len(values) % n_shards)]
    quota = len(values) // n_shards
    found = shards_by_text(spark, values, n_shards)
    cut = sum(len(found[f"group {g}"]) - -(-size // quota) for g, size in enumerate(sizes))
    assert cut == fewest


def test_every_linked_document_takes_part_in_propagation(spark, monkeypatch):
    seen = []
    settle = sharding.settle_groups
    monkeypatch.setattr(sharding, "settle_groups", lambda nodes, *rest: (seen.append(nodes.count()), settle(nodes, *rest))[1])
    values = [f"pair {i % 9}" for i in range(18)] + ["many"] * 20 + [f"own {i}" for i in range(12)]
    sharding.assign_shards(documents(spark, values), F.xxhash64("text"), 5).count()
    assert seen == [38]


def test_groups_stay_whole_where_they_fill_every_shard(spark):
    found = shards_by_text(spark, [f"pair {i % 700}" for i in range(1400)], 7)
    assert sum(len(shards) > 1 for shards in found.values()) <= 7


def test_shards_of_few_or_no_rows(spark):
    few = sharding.assign_shards(documents(spark, ["a", None, "a"]), F.xxhash64("text"), 5).collect()
    assert sorted(r.shard for r in few) == [0, 1, 2] and {r.slot for r in few} == {0}
    assert sharding.assign_shards(documents(spark, []), F.xxhash64("text"), 5).count() == 0


def shared_targets(spark, sizes, weights):
    rows = [(s, size, float(weights[s])) for s, size in sizes.items()]
    table = spark.createDataFrame(rows, "source string, source_size bigint, weight double")
    return {r.source: r.target for r in mixing.share_targets(table).collect()}


def test_shared_targets(spark):
    sizes = {"a": 100, "b": 1000, "c": 300, None: 0}
    targets = shared_targets(spark, sizes, {"a": 5, "b": 2, "c": 1, None: 5})
    assert targets["a"] == 300 and targets[None] == 0
    assert abs(sum(targets.values()) - 1400) < 1e-6 and abs(targets["b"] - 2 * targets["c"]) < 1e-6
    assert shared_targets(spark, {}, {}) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_source_meets_its_target(spark, folder):
    docs = read_table(spark, str(data_root() / folder), "documents")
    per_source = mixing.plan_mix(docs).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"),
        F.first("target").alias("target"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("smallest"),
        F.max("copies").alias("most"),
    )
    for r in per_source.collect():
        assert abs(r.taken - r.target) <= max(0.01 * r.target, r.smallest / 2) and r.most <= 3, r


def test_evening_out_reaches_the_nearest_sum():
    sizes, rounded = np.array([5184, 40, 900, 850, 33, 7]), np.array([1, 0, 1, 1, 0, 1])
    before = int((sizes * rounded).sum())
    mixing.even_out(sizes, rounded, 1_756.0)
    assert abs(int((sizes * rounded).sum()) - (before - 1_756)) <= 7
    mixing.even_out(np.array([], dtype=int), np.array([], dtype=int), 5.0)


def test_rounding_in_pairs_keeps_words_and_chances():
    rng = random.Random(2)
    sizes, shares = [rng.randint(1, 90) for _ in range(25)], [rng.random() for _ in range(25)]
    wanted, times = sum(s * p for s, p in zip(sizes, shares)), [0] * 25
    for _ in range(4000):
        rounded, held, share = mixing.round_in_pairs(sizes, shares, [rng.random() for _ in sizes])
        left = share * sizes[held] if held is not None else 0
        assert abs(sum(s * r for s, r in zip(sizes, rounded)) + left - wanted) < 1e-6
        for i, r in enumerate(rounded):
            times[i] += share if i == held else r
    assert all(abs(t / 4000 - p) < 0.05 for t, p in zip(times, shares))


@pytest.mark.parametrize("block_docs", [4_096, 5])
def test_mix_meets_its_targets(spark, block_docs):
    values = texts(n=300)
    docs = documents(spark, values)
    plan = mixing.plan_mix(docs, block_docs=block_docs)
    rows = plan.collect()
    assert sorted(r.doc_id for r in rows) == list(range(1, len(values) + 1))
    taken, targets = Counter(), {}
    for r in rows:
        assert r.size == len((values[r.doc_id - 1] or "").split(None)) and 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
    assert all(abs(taken[s] - t) <= max(r.size for r in rows if r.source == s) for s, t in targets.items())
    again = {r.doc_id: r.copies for r in mixing.plan_mix(docs.repartition(7), block_docs=block_docs).collect()}
    assert again == {r.doc_id: r.copies for r in rows}


def test_mixed_documents_are_repeated_as_planned(spark):
    docs = documents(spark, texts())
    copies = {r.doc_id: r.copies for r in mixing.plan_mix(docs).collect() if r.copies}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == copies
    assert mixing.mix_documents(documents(spark, [])).count() == 0


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(neighbours, "MAX_CELLS", 16)  # some cells are searched in parts
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16)) * 2
    vectors = [(centres[i % 30] + rng.standard_normal(16)).astype(np.float32).tolist() for i in range(1200)]
    vectors += [vectors[0]] * 60 + [vectors[7]] * 2  # copies, more of one than an answer holds
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0, 2.0], [2.0, 2.0]]
    rows = [(i, v, 1.0) for i, v in enumerate(vectors + odd)] + [(None, vectors[3], 1.0), (5, vectors[5], 1.0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score double")
    got = defaultdict(list)
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    matrix = np.array(vectors, dtype=np.float32).astype(float)
    found = total = 0
    for q in range(0, len(vectors), 20):
        scores = matrix @ matrix[q]
        order = [i for i in sorted(range(len(vectors)), key=lambda i: (-round(scores[i], 9), i)) if i != q][:10]
        answer = sorted(got.pop(q))
        assert [a[0] for a in answer] == list(range(1, 11))
        assert all(abs(score - scores[i]) < 1e-9 for _, i, score in answer)
        found += len({a[1] for a in answer} & set(order))
        total += 10
    assert found >= 0.95 * total
    assert not got or all(q >= len(vectors) for q in got)
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_queries_skip_cells_that_hold_no_better_vector(monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 32)) * 3
    vectors = centres[rng.integers(40, size=8_000)] + 0.3 * rng.standard_normal((8_000, 32))
    points = neighbours.places(pa.array(vectors.tolist()))
    cell = neighbours.Borders(points[::4], depth=6).cells(points)
    filled = np.unique(cell)
    low, high = (np.array([f(points[cell == c], axis=0) for c in filled]) for f in (np.min, np.max))
    cell_map = neighbours.CellMap(filled, low, high)
    read = found = 0
    for q in range(0, 8_000, 80):
        scores = vectors @ vectors[q]
        first = cell_map.route(points[q], None)
        floor = np.sort(scores[np.isin(cell, first)])[-20]
        visited = np.isin(cell, [*first, *cell_map.route(points[q], floor)])
        read += visited.mean()
        found += visited[np.argsort(-scores)[:20]].mean()
    assert read < 50  # under half of the vectors for each of 100 queries
    assert found > 95
