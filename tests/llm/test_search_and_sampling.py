"""Ranked search, near vectors and importance sampling against brute force, odd rows included."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm import importance_sample, ranked_search, vector_dedup

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, rank string, item string"


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


@pytest.fixture(scope="module")
def texts():
    """Invented texts, copies and odd rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdEé7", k=rng.randint(1, 4))) for _ in range(150)]
    texts = [" ".join(rng.choices(vocabulary[: rng.randint(9, 150)], k=rng.randint(3, 90))) for _ in range(300)]
    return [*texts, *texts[:9], texts[0], None, "", " .,\n", "a", "É_a-b:C", " ".join(rng.choices(vocabulary, k=9000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], DOCS).repartition(5)


@pytest.fixture(scope="module")
def items(spark, texts):
    rows = [(i, t) for i, t in enumerate([*texts[3:9], None, "", "nowhereseen", "a", texts[-1]])]
    return spark.createDataFrame([*rows, rows[0], (1, "c"), (None, "b d")], "item_id long, text string")


def best_documents(texts, items, k):
    counts = [Counter(words(t)) for t in texts]
    lengths = [sum(c.values()) for c in counts]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    holding = Counter(w for c in counts for w in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(words(text))
    for item, terms in asked.items():
        scores = []
        for doc, (found, n) in enumerate(zip(counts, lengths, strict=True)):
            room = 50 + 50 * n * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                * (1000000000 * found[w] // (1000 * found[w] + 20 * room))
                for w in terms
                if w in found
            )
            scores.append((-score, doc))
        yield from ((item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1) if s)


@pytest.mark.parametrize("shard, chars", [(40, 1 << 24), (1 << 15, 2000)])
def test_search_matches_scoring_every_document(spark, monkeypatch, docs, items, texts, shard, chars):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard)
    monkeypatch.setattr(ranked_search, "ITEM_CHARS", chars)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    found = sorted(map(tuple, ranked_search.search(spark, docs, items, 20).collect()), key=str)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == sorted(best_documents(texts, map(tuple, items.collect()), 20), key=str)


def test_a_treap_bounds_every_square():
    rng = np.random.default_rng(1)
    row, column = np.divmod(rng.choice(90 * 200, 700, replace=False), 200)
    impact = rng.integers(1, 1000, 700)
    grid = np.zeros((128, 256), int)
    grid[row, column] = impact
    tree = ranked_search.K2Treap(row, column, impact)
    for level in range(7):
        side = 1 << level
        squares = grid.reshape(128 // side, side, 256 // side, side).max((1, 3))
        rows = np.arange(0, 128, side)
        assert np.array_equal(tree.greatest(level, rows, np.arange(256 // side)), squares.sum(0))


def test_search_of_empty_tables(spark, docs, items):
    assert ranked_search.search(spark, docs.limit(0), items).count() == 0
    assert ranked_search.search(spark, docs, items.limit(0)).count() == 0


def make_vectors():
    """Clusters around random centres, chains, copies and odd rows."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(25, 12))
    rows = [c + rng.normal(size=12) * s for c in centres for s in rng.uniform(0, 0.35, 14)]
    turn = np.linspace(0, 1.5, 12)
    rows += [np.cos(a) * np.eye(12)[0] + np.sin(a) * np.eye(12)[1] for a in turn]
    rows += [rows[0]] * 40 + [3 * rows[1], rows[2] * 1e-30]
    rows = [list(map(float, r)) for r in rows]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    return [*rows, *odd, [1.0, 2.0], [1.0, 2.0], [2.0, 1.0], [-0.0, 1.0], [0.0, 1.0]]


@pytest.mark.parametrize("block, leaf, fanout", [(8192, 512, 16), (16, 4, 2), (50, 7, 3)])
def test_near_vectors_match_all_pairs(spark, monkeypatch, block, leaf, fanout):
    for name, value in (("BLOCK", block), ("LEAF", leaf), ("FANOUT", fanout)):
        monkeypatch.setattr(vector_dedup, name, value)
    rows = make_vectors()
    links = [set() for _ in rows]
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if a and b and len(a) == len(b) and None not in a + b and np.isfinite(a + b).all() and any(a) and any(b):
                if np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                    links[i].add(j)
                    links[j].add(i)
    component = list(range(len(rows)))
    for i, near in enumerate(links):
        for j in near:
            old, new = sorted((component[i], component[j]), reverse=True)
            component = [new if c == old else c for c in component]
    given = [(i, v, "x", 0) for i, v in enumerate(rows)]
    vectors = spark.createDataFrame(given, "vec_id long, embedding array<double>, near string, copies int")
    found = sorted(map(tuple, vector_dedup.find_near_vectors(spark, vectors.repartition(4)).collect()))
    assert found == [(i, len(links[i]), component[i], component[i] == i) for i in range(len(rows))]


def test_near_vectors_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_dedup.find_near_vectors(spark, none).count() == 0


def drawn(texts, target, percent, least, seed):
    def features(text):
        w = words(text)
        return [*w, *map(" ".join, zip(w, w[1:], strict=False))]

    own, wanted = (
        Counter(zlib.crc32(f.encode()) % 10000 for t in x for f in features(t)) for x in (texts, target)
    )
    all_own, all_wanted = sum(own.values()), sum(wanted.values())
    rows = []
    for doc, text in enumerate(texts):
        found = [zlib.crc32(f.encode()) % 10000 for f in features(text)]
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (all_own + 10000) / ((own[b] + 1) * (all_wanted + 10000))))
            for b in found
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc, len(found), weight, weight + noise))
    able = sorted((r for r in rows if len(words(texts[r[0]])) >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(able[: percent * len(able) // 100], 1)}
    return [(*r, rank.get(r[0])) for r in rows]


@pytest.mark.parametrize("percent, pivots", [(25, 16), (100, 2), (0, 16)])
def test_sample_matches_sorting_every_document(spark, monkeypatch, docs, items, texts, percent, pivots):
    monkeypatch.setattr(importance_sample, "PIVOTS", pivots)
    found = importance_sample.resample(spark, docs, items, percent=percent)
    expected = drawn(texts, [r["text"] for r in items.collect()], percent, 20, 7)
    assert sorted(map(tuple, found.collect())) == expected


def test_sample_of_odd_tables(spark, docs, items):
    assert importance_sample.resample(spark, docs.limit(0), items).count() == 0
    assert importance_sample.resample(spark, docs, items.limit(0)).where("rank > 0").count() > 0
    again = docs.where("doc_id < 8").selectExpr("if(doc_id < 4, 5L, null) AS doc_id", "repeat(text, 20) AS text")
    ranks = importance_sample.resample(spark, again, items, percent=50).where("rank > 0").select("rank").collect()
    assert sorted(r[0] for r in ranks) == [1, 2, 3, 4]
