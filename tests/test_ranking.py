import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.functions.ranking import EVIDENCE, MAX_DISTANCE, pair_evidence
from marquee.operators.catalog import build_catalog, film_document

import brute

# Document, query, expected score (six places).
CASES = [
    ("red fox", "red fox", 0.0991032),
    ("red fox", "fox red red owl", 0.0991032),
    ("red and fox", "red fox", 0.0985009),
    ("red fox red", "red fox", 0.1883850),
    ("red fox den", "red fox den", 0.2683298),
    ("red fox", "fox", 0.0607927),
    ("fox red fox", "fox", 0.0759909),
    ("red fox", "red owl", 1e-20),
    ("red fox", "the and", 0.0),
]


def _film_table(spark, docs):
    rows = [(i + 1, "", d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "film_id long, title string, description string")


@pytest.mark.parametrize("doc,query,expected", CASES)
def test_hand_cases(spark, doc, query, expected):
    catalog = build_catalog(_film_table(spark, [doc]))
    queries = spark.createDataFrame([(1, query)], "query_id long, text string")
    (row,) = jobs.score_all_films(catalog, queries).collect()
    assert row.score == pytest.approx(expected, abs=5e-8)


def test_evidence_horizon_is_exact():
    assert MAX_DISTANCE == 85
    assert all(e > 0 for e in EVIDENCE)
    assert all(pair_evidence(d) == 0 for d in range(MAX_DISTANCE + 1, 200))


def test_null_query_scores_null(spark):
    catalog = build_catalog(_film_table(spark, ["red fox", None]))
    queries = spark.createDataFrame([(1, None)], "query_id long, text string")
    rows = jobs.score_all_films(catalog, queries).collect()
    assert all(r.score is None and r.rank_key == -2 for r in rows)


def test_proximity_rank_matches_plain_python(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    film = spark.read.parquet(f"{root}/film.parquet")
    docs = {r.film_id: brute.vector(r.doc) for r in film_document(film).collect()}
    texts = {r.film_id: r.description for r in film.where("film_id <= 10").collect()}
    got = jobs.proximity_rank(spark, root).collect()
    assert len(got) == len(texts) * len(docs)
    for r in got:
        score, key = brute.score(texts[r.query_id], docs[r.film_id])
        assert r.rank_key == key, (r.query_id, r.film_id)
        if score is None:
            assert r.score is None
        else:
            assert math.isclose(r.score, score, rel_tol=1e-12, abs_tol=1e-300)


def _brute_top(query, candidates, docs, k):
    scored = []
    for fid in candidates:
        s, key = brute.score(query, docs[fid])
        scored.append((-key, fid, s))
    scored.sort()
    return [(fid, s) for _, fid, s in scored[:k]]


def test_recommend_all_customers_matches_plain_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    film = spark.read.parquet(f"{root}/film.parquet")
    docs = {r.film_id: brute.vector(r.doc) for r in film_document(film).collect()}
    history = jobs.rental_history(spark, root).collect()
    seen, descs = {}, {}
    for h in history:
        seen.setdefault(h.customer_id, set()).add(h.film_id)
        descs.setdefault(h.customer_id, []).append((h.film_id, h.description))
    got = {}
    for r in jobs.recommend_all_customers(spark, root).collect():
        got.setdefault(r.customer_id, []).append((r.rank, r.film_id, r.similarity_score))
    assert set(got) == set(seen)
    for cid, rows in got.items():
        parts = [d for _, d in sorted(descs[cid], key=lambda x: x[0]) if d is not None]
        text = " ".join(parts) if parts else None
        unseen = [f for f in docs if f not in seen[cid]]
        expected = _brute_top(text, unseen, docs, 5)
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(expected) + 1))
        assert [r[1] for r in rows] == [e[0] for e in expected], cid
        for r, e in zip(rows, expected):
            assert r[2] == pytest.approx(e[1], rel=1e-12)


def test_similar_films_all_matches_plain_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    film = spark.read.parquet(f"{root}/film.parquet")
    docs = {r.film_id: brute.vector(r.doc) for r in film_document(film).collect()}
    texts = {r.film_id: r.description for r in film.collect()}
    got = {}
    for r in jobs.similar_films_all(spark, root).collect():
        got.setdefault(r.film_id, []).append((r.rank, r.similar_film_id))
    for fid, rows in got.items():
        expected = _brute_top(texts[fid], [f for f in docs if f != fid], docs, 5)
        assert [x[1] for x in sorted(rows)] == [e[0] for e in expected], fid


def test_search_films_with_and_without_terms(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    film = spark.read.parquet(f"{root}/film.parquet")
    docs = {r.film_id: brute.vector(r.doc) for r in film_document(film).collect()}
    text = "a reckless beekeeper near the salt flats"
    got = [(r.film_id, r.similarity_score) for r in jobs.search_films(spark, root, text).collect()]
    expected = _brute_top(text, list(docs), docs, 5)
    assert [g[0] for g in got] == [e[0] for e in expected]
    empty = jobs.search_films(spark, root, "the and of").collect()
    assert [r.film_id for r in empty] == sorted(docs)[:5]
    assert all(r.similarity_score == 0.0 for r in empty)
    nothing = jobs.search_films(spark, root, None).collect()
    assert all(r.similarity_score is None for r in nothing)


@pytest.mark.parametrize("first_prefix", [2, 5, 64])
def test_bound_pruning_matches_full_join(spark, data_dir, first_prefix):
    from marquee.operators import recommend
    from marquee.operators.feeds import current_rentals, rental_history
    from marquee.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.01")
    catalog = build_catalog(t.film)
    history = rental_history(current_rentals(t.rental), t.inventory, t.patron, t.film)
    history = history.where(F.col("customer_id") < 120)
    qterms = recommend.profile_query_terms(history, catalog)
    qinfo = recommend.profile_query_info(history, qterms)
    seen = history.select(F.col("customer_id").alias("query_id"), "film_id")
    cols = ["query_id", "rank", "film_id", "rank_key"]
    pruned = recommend.top_k_all(catalog, qterms, qinfo, seen, 5, 8, first_prefix).select(cols)
    full = recommend.top_k_all(catalog, qterms, qinfo, seen, 5, 8, 0).select(cols)
    assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, full.collect()))


def test_a_profile_is_one_row_however_many_words_its_films_share(spark):
    """Made-up films and rentals; customer 3 only rented a film without a description."""
    from marquee.operators import recommend

    texts = {1: "red fox den", 2: "red fox river", 3: None, 4: "the", 5: "red river den"}
    films = spark.createDataFrame([(i, "", d) for i, d in texts.items()], "film_id long, title string, description string")
    rented = [(1, 1), (1, 1), (1, 2), (1, 3), (2, 4), (3, 3)]
    history = spark.createDataFrame(
        [(c, f, texts[f]) for c, f in rented], "customer_id long, film_id long, description string"
    )
    catalog = build_catalog(films)
    terms, info, seen = recommend.profile_queries(history, catalog)
    assert {r.query_id: sorted(r.lexemes) for r in terms.collect()} == {1: ["den", "fox", "red", "river"], 2: [], 3: []}
    assert terms.count() == seen.count() == 3
    assert sorted(map(tuple, info.collect())) == [(1, False, 4), (2, False, 0), (3, True, 0)]
    assert {r.query_id: sorted(r.excluded) for r in seen.collect()} == {1: [1, 2, 3], 2: [4], 3: [3]}
    best = recommend.top_k_all(catalog, terms, info, seen, 2, 4).select("query_id", "rank", "film_id")
    assert sorted(map(tuple, best.collect())) == [(1, 1, 5), (1, 2, 4), (2, 1, 1), (2, 2, 2), (3, 1, 1), (3, 2, 2)]


@pytest.mark.parametrize("broadcast_limit", [0, 500_000])
def test_numbered_lexemes_give_the_films_that_words_give(spark, monkeypatch, broadcast_limit):
    """Made-up films, some without text or with one word; numbers take the words' place in every list."""
    from marquee.operators import catalog as cat
    from marquee.operators import recommend

    monkeypatch.setattr(cat, "BROADCAST_LEXEMES", broadcast_limit)
    texts = ["red fox den", "red fox river", None, "the", "red river den", "fox", "den of a red fox"]
    films = _film_table(spark, texts)
    rented = films.where("film_id IN (1, 3, 4, 6)")
    history = rented.select((F.col("film_id") % 3).alias("customer_id"), "film_id", "description")
    words = build_catalog(films)
    numbers = cat.with_lexeme_numbers(words, 4)
    found = []
    for catalog in (words, numbers):
        terms, info, seen = recommend.profile_queries(history, catalog)
        best = recommend.top_k_all(catalog, terms, info, seen, 3, 4, 2)
        found.append((sorted(map(tuple, info.collect())), sorted(map(str, best.collect()))))
    assert dict(terms.dtypes)["lexemes"] == "array<int>"
    assert found[0] == found[1]
    assert numbers.postings.count() == words.postings.count()
