"""Queries built on who rented what, compared with plain Python or hand-made customers."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from marquee import jobs
from marquee.operators import behaviour, evaluation, feeds, recommend
from marquee.operators.catalog import build_catalog, film_document
from marquee.sources.tables import Tables
from shop import write_shop


def _partners(pairs, k):
    renters = defaultdict(set)
    for customer, film in pairs:
        renters[film].add(customer)
    out = []
    for film, mine in renters.items():
        near = sorted(
            (-len(mine & other) / len(mine | other), partner, len(mine & other))
            for partner, other in renters.items() if partner != film and mine & other
        )
        out += [(film, i, p, n, -s) for i, (s, p, n) in enumerate(near[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("heavy_films", [0, 4, 8, 1000])
def test_partners_equal_plain_python_with_heavy_customers(spark, heavy_films):
    draw = random.Random(heavy_films)
    pairs = [(c, draw.randrange(30)) for c in range(25) for _ in range(draw.choice([1, 3, 5, 9]))]
    pairs += [(99, film) for film in range(40)] + [(98, film) for film in range(20, 45)]
    history = spark.createDataFrame(pairs, "customer_id long, film_id long")
    got = sorted(map(tuple, behaviour.rented_together(history, 4, heavy_films).collect()))
    assert got == _partners(pairs, 4)


def test_partners_of_a_whole_store(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pairs = [(r.customer_id, r.film_id) for r in jobs.rental_history(spark, root).collect()]
    assert sorted(map(tuple, jobs.films_rented_together(spark, root).collect())) == _partners(pairs, 5)


def test_tastes_foretell_later_rentals_better_than_popularity(spark):
    """Made-up customers rent films of their own kind; each kind's films are rented alike."""
    draw = random.Random(3)
    old, new = [], []
    for customer in range(120):
        kind = customer % 4
        films = draw.sample(range(kind * 15, kind * 15 + 15), 9)
        old += [(customer, film) for film in films[:6]]
        new += [(customer, film) for film in films[6:]]
    columns = "customer_id long, film_id long"
    before, after = spark.createDataFrame(old, columns), spark.createDataFrame(new, columns)
    proposed = behaviour.tastes(before, 5, 4).cache()
    rows = proposed.collect()
    assert len(rows) == 120 * 5 and not {(r.customer_id, r.film_id) for r in rows} & set(old)
    later = evaluation.later_films(before, after)
    popular = evaluation.most_rented(before, before.select("film_id").distinct(), before.select("customer_id").distinct(), 5, 4)
    figures = {r.method: r for r in evaluation.judge({"tastes": proposed, "popular": popular}, later).collect()}
    assert figures["tastes"].recall > 2 * figures["popular"].recall
    assert behaviour.tastes(before.limit(0), 5, 4).count() == 0


def test_figures_of_hand_made_customers(spark):
    later = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (3, 13)], "customer_id long, film_id long")
    proposed = spark.createDataFrame(
        [(1, 1, 9), (1, 2, 10), (2, 1, 12), (2, 2, 9), (3, 1, 9)], "customer_id long, rank int, film_id long"
    )
    (row,) = evaluation.judge({"made": proposed}, later).collect()
    assert (row.method, row.customers, row.hits) == ("made", 3, 2)
    assert row.hit_rate == pytest.approx(2 / 3)
    assert row.recall == pytest.approx((1 / 2 + 1) / 3)
    assert row.mean_reciprocal_rank == pytest.approx((1 / 2 + 1) / 3)
    (row,) = evaluation.judge({"made": proposed}, later.limit(0)).collect()
    assert tuple(row) == ("made", 0, 0, None, None, None)


def test_evaluation_judges_customers_by_their_later_films(spark):
    root = write_shop(spark, tempfile.mkdtemp(prefix="shop-"), [
        (1, 10, 1, "1.00"), (2, 20, 2, "1.00"), (3, 20, 2, "1.00"),  # films 1, 2, 2
        (4, 30, 1, "1.00"), (5, 10, 1, "1.00"), (6, 50, 11, "1.00"),  # later: film 3, film 1 again, a first-timer
    ])
    rows = {r.method: r for r in jobs.evaluate_recommendations(spark, root, dt.datetime(2024, 3, 5), 1).collect()}
    # "red fox" matches film 3 best; the most rented film that customer 1 has not seen is 2.
    assert tuple(rows["profile"]) == ("profile", 1, 1, 1.0, 1.0, 1.0)
    assert tuple(rows["popular"]) == ("popular", 1, 0, 0.0, 0.0, 0.0)


def test_explanations_equal_plain_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    film = spark.read.parquet(f"{root}/film.parquet")
    docs = {r.film_id: brute.vector(r.doc) for r in film_document(film).collect()}
    own = {r.film_id: set(brute.vector(r.description) or ()) for r in film.collect()}
    seen = defaultdict(set)
    for r in jobs.rental_history(spark, root).collect():
        seen[r.customer_id].add(r.film_id)
    rows = jobs.explain_recommendations(spark, root).collect()
    ranked = {(r.customer_id, r.rank): r.film_id for r in jobs.recommend_all_customers(spark, root).collect()}
    assert {(r.customer_id, r.rank): r.film_id for r in rows} == ranked
    for r in rows:
        profile = set().union(*(own[f] for f in seen[r.customer_id]))
        matched = sorted(profile & set(docs[r.film_id] or ()), key=str.encode)
        assert r.matched_lexemes == matched
        shared, because = max((len(own[f] & set(matched)), -f) for f in seen[r.customer_id])
        assert (r.because_film_id, r.shared_lexemes) == ((-because, shared) if matched else (None, 0))


@pytest.mark.parametrize("target", [0.8, 0.95, 1.0])
def test_budgeted_recommendations_keep_their_recall(spark, data_dir, target):
    t = Tables(spark, f"{data_dir}/sf0.01")
    catalog = build_catalog(t.film)
    history = feeds.rental_history(feeds.current_rentals(t.rental), t.inventory, t.patron, t.film)
    qterms = recommend.profile_query_terms(history, catalog)
    qinfo = recommend.profile_query_info(history, qterms)
    seen = history.select(F.col("customer_id").alias("query_id"), "film_id").distinct()
    exact, budgeted = defaultdict(list), defaultdict(list)
    for r in recommend.top_k_all(catalog, qterms, qinfo, seen, 5, 8).collect():
        exact[r.query_id].append(r)
    for r in recommend.top_k_budgeted(catalog, qterms, qinfo, seen, 5, 8, target, sample_size=60).collect():
        budgeted[r.query_id].append(r)
    assert {q: len(rows) for q, rows in budgeted.items()} == {q: len(rows) for q, rows in exact.items()}
    recalls = []
    for query, rows in budgeted.items():
        least = min(r.rank_key for r in exact[query])
        recalls.append(sum(r.rank_key >= least for r in rows) / len(rows))
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda r: (-r.rank_key, r.film_id))
        assert len({r.film_id for r in rows}) == len(rows)
    assert sum(recalls) / len(recalls) >= target


class _Stop(Exception):
    pass


def test_refreshed_profiles_continue_their_ids(spark):
    root = write_shop(spark, tempfile.mkdtemp(prefix="shop-"))
    first, second = (
        {r.customer_id: r for r in jobs.refresh_all(spark, root).collect()} for _ in range(2)
    )
    assert set(first) == set(second) == {1, 11}
    assert min(r.customer_film_profile_id for r in second.values()) > max(
        r.customer_film_profile_id for r in first.values()
    )
    assert {c: r.all_rentals_fulltext for c, r in first.items()} == {c: r.all_rentals_fulltext for c, r in second.items()}
    view = {r.customer_id: r.film_id for r in spark.table("next_recommended_film").collect()}
    assert view == {r.customer_id: r.film_id for r in jobs.next_recommended_film(spark, root).collect()}
