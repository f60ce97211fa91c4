"""End-to-end behaviour on a hand-sized store (see shop.py)."""

import tempfile

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators import feeds
from marquee.operators.quality import CheckFailed
from marquee.sources.tables import Tables

from shop import write_shop


@pytest.fixture(scope="module")
def shop(spark):
    return write_shop(spark, tempfile.mkdtemp(prefix="shop-"))


def _history(spark, root):
    t = Tables(spark, root)
    return feeds.rental_history(feeds.current_rentals(t.rental), t.inventory, t.patron, t.film)


def test_profile_text_and_fused_vector(spark, shop):
    (row,) = jobs.preview_profile(spark, shop, 1).collect()
    assert row.agg_description == "red fox red fox owl den"
    assert {e.lexeme: list(e.positions) for e in row.agg_fulltext} == {
        "den": [4], "foxowl": [3], "foxr": [2], "red": [1],
    }


def test_recommend_fills_with_unmatched_films(spark, shop):
    rows = jobs.recommend_films(spark, shop, 1).collect()
    assert [r.film_id for r in rows] == [3, 4, 5, 6]
    assert rows[2].similarity_score == 1e-20
    assert rows[3].similarity_score == 0.0


def test_similar_films_orders_ties_by_id(spark, shop):
    rows = jobs.similar_films(spark, shop, 1).collect()
    assert [r.film_id for r in rows] == [3, 4, 2, 5, 6]


def test_unknown_seed_or_customer_gives_nothing(spark, shop):
    assert jobs.recommend_films(spark, shop, 2).count() == 0
    assert jobs.similar_films(spark, shop, 99).count() == 0


def test_next_film_includes_seen_films(spark, shop):
    got = sorted(tuple(r) for r in jobs.next_recommended_film(spark, shop).collect())
    assert got == [(1, 3)]
    got = sorted(tuple(r) for r in jobs.next_recommended_film(spark, shop, 1, 11).collect())
    assert got == [(1, 3), (11, 5)]


def test_bulk_jobs_fill_like_single_queries(spark, shop):
    recs = jobs.recommend_all_customers(spark, shop).orderBy("customer_id", "rank").collect()
    assert [(r.customer_id, r.film_id) for r in recs] == [
        (1, 3), (1, 4), (1, 5), (1, 6), (11, 1), (11, 2), (11, 3), (11, 4), (11, 6),
    ]
    sims = jobs.similar_films_all(spark, shop).where("film_id = 1").orderBy("rank").collect()
    assert [r.similar_film_id for r in sims] == [3, 4, 2, 5, 6]


def test_rank_rented_films_keeps_one_row_per_rental(spark, shop):
    rows = jobs.rank_rented_films(spark, shop, 1).collect()
    assert sorted(r.film_id for r in rows) == [1, 1, 2]


def test_sales_fan_out_by_category_name(spark, shop):
    rows = [(r.category, str(r.total_sales)) for r in jobs.sales_by_category(spark, shop).collect()]
    assert rows == [("Sea", "8.00"), ("Nature", "7.00"), ("Night", "4.00")]


def test_profile_term_index_round_trips(spark, shop):
    index = jobs.profile_term_index(spark, shop)
    profiles = jobs.build_profiles(spark, shop)
    back = (
        index.groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("lexeme", "positions"))).alias("v"))
        .join(profiles, "customer_id")
        .where(F.col("v") != F.col("all_rentals_fulltext"))
    )
    assert back.count() == 0
    matches = jobs.profiles_matching_text(spark, shop, "Red den").collect()
    assert [r.customer_id for r in matches] == [1]
    assert jobs.profiles_matching_text(spark, shop, "the").count() == 0


def test_layouts_and_search_take_customers_without_text(spark):
    root = write_shop(spark, tempfile.mkdtemp(prefix="shop-"), [(1, 10, 1, "1.00"), (2, 60, 2, "3.00")])
    layout = {r.customer_id: r.all_rentals_description for r in jobs.profile_key_layout(spark, root).collect()}
    assert layout == {1: "red fox", 2: None}
    assert {r.customer_id for r in jobs.profile_term_index(spark, root).collect()} == {1}
    assert [r.customer_id for r in jobs.profiles_matching_text(spark, root, "fox").collect()] == [1]
