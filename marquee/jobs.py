"""Runnable jobs: each reads the store's tables under a folder and returns a DataFrame.

Every job takes ``(spark, root)`` plus its own parameters with defaults.
Jobs that persist a table write it below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.ranking import query_info, scored_pairs, default_rank
from marquee.functions.text import analyse_literal, query_lexemes
from marquee.operators import catalog as cat
from marquee.operators import (
    behaviour, evaluation, explain, feeds, layout, maintenance, profiles, quality, recommend, reports,
    segments as grouping,
)
from marquee.plans.storage import materialize, new_table_dir, publish, write_table
from marquee.sources.tables import Tables, refuse_partial_files
from marquee.streaming.rentals import merge_checked_rentals, merge_rentals

DEFAULT_CUTOFF = dt.datetime(2025, 7, 1)


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _history(tables: Tables) -> DataFrame:
    return feeds.rental_history(
        feeds.current_rentals(tables.rental), tables.inventory, tables.patron, tables.film
    )


def _films_seen(tables: Tables) -> DataFrame:
    """The history as ranking needs it: whether a film has a description, not its words."""
    film = tables.film.withColumn("description", F.when(F.col("description").isNotNull(), F.lit("")))
    return feeds.rental_history(feeds.current_rentals(tables.rental), tables.inventory, tables.patron, film)


def _numbered_catalog(spark: SparkSession, tables: Tables) -> cat.Catalog:
    """The analysed films for jobs that ask many queries."""
    return cat.with_lexeme_numbers(cat.stored_catalog(tables.film), _partitions(spark))


def _empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- feeds


def load_rental_feed(spark: SparkSession, root: str, table: str = "current_rental") -> DataFrame:
    """Current-rental table: each rental's latest landed version, published as ``table``."""
    current = feeds.current_rentals(refuse_partial_files(Tables(spark, root).rental, "rental"))
    return publish(current, table)


def load_payment_feed(spark: SparkSession, root: str, table: str = "distinct_payment") -> DataFrame:
    """Payment table: one row per payment_id, published as ``table``."""
    payments = feeds.distinct_payments(refuse_partial_files(Tables(spark, root).payment, "payment"))
    return publish(payments, table)


def rental_history(spark: SparkSession, root: str) -> DataFrame:
    """History table: current rentals whose copy, customer and film exist."""
    return write_table(_history(Tables(spark, root)), new_table_dir(spark, "rental_history"))


# ---------------------------------------------------------------- checks


def validate_catalogue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.validate_catalogue(t.category, t.film, t.film_category, t.inventory, t.patron)


def rental_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current rentals failing a reference or date rule, written apart."""
    t = Tables(spark, root)
    bad = quality.rental_quarantine(feeds.current_rentals(t.rental), t.patron, t.inventory)
    return write_table(bad, new_table_dir(spark, "rental_quarantine"))


def payment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Payments not tied to a current rental, written apart."""
    t = Tables(spark, root)
    bad = quality.payment_quarantine(
        feeds.distinct_payments(t.payment), feeds.current_rentals(t.rental)
    )
    return write_table(bad, new_table_dir(spark, "payment_quarantine"))


def check_new_rental_refs(
    spark: SparkSession, root: str, since: dt.datetime = DEFAULT_CUTOFF, table: str | None = None
) -> DataFrame:
    """Rentals landed since then that name unknown customers or copies.

    If there are none, the landed rentals are folded into the current-rental table at
    ``table``; otherwise it stays as it is. By default that is a new table of the
    rentals landed earlier.
    """
    t = Tables(spark, root)
    is_new = F.coalesce(F.col("last_update") >= F.lit(since), F.lit(False))
    if table is None:
        table = new_table_dir(spark, "current_rental")
        merge_rentals(t.rental.where(~is_new), table)
    batch = t.rental.where(is_new)
    try:
        merge_checked_rentals(batch, table, t.patron, t.inventory)
    except quality.CheckFailed as refused:
        return spark.read.parquet(refused.report)
    return quality.new_rental_ref_violations(batch, t.patron, t.inventory).limit(0)


def check_patron_deletes(
    spark: SparkSession, root: str, proposed: DataFrame | None = None
) -> DataFrame:
    """Proposed deletions (default: inactive patrons) that would orphan a profile."""
    t = Tables(spark, root)
    if proposed is None:
        proposed = t.patron.where(~F.col("active")).select("customer_id")
    return quality.blocked_patron_deletes(proposed, _history(t))


def first_time_renters(
    spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Customers all of whose history first landed at or after ``cutoff``."""
    t = Tables(spark, root)
    history = _history(t).join(feeds.first_landings(t.rental), "rental_id")
    return (
        history.groupBy("customer_id")
        .agg(
            F.sum(F.when(F.col("first_landed") >= F.lit(cutoff), 1).otherwise(0)).alias(
                "new_rentals"
            ),
            F.sum(F.when(F.col("first_landed") < F.lit(cutoff), 1).otherwise(0)).alias("old"),
            F.min(F.when(F.col("first_landed") >= F.lit(cutoff), F.col("rental_date"))).alias(
                "first_rental_date"
            ),
        )
        .where((F.col("old") == 0) & (F.col("new_rentals") > 0))
        .select("customer_id", F.col("new_rentals").cast("bigint"), "first_rental_date")
    )


def check_profile_not_null(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.profile_not_null_violations(profiles.profile_candidates(_history(t)))


# ---------------------------------------------------------------- profiles


def build_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Write the profile table: one profile per customer with history."""
    t = Tables(spark, root)
    return maintenance.rebuild_profiles(_history(t), new_table_dir(spark, "customer_film_profile"))


def preview_profile(spark: SparkSession, root: str, customer_id: int = 1) -> DataFrame:
    """One customer's profile text and vector; nothing is written."""
    t = Tables(spark, root)
    mine = _history(t).where(F.col("customer_id") == F.lit(customer_id))
    return profiles.profile_candidates(mine).select(
        "customer_id",
        F.col("all_rentals_description").alias("agg_description"),
        F.col("all_rentals_fulltext").alias("agg_fulltext"),
    )


def refresh_all(spark: SparkSession, root: str, lo: int = 1, hi: int = 10) -> DataFrame:
    """Rebuild every profile, then recompute the stored next-film view.

    Both are published, so a failed check leaves the old ones in place, and new ids
    continue above those of the profile table published before.
    """
    t = Tables(spark, root)
    rebuilt = maintenance.publish_profiles(_history(t), "customer_film_profile")
    view = maintenance.next_film(rebuilt, cat.stored_catalog(t.film), lo, hi, _partitions(spark))
    publish(view, "next_recommended_film")
    return rebuilt


# ---------------------------------------------------------------- text


def film_term_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Film vectors, stored as part of the analysed films that the ranking jobs read."""
    return cat.stored_films(Tables(spark, root).film).select("film_id", "fulltext")


def film_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings index, range-clustered by lexeme."""
    postings = cat.film_postings(Tables(spark, root).film)
    return layout.write_clustered(
        postings, new_table_dir(spark, "film_postings"), ["lexeme", "film_id", "position"],
        _partitions(spark),
    )


def corpus_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalogue_lexicon(Tables(spark, root).film)


def profile_query_terms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    catalog = cat.stored_catalog(t.film)
    return recommend.profile_query_terms(_history(t), catalog).select(
        F.col("query_id").alias("customer_id"), "lexeme"
    )


def proximity_rank(spark: SparkSession, root: str, queries: DataFrame | None = None) -> DataFrame:
    """Score of every film for each query text: (query_id, film_id, score, rank_key).

    ``queries`` is (query_id, text); by default the descriptions of films 1
    to 10. The result has one row per query and film.
    """
    t = Tables(spark, root)
    catalog = cat.stored_catalog(t.film)
    if queries is None:
        queries = catalog.films.where(F.col("film_id").between(1, 10)).select(
            F.col("film_id").alias("query_id"), F.col("description").alias("text")
        )
    return score_all_films(catalog, queries)


def score_all_films(catalog: cat.Catalog, queries: DataFrame) -> DataFrame:
    """Scores of every film for every query."""
    qterms = query_lexemes(queries, "query_id", "text")
    qinfo = materialize(query_info(queries, qterms))
    scored = scored_pairs(qterms, catalog.postings, catalog.broadcast_postings)
    d_score, d_rank = default_rank(F.col("is_null"), F.col("n_terms"), F.col("has_terms"))
    # Every film for every query is the requested output, so no join is smaller.
    grid = catalog.info.crossJoin(qinfo)
    return grid.join(scored, ["query_id", "film_id"], "left").select(
        "query_id",
        "film_id",
        F.when(F.col("rank_key").isNull(), d_score).otherwise(F.col("score")).alias("score"),
        F.coalesce(F.col("rank_key"), d_rank).alias("rank_key"),
    )


# ---------------------------------------------------------------- matching


def _one_query_result(catalog, qterms, is_null, n_terms, candidates, k, score_name):
    top = recommend.top_k_one(catalog, qterms, is_null, n_terms, candidates, k)
    return recommend.with_film_text(top, catalog).select(
        "film_id", "title", "description", F.col("score").alias(score_name)
    )


def similar_films(spark: SparkSession, root: str, film_id: int = 1, k: int = 5) -> DataFrame:
    """Films best matching one film's description, excluding that film."""
    t = Tables(spark, root)
    catalog = cat.stored_catalog(t.film)
    seed = catalog.films.where(F.col("film_id") == F.lit(film_id)).select("description").collect()
    if not seed:
        return _empty_like(
            spark, "film_id bigint, title string, description string, similarity double"
        )
    qterms = catalog.description_terms.where(F.col("film_id") == F.lit(film_id)).select(
        F.col("film_id").alias("query_id"), "lexeme"
    )
    n_terms = qterms.count()
    candidates = catalog.info.where(F.col("film_id") != F.lit(film_id)).select("film_id")
    return _one_query_result(
        catalog, qterms, seed[0][0] is None, n_terms, candidates, k, "similarity"
    )


def recommend_films(spark: SparkSession, root: str, customer_id: int = 1, k: int = 5) -> DataFrame:
    """Flagship: unseen films best matching one customer's profile text."""
    t = Tables(spark, root)
    catalog = cat.stored_catalog(t.film)
    mine = materialize(_history(t).where(F.col("customer_id") == F.lit(customer_id)))
    qterms = recommend.profile_query_terms(mine, catalog)
    info = recommend.profile_query_info(mine, qterms).collect()
    if not info:
        return _empty_like(
            spark, "film_id bigint, title string, description string, similarity_score double"
        )
    seen = mine.select("film_id").distinct()
    candidates = catalog.info.select("film_id").join(seen, "film_id", "left_anti")
    return _one_query_result(
        catalog, qterms, info[0]["is_null"], info[0]["n_terms"], candidates, k, "similarity_score"
    )


def rank_rented_films(
    spark: SparkSession, root: str, customer_id: int = 1, k: int = 5
) -> DataFrame:
    """A customer's own rentals scored against their profile (seen films kept)."""
    t = Tables(spark, root)
    catalog = cat.stored_catalog(t.film)
    mine = materialize(_history(t).where(F.col("customer_id") == F.lit(customer_id)))
    qterms = recommend.profile_query_terms(mine, catalog)
    info = recommend.profile_query_info(mine, qterms).collect()
    if not info:
        return _empty_like(
            spark, "film_id bigint, title string, description string, similarity_score double"
        )
    candidates = mine.select("film_id")
    return _one_query_result(
        catalog, qterms, info[0]["is_null"], info[0]["n_terms"], candidates, k, "similarity_score"
    )


def search_films(
    spark: SparkSession,
    root: str,
    text: str | None = "a reckless beekeeper near the salt flats",
    k: int = 5,
) -> DataFrame:
    """Best films for a free-text query; film vectors include titles."""
    t = Tables(spark, root)
    catalog = cat.stored_catalog(t.film)
    qterms = analyse_literal(spark, text).select(F.lit(0).cast("bigint").alias("query_id"), "lexeme")
    qterms = materialize(qterms)
    n_terms = qterms.count()
    candidates = catalog.info.select("film_id")
    return _one_query_result(catalog, qterms, text is None, n_terms, candidates, k, "similarity_score")


def next_recommended_film(
    spark: SparkSession, root: str, lo: int | None = 1, hi: int | None = 10
) -> DataFrame:
    """Store the best film per profiled customer in [lo, hi] as the next-film view."""
    t = Tables(spark, root)
    catalog = _numbered_catalog(spark, t)
    history = _films_seen(t)
    if lo is not None:
        history = history.where(F.col("customer_id") >= lo)
    if hi is not None:
        history = history.where(F.col("customer_id") <= hi)
    qterms, qinfo, _ = recommend.profile_queries(history, catalog)
    best = recommend.top_k_all(catalog, qterms, qinfo, None, 1, _partitions(spark))
    view = qinfo.select(F.col("query_id").alias("customer_id")).join(
        best.select(F.col("query_id").alias("customer_id"), "film_id"), "customer_id", "left"
    )
    return publish(view, "next_recommended_film")


def next_film_all_customers(spark: SparkSession, root: str) -> DataFrame:
    """The next-film view over every profiled customer."""
    return next_recommended_film(spark, root, None, None)


def recommend_all_customers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """recommend_films for every profiled customer, written as one table."""
    t = Tables(spark, root)
    catalog = _numbered_catalog(spark, t)
    ranked = recommend.top_k_all(catalog, *recommend.profile_queries(_films_seen(t), catalog), k, _partitions(spark))
    out = ranked.select(
        F.col("query_id").alias("customer_id"), "rank", "film_id",
        F.col("score").alias("similarity_score"),
    )
    return write_table(out, new_table_dir(spark, "recommendation"))


def recommend_all_customers_approx(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Approximate recommendations for every profiled customer (see reports.approx)."""
    t = Tables(spark, root)
    catalog = _numbered_catalog(spark, t)
    out = reports.approx_recommendations(catalog, _films_seen(t), k, _partitions(spark))
    return write_table(out, new_table_dir(spark, "recommendation_approx"))


def recommend_all_customers_budgeted(
    spark: SparkSession, root: str, k: int = 5, target: float = 0.95
) -> DataFrame:
    """Recommendations of which a mean share ``target`` must be among each customer's best."""
    t = Tables(spark, root)
    catalog = _numbered_catalog(spark, t)
    queries = recommend.profile_queries(_films_seen(t), catalog)
    ranked = recommend.top_k_budgeted(catalog, *queries, k, _partitions(spark), target)
    out = ranked.select(
        F.col("query_id").alias("customer_id"), "rank", "film_id",
        F.col("score").alias("similarity_score"),
    )
    return write_table(out, new_table_dir(spark, "recommendation"))


def explain_recommendations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The matching lexemes of every recommendation and the rented film that holds most of them."""
    t = Tables(spark, root)
    catalog = cat.stored_catalog(t.film)
    qterms, qinfo, seen = recommend.profile_queries(_films_seen(t), catalog)
    ranked = recommend.top_k_all(catalog, qterms, qinfo, seen, k, _partitions(spark))
    recommended = materialize(ranked.select(F.col("query_id").alias("customer_id"), "rank", "film_id"))
    return explain.explain(recommended, catalog, qterms, seen)


def evaluate_recommendations(
    spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF, k: int = 5
) -> DataFrame:
    """How many films that customers rent from ``cutoff`` on were foretold by earlier rentals.

    One row for recommendations by profile text, one for the most rented films.
    """
    t = Tables(spark, root)
    landed = feeds.first_landings(t.rental)
    history = materialize(
        _films_seen(t).join(landed, "rental_id").select("customer_id", "film_id", "first_landed", "description")
    )
    is_new = F.col("first_landed") >= F.lit(cutoff)
    old = history.where(~is_new)
    later = materialize(evaluation.later_films(old, history.where(is_new)))
    judged = materialize(later.select("customer_id").distinct())
    own = old.join(judged, "customer_id", "left_semi")
    catalog = _numbered_catalog(spark, t)
    by_profile = recommend.top_k_all(catalog, *recommend.profile_queries(own, catalog), k, _partitions(spark))
    proposals = {
        "profile": by_profile.withColumnRenamed("query_id", "customer_id"),
        "popular": evaluation.most_rented(old, t.film, judged, k, _partitions(spark)),
    }
    return evaluation.judge({name: p.select("customer_id", "rank", "film_id") for name, p in proposals.items()}, later)


def films_rented_together(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every film the k films with the most similar set of renters."""
    return behaviour.rented_together(_history(Tables(spark, root)), k)


def learn_customer_tastes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """k unseen films per customer by tastes learnt from who rented what."""
    proposed = behaviour.tastes(_history(Tables(spark, root)), k, _partitions(spark))
    return write_table(proposed, new_table_dir(spark, "taste_recommendation"))


def segment_customers(spark: SparkSession, root: str, segments: int = 8) -> DataFrame:
    """Customers in groups whose profiles speak of the same things."""
    return grouping.segment_customers(profile_query_terms(spark, root), segments)


def similar_films_all(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """similar_films for every film, written as one table."""
    t = Tables(spark, root)
    catalog = _numbered_catalog(spark, t)
    qterms = recommend.film_query_terms(catalog)
    qinfo = recommend.film_query_info(catalog)
    itself = catalog.info.select(F.col("film_id").alias("query_id"), "film_id")
    ranked = recommend.top_k_all(catalog, qterms, qinfo, itself, k, _partitions(spark))
    out = ranked.select(
        F.col("query_id").alias("film_id"), "rank",
        F.col("film_id").alias("similar_film_id"), F.col("score").alias("similarity"),
    )
    return write_table(out, new_table_dir(spark, "similar_film"))


# ---------------------------------------------------------------- reports and layout


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.sales_by_category(
        feeds.distinct_payments(t.payment), feeds.current_rentals(t.rental),
        t.inventory, t.film, t.film_category, t.category,
    )


def _built_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's profile, also of those whose films all lack descriptions.

    Such a customer blocks the write of the profile table, but not a search or a layout:
    it has no lexeme to index and keeps its row.
    """
    path = new_table_dir(spark, "customer_film_profile")
    return maintenance.rebuild_profiles(_history(Tables(spark, root)), path, check=False)


def profile_term_index(spark: SparkSession, root: str) -> DataFrame:
    stored = _built_profiles(spark, root)
    return layout.profile_term_index(
        stored, new_table_dir(spark, "profile_term_index"), _partitions(spark)
    )


def profile_key_layout(spark: SparkSession, root: str) -> DataFrame:
    stored = _built_profiles(spark, root)
    return layout.profile_key_layout(
        stored, new_table_dir(spark, "customer_film_profile_by_key"), _partitions(spark)
    )


def profiles_matching_text(
    spark: SparkSession, root: str, text: str | None = "a reckless lighthouse keeper"
) -> DataFrame:
    stored = _built_profiles(spark, root)
    index = layout.profile_term_index(
        stored, new_table_dir(spark, "profile_term_index"), _partitions(spark)
    )
    return layout.profiles_holding_all(index, analyse_literal(spark, text))
