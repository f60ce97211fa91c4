"""Top-k film matching for one query or for every query of a table.

A query is a text: a film's description, a customer's profile text or a
free-text search. Its distinct lexemes meet the film postings in an
equi-join (``scored_pairs``); films that share too few lexemes keep their
rule's default score, so the best k are found without scoring every pair:

* one query: candidate films left-join the scored pairs and the best k are
  taken with a per-partition top-k;
* many queries: scored pairs are ranked per query; queries with fewer than k
  scored films take the rest from a fixed film ordering (non-empty films
  first when the default is 1e-20, plain film_id order otherwise), skipping
  their excluded and already scored films.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.best_films import best_films
from marquee.functions.ranking import (
    default_rank,
    evidence_score,
    film_upper_bounds,
    scored_pairs,
)
from marquee.operators.catalog import Catalog
from marquee.plans.keys import dense_index
from marquee.plans.storage import materialize

# Films first examined per query, of those ordered by their score bound, and how
# much longer each next prefix is. Prefixes grow until they hold every film.
FIRST_PREFIX, PREFIX_GROWTH = 128, 16
# Queries answered exactly to learn how many films the others must be scored against.
SAMPLED_QUERIES = 400

RANKED_SCHEMA = "query_id bigint, rank int, film_id bigint, score double, rank_key bigint"


def profile_query_terms(history: DataFrame, catalog: Catalog) -> DataFrame:
    """(query_id = customer_id, lexeme): the lexemes of each profile text.

    Space-joined descriptions never fuse words, so the profile's lexemes are
    the union of its films' description lexemes; the joined text is never
    built for ranking.
    """
    seen = history.select("customer_id", "film_id").distinct()
    return _rows(_union_of_films(seen, catalog), "lexeme", "lexemes")


def _union_of_films(seen: DataFrame, catalog: Catalog, *more: Column) -> DataFrame:
    """(query_id, lexemes) and ``more`` sums per customer of ``seen`` (customer_id, film_id).

    A film's lexemes reach its renters as one list: a row for each would take many times
    the space, since popular films are rented by many.
    """
    lists = catalog.description_terms.groupBy("film_id").agg(F.collect_set("lexeme").alias("lexemes"))
    return (
        seen.join(lists, "film_id", "left")
        .groupBy(F.col("customer_id").alias("query_id"))
        .agg(F.array_distinct(F.flatten(F.collect_list("lexemes"))).alias("lexemes"), *more)
    )


def profile_queries(history: DataFrame, catalog: Catalog) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each customer's profile as a query: the terms, info and excluded films of ``top_k_all``.

    The three are columns of one stored table with a row per customer; excluded are the
    films of ``history`` (customer_id, film_id, description).
    """
    seen = history.groupBy("customer_id", "film_id").agg(F.count("description").alias("texts"))
    queries = materialize(
        _union_of_films(
            seen, catalog, (F.sum("texts") == 0).alias("is_null"), F.collect_list("film_id").alias("excluded")
        )
    )
    info = queries.select("query_id", "is_null", F.size("lexemes").cast("bigint").alias("n_terms"))
    return queries.select("query_id", "lexemes"), info, queries.select("query_id", "excluded")


def _lists(rows: DataFrame, one: str, many: str) -> DataFrame:
    """(query_id, many): the values of ``one`` as a list per query, if they are not yet."""
    return rows if many in rows.columns else rows.groupBy("query_id").agg(F.collect_set(one).alias(many))


def _rows(lists: DataFrame, one: str, many: str) -> DataFrame:
    """(query_id, one): the values of each query's list as rows, if they are not yet."""
    return lists.select("query_id", F.explode(many).alias(one)) if many in lists.columns else lists


def profile_query_info(history: DataFrame, qterms: DataFrame) -> DataFrame:
    """(query_id, is_null, n_terms) per customer with history.

    The profile text is NULL exactly when every description in the history is.
    """
    per_customer = history.groupBy(F.col("customer_id").alias("query_id")).agg(
        (F.count("description") == 0).alias("is_null")
    )
    counts = qterms.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_terms"))
    return per_customer.join(counts, "query_id", "left").select(
        "query_id", "is_null", F.coalesce(F.col("n_terms"), F.lit(0)).cast("bigint").alias("n_terms")
    )


def film_query_terms(catalog: Catalog) -> DataFrame:
    """(query_id = film_id, lexeme) of each film's description."""
    return catalog.description_terms.select(F.col("film_id").alias("query_id"), "lexeme")


def film_query_info(catalog: Catalog) -> DataFrame:
    counts = catalog.description_terms.groupBy(F.col("film_id").alias("query_id")).agg(
        F.count(F.lit(1)).alias("n_terms")
    )
    return catalog.films.select(
        F.col("film_id").alias("query_id"), F.col("description").isNull().alias("is_null")
    ).join(counts, "query_id", "left").select(
        "query_id", "is_null", F.coalesce(F.col("n_terms"), F.lit(0)).cast("bigint").alias("n_terms")
    )


def top_k_one(
    catalog: Catalog,
    qterms: DataFrame,
    is_null: bool,
    n_terms: int,
    candidates: DataFrame,
    k: int,
) -> DataFrame:
    """Best k candidates for one query: (film_id, score, rank_key), best first.

    ``candidates`` holds a ``film_id`` column and may repeat films (one row per
    rental); ties go to the lower film_id.
    """
    scored = scored_pairs(qterms, catalog.postings, broadcast_postings=False).drop("query_id")
    d_score, d_rank = default_rank(F.lit(is_null), F.lit(n_terms), F.col("has_terms"))
    ranked = (
        candidates.join(catalog.info, "film_id")
        .join(scored, "film_id", "left")
        .select(
            "film_id",
            F.when(F.col("rank_key").isNull(), d_score).otherwise(F.col("score")).alias("score"),
            F.coalesce(F.col("rank_key"), d_rank).alias("rank_key"),
        )
    )
    return ranked.orderBy(F.desc("rank_key"), F.asc("film_id")).limit(k)


def with_film_text(top: DataFrame, catalog: Catalog) -> DataFrame:
    """Attach title and description after the top-k, then restore the order."""
    return top.join(catalog.films, "film_id").orderBy(F.desc("rank_key"), F.asc("film_id"))


def film_orderings(catalog: Catalog, partitions: int) -> DataFrame:
    """(mode, idx, film_id, has_terms): two dense film orderings used for fill.

    Mode 'a' puts films with terms first (their default beats empty films'),
    mode 'b' is plain film_id order.
    """
    info = catalog.info
    a = dense_index(
        info.withColumn("_empty", ~F.col("has_terms")), ["_empty", "film_id"], "idx", partitions
    ).select(F.lit("a").alias("mode"), "idx", "film_id", "has_terms")
    b = dense_index(info, ["film_id"], "idx", partitions).select(
        F.lit("b").alias("mode"), "idx", "film_id", "has_terms"
    )
    return a.unionByName(b)


def top_k_all(
    catalog: Catalog,
    qterms: DataFrame,
    qinfo: DataFrame,
    excluded: DataFrame | None,
    k: int,
    partitions: int,
    first_prefix: int = FIRST_PREFIX,
) -> DataFrame:
    """Best k films per query: (query_id, rank, film_id, score, rank_key).

    ``qterms`` is (query_id, lexeme) and ``excluded`` the (query_id, film_id) pairs a query
    may not return. Both may instead hold one list per query, ``lexemes`` and ``excluded``;
    these are read more than once and best stored. Every query of ``qinfo`` gets
    min(k, films not excluded) rows.

    Queries of two or more lexemes first go through ``_settle_by_bounds``. The
    rest, and those that fewer than k films match, take the full join and are
    filled; a ``first_prefix`` of 0 sends every query there.
    """
    qinfo = materialize(qinfo)
    settled = None
    if first_prefix:
        if "lexemes" not in qterms.columns:
            qterms = materialize(_lists(qterms, "lexeme", "lexemes"))
        multi = qinfo.where(~F.col("is_null") & (F.col("n_terms") >= 2)).select("query_id")
        settled = _settle_by_bounds(catalog, qterms, multi, excluded, k, partitions, first_prefix)
    if settled is None:
        return _top_k_full(catalog, qterms, qinfo, excluded, k, partitions)
    done = settled.select("query_id").distinct()
    rest_info = qinfo.join(done, "query_id", "left_anti")
    rest_terms = qterms.join(done, "query_id", "left_anti")
    rest_excluded = None if excluded is None else excluded.join(done, "query_id", "left_anti")
    rest = _top_k_full(catalog, rest_terms, rest_info, rest_excluded, k, partitions)
    return settled.unionByName(rest)


def films_by_bound(catalog: Catalog, partitions: int) -> DataFrame:
    """(bound_rank, film_id, bound): films by the most evidence that any query could gather."""
    bounds = film_upper_bounds(catalog.postings).withColumn("_neg", -F.col("bound"))
    return materialize(
        dense_index(bounds, ["_neg", "film_id"], "bound_rank", partitions).select(
            "bound_rank", "film_id", "bound"
        )
    )


def top_k_budgeted(
    catalog: Catalog,
    qterms: DataFrame,
    qinfo: DataFrame,
    excluded: DataFrame,
    k: int,
    partitions: int,
    target: float,
    sample_size: int = SAMPLED_QUERIES,
) -> DataFrame:
    """Like ``top_k_all``, but only a mean share ``target`` of the rows must be among the best.

    Long queries find their best films among those with the highest bounds. About
    ``sample_size`` queries are answered exactly; where their answers stand in the
    order of bounds says how many films the others must be scored against for
    the target, with three standard errors to spare. Queries that find fewer than k films
    there, or have fewer than two lexemes, are answered exactly.
    """
    qinfo = materialize(qinfo)
    if "lexemes" not in qterms.columns:
        qterms = materialize(_lists(qterms, "lexeme", "lexemes"))
    multi = qinfo.where(~F.col("is_null") & (F.col("n_terms") >= 2)).select("query_id")
    n_multi = multi.count()
    if target >= 1 or n_multi <= sample_size:
        return top_k_all(catalog, qterms, qinfo, excluded, k, partitions)
    drawn = multi.where(F.pmod(F.xxhash64("query_id"), F.lit(n_multi)) < sample_size)
    exact = materialize(_answer(catalog, qterms, qinfo, excluded, k, partitions, drawn))
    ranked = films_by_bound(catalog, partitions)
    budget = _films_needed(exact.join(ranked, "film_id", "left"), k, target)
    prefix = ranked.where(F.col("bound_rank") <= budget).select("film_id")
    others = multi.join(drawn, "query_id", "left_anti")
    best = leaders_among(catalog, prefix, materialize(with_lexemes(others, qterms, excluded)), None, k)
    whole = best.where(F.col("rank") == k).select("query_id")
    rest = qinfo.select("query_id").join(whole, "query_id", "left_anti").join(
        exact.select("query_id"), "query_id", "left_anti"
    )
    return (
        best.join(whole, "query_id", "left_semi")
        .unionByName(exact)
        .unionByName(_answer(catalog, qterms, qinfo, excluded, k, partitions, rest))
    )


def _answer(catalog, qterms, qinfo, excluded, k, partitions, queries: DataFrame) -> DataFrame:
    """Exact top k of some of the queries."""
    own = materialize(queries)
    return top_k_all(
        catalog, *(t.join(own, "query_id", "left_semi") for t in (qterms, qinfo, excluded)), k, partitions
    )


def _films_needed(exact: DataFrame, k: int, target: float) -> int:
    """The least bound_rank up to which a share ``target`` of the exact answers stands.

    ``exact`` holds a bounded sample of queries. Films that no query can gather evidence
    from have no bound_rank and are never found by scoring.
    """
    rows = exact.select("query_id", "bound_rank").toPandas()
    place = rows["bound_rank"].fillna(float("inf"))
    for budget in sorted(set(place[place != float("inf")])):
        recall = (place <= budget).groupby(rows["query_id"]).mean()
        spare = 3 * recall.std(ddof=0) / len(recall) ** 0.5
        if recall.mean() - spare >= target:
            return int(budget)
    return 1 << 62


def _settle_by_bounds(
    catalog: Catalog,
    qterms: DataFrame,
    queries: DataFrame,
    excluded: DataFrame | None,
    k: int,
    partitions: int,
    first_prefix: int,
) -> DataFrame | None:
    """Exact top k for the queries that a prefix of high-bound films decides.

    Films are ordered by their bound (the most evidence any query could
    gather from them). Each query is scored exactly against a growing prefix
    of that order; once its k-th best exact rank_key exceeds the bound of the
    first film outside the prefix, no unexamined film can enter its top k and
    the query is settled. Only each query's best k films are kept from prefix to
    prefix. Returns the settled queries' ranked rows, or None when nothing was
    settled.
    """
    ranked = films_by_bound(catalog, partitions)
    n_ranked = ranked.count()
    open_queries = materialize(with_lexemes(queries, qterms, excluded))
    leaders = None
    settled_rows = None
    lo, hi = 0, min(first_prefix, n_ranked)
    while lo < hi and not open_queries.isEmpty():
        prefix = ranked.where(F.col("bound_rank").between(lo + 1, hi)).select("film_id")
        fresh = leaders_among(catalog, prefix, open_queries, leaders, k)
        next_bound = ranked.where(F.col("bound_rank") == hi + 1).select("bound").collect()
        kth = fresh.groupBy("query_id").agg(
            F.count(F.lit(1)).alias("n"), F.min("rank_key").alias("kth_key")
        )
        decided = kth.where(F.col("n") == k)
        if next_bound:
            decided = decided.where(F.col("kth_key") > F.lit(next_bound[0][0]))
        decided = materialize(decided.select("query_id"))
        rows = fresh.join(decided, "query_id", "left_semi")
        settled_rows = rows if settled_rows is None else settled_rows.unionByName(rows)
        leaders = fresh.join(decided, "query_id", "left_anti")
        open_queries = materialize(open_queries.join(decided, "query_id", "left_anti"))
        lo, hi = hi, min(hi * PREFIX_GROWTH, n_ranked)
    return settled_rows


def with_lexemes(queries: DataFrame, qterms: DataFrame, excluded: DataFrame | None) -> DataFrame:
    """(query_id, lexemes, excluded): what scoring needs of each query, in one row."""
    rows = queries.join(_lists(qterms, "lexeme", "lexemes"), "query_id")
    nothing = F.expr("cast(array() as array<bigint>)")
    if excluded is None:
        return rows.withColumn("excluded", nothing)
    films = _lists(excluded, "film_id", "excluded")
    return rows.join(films, "query_id", "left").withColumn("excluded", F.coalesce("excluded", nothing))


def leaders_among(
    catalog: Catalog, films: DataFrame, queries: DataFrame, before: DataFrame | None, k: int
) -> DataFrame:
    """Best k of ``films`` with evidence and the rows of ``before``, per query of ``with_lexemes``."""
    postings = materialize(catalog.postings.join(films, "film_id", "left_semi"))
    fresh = best_films(queries, postings, k).select(
        "query_id", "film_id", evidence_score(F.col("evidence")).alias("score"), F.col("evidence").alias("rank_key")
    )
    if before is not None:
        fresh = fresh.unionByName(before.drop("rank"))
    order = Window.partitionBy("query_id").orderBy(F.desc("rank_key"), F.asc("film_id"))
    return materialize(
        fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int"), "film_id", "score", "rank_key")
    )


def _top_k_full(
    catalog: Catalog,
    qterms: DataFrame,
    qinfo: DataFrame,
    excluded: DataFrame | None,
    k: int,
    partitions: int,
) -> DataFrame:
    """Best k films per query from the full lexeme join, with fill."""
    scored = scored_pairs(_rows(qterms, "lexeme", "lexemes"), catalog.postings, catalog.broadcast_postings)
    if excluded is not None:
        excluded = _rows(excluded, "film_id", "excluded").select("query_id", "film_id").distinct()
        scored = scored.join(excluded, ["query_id", "film_id"], "left_anti")
    order = Window.partitionBy("query_id").orderBy(F.desc("rank_key"), F.asc("film_id"))
    top = (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int"), "film_id", "score", "rank_key")
    )
    n_films = catalog.info.count()
    if n_films == 0:
        return top
    counts = top.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_top"))
    need = (
        qinfo.join(counts, "query_id", "left")
        .select(
            "query_id",
            "is_null",
            "n_terms",
            F.coalesce(F.col("n_top"), F.lit(0)).alias("n_top"),
            F.when(~F.col("is_null") & (F.col("n_terms") >= 2), F.lit("a"))
            .otherwise(F.lit("b"))
            .alias("mode"),
        )
        .where(F.col("n_top") < k)
    )
    orderings = film_orderings(catalog, partitions)
    taken = scored.select("query_id", "film_id")
    if excluded is not None:
        taken = taken.unionByName(excluded)
    skip = (
        taken.join(need.select("query_id", "mode"), "query_id")
        .join(orderings.select("mode", "film_id", "idx"), ["mode", "film_id"])
        .select("query_id", "idx")
        .distinct()
    )
    skipped = skip.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_skip"))
    slots = need.join(skipped, "query_id", "left").select(
        "query_id",
        "is_null",
        "n_terms",
        "mode",
        "n_top",
        F.explode(
            F.sequence(
                F.lit(1).cast("bigint"),
                F.least(
                    F.lit(n_films).cast("bigint"),
                    (F.lit(k) - F.col("n_top") + F.coalesce(F.col("n_skip"), F.lit(0))).cast(
                        "bigint"
                    ),
                ),
            )
        ).alias("idx"),
    )
    free = slots.join(skip, ["query_id", "idx"], "left_anti").withColumn(
        "fill_rank", F.row_number().over(Window.partitionBy("query_id").orderBy("idx"))
    )
    fill = free.where(F.col("n_top") + F.col("fill_rank") <= k).join(orderings, ["mode", "idx"])
    d_score, d_rank = default_rank(F.col("is_null"), F.col("n_terms"), F.col("has_terms"))
    filled = fill.select(
        "query_id",
        (F.col("n_top") + F.col("fill_rank")).cast("int").alias("rank"),
        "film_id",
        d_score.alias("score"),
        d_rank.alias("rank_key"),
    )
    return top.unionByName(filled)
