"""Why a film was recommended: shared lexemes and the rented film that holds most of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.catalog import BROADCAST_POSTINGS_ROWS, Catalog


def explain(recommended: DataFrame, catalog: Catalog, qterms: DataFrame, seen: DataFrame) -> DataFrame:
    """Reasons for each row of ``recommended`` (customer_id, rank, film_id).

    ``qterms`` holds the customers' profile lexemes (query_id, lexemes) and ``seen`` the
    films they rented (query_id, excluded), one row per customer. A reason counts lexemes, not
    occurrences; ties go to the lower film_id. Lexemes stay in lists, which are compared
    where a customer's rows meet.
    """
    key = ["customer_id", "rank"]
    films = recommended.select("film_id").distinct()
    in_film = catalog.postings.join(films, "film_id", "left_semi").groupBy("film_id").agg(
        F.collect_set("lexeme").alias("in_film")
    )
    if (in_film.agg(F.sum(F.size("in_film"))).first()[0] or 0) <= BROADCAST_POSTINGS_ROWS:
        in_film = F.broadcast(in_film)
    matched = (
        recommended.select(*key, "film_id")
        .join(qterms.select(F.col("query_id").alias("customer_id"), "lexemes"), "customer_id")
        .join(in_film, "film_id")
        .select(*key, F.sort_array(F.array_intersect("lexemes", "in_film")).alias("matched_lexemes"))
    )
    described = catalog.description_terms.groupBy("film_id").agg(F.collect_set("lexeme").alias("described"))
    in_seen = seen.select(F.col("query_id").alias("customer_id"), F.explode("excluded").alias("film_id")).join(
        described, "film_id"
    )
    because = (
        matched.join(in_seen, "customer_id")
        .select(
            *key, F.size(F.array_intersect("matched_lexemes", "described")).alias("shared"),
            (-F.col("film_id")).alias("minus_film"),
        )
        .where("shared > 0")
        .groupBy(*key)
        .agg(F.max(F.struct("shared", "minus_film")).alias("top"))
    )
    return (
        recommended.select(*key, "film_id")
        .join(matched, key, "left")
        .join(because, key, "left")
        .select(
            *key, "film_id",
            F.coalesce("matched_lexemes", F.expr("cast(array() as array<string>)")).alias("matched_lexemes"),
            (-F.col("top.minus_film")).alias("because_film_id"),
            F.coalesce("top.shared", F.lit(0)).cast("int").alias("shared_lexemes"),
        )
    )
