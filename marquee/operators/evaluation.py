"""How well proposals made from earlier rentals foretell later ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.keys import dense_index
from marquee.plans.storage import materialize


def later_films(old: DataFrame, new: DataFrame) -> DataFrame:
    """(customer_id, film_id): films first rented later, of customers with earlier rentals."""
    return (
        new.select("customer_id", "film_id").distinct()
        .join(old.select("customer_id", "film_id"), ["customer_id", "film_id"], "left_anti")
        .join(old.select("customer_id"), "customer_id", "left_semi")
    )


def most_rented(old: DataFrame, film: DataFrame, customers: DataFrame, k: int, partitions: int) -> DataFrame:
    """(customer_id, rank, film_id): the k most rented films that each customer has not seen.

    A customer who has seen n films finds k others among the first n + k, so no
    customer meets the whole catalogue.
    """
    counts = old.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    popular = film.select("film_id").join(counts, "film_id", "left").select(
        "film_id", (-F.coalesce("n", F.lit(0))).alias("order")
    )
    places = materialize(dense_index(popular, ["order", "film_id"], "place", partitions).select("place", "film_id"))
    seen = (
        old.select("customer_id", "film_id").distinct()
        .join(customers, "customer_id", "left_semi")
        .join(places, "film_id")
        .select("customer_id", "place")
    )
    counts = seen.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_seen"))
    first = counts.select("customer_id", F.explode(F.expr(f"sequence(1L, n_seen + {k})")).alias("place"))
    order = Window.partitionBy("customer_id").orderBy("place")
    return (
        first.join(seen, ["customer_id", "place"], "left_anti")
        .join(places, "place")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("customer_id", "rank", "film_id")
    )


def judge(proposals: dict[str, DataFrame], later: DataFrame) -> DataFrame:
    """One row per method of ``proposals``, which hold (customer_id, rank, film_id).

    ``customers`` judged, ``hits``, ``hit_rate``, mean ``recall`` of the films
    rented later, and ``mean_reciprocal_rank`` of the first hit. A customer
    without a hit counts with 0; if nobody is judged, the last three are NULL.
    """
    wanted = later.groupBy("customer_id").agg(F.count(F.lit(1)).alias("wanted"))

    def figures(method: str, proposed: DataFrame) -> DataFrame:
        found = (
            proposed.join(later, ["customer_id", "film_id"])
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("hits"), F.min("rank").alias("first"))
        )
        zero = F.lit(0)
        return wanted.join(found, "customer_id", "left").agg(
            F.lit(method).alias("method"),
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("hits"), zero).alias("hits"),
            F.avg(F.when(F.col("hits") > 0, 1.0).otherwise(0.0)).alias("hit_rate"),
            F.avg(F.coalesce("hits", zero) / F.col("wanted")).alias("recall"),
            F.avg(F.coalesce(1 / F.col("first"), F.lit(0.0))).alias("mean_reciprocal_rank"),
        )

    return reduce(DataFrame.unionByName, [figures(m, p) for m, p in proposals.items()])
