"""Films matched by who rented them, whatever their descriptions say.

``rented_together`` compares films by the share of renters they have in common;
``tastes`` learns latent factors of customers and films and proposes unseen films.
Repeat rentals count once in both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.keys import dense_index
from marquee.plans.storage import materialize

# Customers who rented more films than this are not paired film by film.
HEAVY_FILMS = 1000


def _best_partners(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("film_id").orderBy(F.desc("similarity"), F.asc("partner_film_id"))
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _with_similarity(pairs: DataFrame) -> DataFrame:
    either = F.col("renters") + F.col("partner_renters") - F.col("common_customers")
    return pairs.select(
        "film_id", "partner_film_id", "common_customers",
        (F.col("common_customers") / either).alias("similarity"),
    )


def rented_together(history: DataFrame, k: int, heavy_films: int = HEAVY_FILMS) -> DataFrame:
    """(film_id, rank, partner_film_id, common_customers, similarity): each film's k best partners.

    Films meet through the customers who rented both. A shared account with
    thousands of films would make millions of such pairs, so heavy customers are
    kept as a list per film instead: pairs that others make count the lists'
    common members too. Pairs that only heavy customers make depend on nothing but
    the two lists and the partner's number of renters, so the k + 1 partners with
    the fewest renters of each distinct list hold all that can rank.
    """
    rented = materialize(history.select("customer_id", "film_id").distinct())
    activity = rented.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_films"))
    sized = rented.join(activity, "customer_id")
    light = sized.where(F.col("n_films") <= heavy_films).select("customer_id", "film_id")
    heavy = sized.where(F.col("n_films") > heavy_films)
    heavy_of = heavy.groupBy("film_id").agg(F.sort_array(F.collect_set("customer_id")).alias("heavy"))
    films = materialize(
        rented.groupBy("film_id").agg(F.count(F.lit(1)).alias("renters"))
        .join(heavy_of, "film_id", "left")
        .select("film_id", "renters", F.coalesce("heavy", F.expr("cast(array() as array<bigint>)")).alias("heavy"))
    )
    partners = films.select([F.col(c).alias(f"partner_{c}") for c in films.columns])
    common_heavy = F.size(F.array_intersect("heavy", "partner_heavy"))

    met = (
        light.join(light.select("customer_id", F.col("film_id").alias("partner_film_id")), "customer_id")
        .where("film_id < partner_film_id")
        .groupBy("film_id", "partner_film_id")
        .agg(F.count(F.lit(1)).alias("common_light"))
        .join(films, "film_id")
        .join(partners, "partner_film_id")
        .withColumn("common_customers", F.col("common_light") + common_heavy)
    )
    met = materialize(_with_similarity(met))
    turned = met.select(
        F.col("partner_film_id").alias("film_id"), F.col("film_id").alias("partner_film_id"),
        "common_customers", "similarity",
    )
    best = _best_partners(met.unionByName(turned), k).drop("rank")

    fewest = Window.partitionBy("partner_heavy").orderBy("partner_renters", "partner_film_id")
    listed = (
        partners.where(F.size("partner_heavy") > 0)
        .withColumn("place", F.row_number().over(fewest))
        .where(F.col("place") <= k + 1)
    )
    lists = films.select("heavy", F.explode("heavy").alias("customer_id")).distinct()
    overlapping = lists.join(
        lists.withColumnRenamed("heavy", "partner_heavy"), "customer_id"
    ).select("heavy", "partner_heavy").distinct()
    through_heavy = (
        films.join(overlapping, "heavy")
        .join(listed, "partner_heavy")
        .where("film_id <> partner_film_id")
        .withColumn("common_customers", common_heavy.cast("bigint"))
    )
    # A pair met both ways has its full count among the best, or ranks below k of them.
    either_way = best.unionByName(_with_similarity(through_heavy)).groupBy("film_id", "partner_film_id").agg(
        F.max("common_customers").alias("common_customers"), F.max("similarity").alias("similarity")
    )
    return _best_partners(either_way, k).select(
        "film_id", "rank", "partner_film_id", F.col("common_customers").cast("bigint"), "similarity"
    )


def tastes(
    history: DataFrame, k: int, partitions: int, factors: int = 16, passes: int = 8,
    penalty: float = 0.1, trust: float = 20.0, seed: int = 7,
) -> DataFrame:
    """(customer_id, rank, film_id, affinity): k unseen films per customer by learnt taste.

    Alternating least squares learns ``factors`` numbers for each customer and
    film from the films rented, as implicit feedback. Customers are asked for in
    groups of like activity, each for as many films as its members may have seen
    plus k, so that k are left once seen films go.
    """
    rented = materialize(history.select("customer_id", "film_id").distinct())
    if rented.isEmpty():
        return history.sparkSession.createDataFrame(
            [], "customer_id bigint, rank int, film_id bigint, affinity double"
        )
    # The learner takes only whole numbers of 32 bits.
    customers = materialize(dense_index(
        rented.groupBy("customer_id").agg(F.count(F.lit(1)).alias("seen")), ["customer_id"], "user", partitions
    ))
    films = materialize(dense_index(rented.select("film_id").distinct(), ["film_id"], "item", partitions))
    rented = materialize(
        rented.join(customers, "customer_id").join(films, "film_id")
        .select(F.col("user").cast("int"), F.col("item").cast("int"), F.lit(1.0).cast("float").alias("rating"))
    )
    model = ALS(
        rank=factors, maxIter=passes, regParam=penalty, implicitPrefs=True, alpha=trust, seed=seed,
        userCol="user", itemCol="item", ratingCol="rating",
    ).fit(rented)
    n_films = films.count()
    group = F.ceil(F.log2(F.col("seen"))).cast("int")
    groups = sorted(r[0] for r in customers.select(group).distinct().collect())
    proposed = reduce(DataFrame.unionByName, [
        model.recommendForUserSubset(
            customers.where(group == g).select(F.col("user").cast("int")), min(n_films, 2**g + k)
        ).select("user", F.inline("recommendations"))
        for g in groups
    ])
    unseen = proposed.join(rented, ["user", "item"], "left_anti")
    order = Window.partitionBy("user").orderBy(F.desc("rating"), F.asc("item"))
    return (
        unseen.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .join(customers, "user")
        .join(films, "item")
        .select("customer_id", "rank", "film_id", F.col("rating").cast("double").alias("affinity"))
    )
