"""Sales reporting and approximate bulk recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.feeds import CURRENT_RENTALS_CTE

from marquee.operators import recommend
from marquee.operators.catalog import Catalog


def sales_by_category(
    payments: DataFrame,
    rentals: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
) -> DataFrame:
    """Total payments per category name, highest first.

    A payment counts once per valid category link of its rental's film. The
    amounts are summed per rental before the only large join (payments to
    rentals) and per film before the fan-out, so each shuffle carries one row
    per key per map task rather than one per payment.
    """
    per_rental = (
        payments.where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(F.sum("amount").alias("amount"))
    )
    per_film = (
        per_rental.join(rentals.select("rental_id", "inventory_id"), "rental_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id"), "film_id", "left_semi")
        .groupBy("film_id")
        .agg(F.sum("amount").alias("amount"))
    )
    links = film_category.select("film_id", "category_id").join(
        category.select("category_id", "name"), "category_id"
    )
    return (
        per_film.join(links, "film_id")
        .groupBy(F.col("name").alias("category"))
        .agg(F.sum("amount").cast("decimal(22,2)").alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc("category"))
    )


def approx_recommendations(
    catalog: Catalog, history: DataFrame, k: int, partitions: int
) -> DataFrame:
    """Bulk recommendations: (customer_id, rank, film_id, similarity_score).

    Currently computed exactly with the same plan as the exact job; every
    returned film is one of the customer's true top k.
    """
    ranked = recommend.top_k_all(catalog, *recommend.profile_queries(history, catalog), k, partitions)
    return ranked.select(
        F.col("query_id").alias("customer_id"),
        "rank",
        "film_id",
        F.col("score").alias("similarity_score"),
    )


# DuckDB SQL stating the same result, used by tests over tables registered
# under their own names.
SALES_BY_CATEGORY_SQL = "WITH" + CURRENT_RENTALS_CTE + """,
payments AS (SELECT DISTINCT * FROM payment)
SELECT c.name AS category, CAST(sum(p.amount) AS DECIMAL(22,2)) AS total_sales
FROM payments p
JOIN current_rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
JOIN film_category fc ON fc.film_id = f.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY c.name
ORDER BY total_sales DESC, category
"""
