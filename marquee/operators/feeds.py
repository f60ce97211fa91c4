"""Current rentals, payments and the rental history every profile job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RENTAL_COLUMNS = [
    "rental_id", "rental_date", "inventory_id", "customer_id",
    "return_date", "staff_id", "last_update",
]
PAYMENT_COLUMNS = [
    "payment_id", "customer_id", "staff_id", "rental_id",
    "amount", "payment_date", "last_update",
]
HISTORY_COLUMNS = [
    "rental_id", "customer_id", "inventory_id", "film_id",
    "rental_date", "return_date", "title", "description",
]


def current_rentals(rental: DataFrame) -> DataFrame:
    """Each rental's version with the greatest ``last_update``.

    A grouped ``max_by`` aggregates partially on the map side, so exact repeats
    and superseded versions collapse before the shuffle. Rows equal in
    ``rental_id`` and ``last_update`` are identical, so the pick is exact.
    """
    others = [c for c in RENTAL_COLUMNS if c not in ("rental_id", "last_update")]
    latest = rental.groupBy("rental_id").agg(
        F.max_by(F.struct(*others), F.col("last_update")).alias("row"),
        F.max("last_update").alias("last_update"),
    )
    return latest.select(
        "rental_id", *[F.col(f"row.{c}").alias(c) for c in others], "last_update"
    ).select(*RENTAL_COLUMNS)


def record_rental(
    spark, feed_path: str, inventory_id: int, customer_id: int, staff_id: int, now
) -> DataFrame:
    """Append one rental to the feed at ``feed_path`` and return it.

    The id is one more than the feed's largest; rental_date, return_date and
    last_update all carry the single instant ``now``. References are stored
    as given and checked later by the new-rental reference check.
    """
    top = spark.read.parquet(feed_path).agg(F.max("rental_id")).first()[0]
    row = spark.createDataFrame(
        [((top or 0) + 1, now, inventory_id, customer_id, now, staff_id, now)],
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
        "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz",
    )
    row.write.mode("append").parquet(feed_path)
    return row


def first_landings(rental: DataFrame) -> DataFrame:
    """(rental_id, first_landed): the least ``last_update`` among a rental's rows."""
    return rental.groupBy("rental_id").agg(F.min("last_update").alias("first_landed"))


def distinct_payments(payment: DataFrame) -> DataFrame:
    """One row per ``payment_id``; repeated rows are identical."""
    return payment.dropDuplicates(["payment_id"]).select(*PAYMENT_COLUMNS)


def rental_history(
    rentals: DataFrame, inventory: DataFrame, patron: DataFrame, film: DataFrame
) -> DataFrame:
    """One row per current rental whose copy, customer and film all exist.

    Repeat rentals stay separate rows. The patron side is a semi join: only
    existence matters.
    """
    copies = inventory.select("inventory_id", "film_id")
    customers = patron.select("customer_id")
    films = film.select("film_id", "title", "description")
    return (
        rentals.join(copies, "inventory_id")
        .join(customers, "customer_id", "left_semi")
        .join(films, "film_id")
        .select(*HISTORY_COLUMNS)
    )


# DuckDB SQL stating the same results, used by tests over tables registered
# under their own names.
CURRENT_RENTALS_CTE = """
current_rental AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
  FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
)"""

HISTORY_CTE = CURRENT_RENTALS_CTE + """,
history AS (
  SELECT r.rental_id, r.customer_id, r.inventory_id, i.film_id, r.rental_date,
         r.return_date, f.title, f.description
  FROM current_rental r
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  WHERE EXISTS (SELECT 1 FROM patron p WHERE p.customer_id = r.customer_id)
)"""

CURRENT_RENTALS_SQL = "WITH" + CURRENT_RENTALS_CTE + " SELECT * FROM current_rental"

DISTINCT_PAYMENTS_SQL = """
SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, amount, payment_date, last_update
FROM payment
"""

RENTAL_HISTORY_SQL = "WITH" + HISTORY_CTE + " SELECT * FROM history"
