"""Customer text profiles.

A profile holds every description of the films a customer rented, ordered by
``film_id`` and joined with a space, and the term vector of the same
descriptions joined with nothing, so words meeting at a boundary fuse (the
stored vector is kept that way on purpose; ranking reads the text, never the
vector).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import VECTOR_TYPE, term_vector

PROFILE_COLUMNS = [
    "customer_film_profile_id",
    "customer_id",
    "all_rentals_description",
    "all_rentals_fulltext",
]
PROFILE_SCHEMA = (
    "customer_film_profile_id bigint, customer_id bigint, "
    f"all_rentals_description string, all_rentals_fulltext {VECTOR_TYPE}"
)


def profile_texts(history: DataFrame) -> DataFrame:
    """(customer_id, description, fused_text, history_rows) per customer.

    ``listagg`` skips NULL descriptions and yields NULL when all are NULL,
    which the NOT NULL check must see. Equal film_ids carry equal texts, so
    ordering by film_id alone is deterministic.
    """
    return history.groupBy("customer_id").agg(
        F.expr("listagg(description, ' ') WITHIN GROUP (ORDER BY film_id)").alias(
            "all_rentals_description"
        ),
        F.expr("listagg(description, '') WITHIN GROUP (ORDER BY film_id)").alias(
            "fused_text"
        ),
        F.count(F.lit(1)).alias("history_rows"),
    )


def profile_candidates(history: DataFrame) -> DataFrame:
    """Profile rows before ids and checks, plus ``history_rows``."""
    return profile_texts(history).select(
        "customer_id",
        "all_rentals_description",
        term_vector(F.col("fused_text")).alias("all_rentals_fulltext"),
        "history_rows",
    )


def assign_profile_ids(rows: DataFrame, above: int) -> DataFrame:
    """Give each row a unique id greater than ``above``.

    The id is ``above + 1 + customer_id - min(customer_id)``: deterministic
    under recomputation and unique while customer_id is, with no global sort.
    """
    lowest = rows.agg(F.min("customer_id")).first()[0]
    if lowest is None:
        lowest = 0
    return rows.withColumn(
        "customer_film_profile_id",
        (F.lit(int(above) + 1 - int(lowest)) + F.col("customer_id")).cast("bigint"),
    )


def max_profile_id(profiles: DataFrame | None) -> int:
    if profiles is None:
        return 0
    top = profiles.agg(F.max("customer_film_profile_id")).first()[0]
    return int(top) if top is not None else 0


def profile_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored profiles whose text or vector differs from a fresh rebuild.

    (customer_id, text_matches, vector_matches); equality treats two NULLs as
    equal. Customers without a stored profile are not reported.
    """
    rebuilt = fresh.select(
        "customer_id",
        F.col("all_rentals_description").alias("fresh_text"),
        F.col("all_rentals_fulltext").alias("fresh_vector"),
    )
    compared = stored.join(rebuilt, "customer_id", "left").select(
        "customer_id",
        F.col("all_rentals_description").eqNullSafe(F.col("fresh_text")).alias("text_matches"),
        F.col("all_rentals_fulltext").eqNullSafe(F.col("fresh_vector")).alias("vector_matches"),
    )
    return compared.where(~F.col("text_matches") | ~F.col("vector_matches"))
