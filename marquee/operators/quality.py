"""Data-quality checks that stand in for database constraints.

Parquet tables accept NULLs in required columns and know no keys, so every
write that relies on a constraint runs one of these first. Each check returns
the violating rows; an empty result lets the write through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.feeds import CURRENT_RENTALS_CTE, HISTORY_CTE
from marquee.plans.storage import new_table_dir, write_table


class CheckFailed(RuntimeError):
    """A write was refused because a check reported rows, all stored at ``report``."""

    def __init__(self, check: str, report: str):
        super().__init__(f"{check} refused the write; the offending rows are in {report}")
        self.check = check
        self.report = report


def refuse_if_any(violations: DataFrame, check: str) -> None:
    """Store all ``violations`` and raise CheckFailed, unless there are none."""
    if not violations.isEmpty():
        report = new_table_dir(violations.sparkSession, "refused")
        write_table(violations, report)
        raise CheckFailed(check, report)


def key_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` held by more than one row, or NULL.

    The count aggregates partially before the shuffle, so a hot value costs one
    row per map task, not one per occurrence.
    """
    return (
        df.groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | F.col("value").isNull())
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit("primary_key").alias("check_name"),
            F.col("value").cast("bigint").alias("value"),
            "row_count",
        )
    )


def foreign_key_violations(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Non-NULL child values absent from the parent (NULL passes, MATCH SIMPLE)."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return (
        child.where(F.col(column).isNotNull())
        .join(keys, column, "left_anti")
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit("foreign_key").alias("check_name"),
            F.col("value").cast("bigint").alias("value"),
            "row_count",
        )
    )


def validate_catalogue(
    category: DataFrame,
    film: DataFrame,
    film_category: DataFrame,
    inventory: DataFrame,
    patron: DataFrame,
) -> DataFrame:
    """Primary and foreign key violations of the catalogue and customer tables."""
    parts = [
        key_violations(category, "category", "category_id"),
        key_violations(film, "film", "film_id"),
        key_violations(inventory, "inventory", "inventory_id"),
        key_violations(patron, "patron", "customer_id"),
        foreign_key_violations(film_category, "film_category", "film_id", film, "film_id"),
        foreign_key_violations(inventory, "inventory", "film_id", film, "film_id"),
        foreign_key_violations(
            film_category, "film_category", "category_id", category, "category_id"
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def not_null_violations(rows: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Rows with a NULL in any required column."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return rows.where(cond)


def profile_not_null_violations(candidates: DataFrame) -> DataFrame:
    """Customers whose profile text would be NULL: (customer_id, history_rows)."""
    return candidates.where(F.col("all_rentals_description").isNull()).select(
        "customer_id", "history_rows"
    )


def profile_key_violations(profiles: DataFrame) -> DataFrame:
    """Duplicate or NULL profile ids and customer ids: (column_name, value, row_count)."""
    parts = [
        key_violations(profiles, "customer_film_profile", column).select(
            "column_name", "value", "row_count"
        )
        for column in ("customer_film_profile_id", "customer_id")
    ]
    return parts[0].unionByName(parts[1])


def profile_customer_fk_violations(profile_rows: DataFrame, patron: DataFrame) -> DataFrame:
    """Profiles whose non-NULL customer_id is not a patron: (customer_id, history_rows)."""
    return (
        profile_rows.where(F.col("customer_id").isNotNull())
        .join(patron.select("customer_id"), "customer_id", "left_anti")
        .select("customer_id", "history_rows")
    )


def rental_quarantine(rentals: DataFrame, patron: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per (rental, failed rule) among current rentals.

    Reference checks are left joins against the key columns only, so the
    patron and inventory sides shrink to one column before any shuffle.
    """
    customers = patron.select(F.col("customer_id").alias("_known_customer")).distinct()
    copies = inventory.select(F.col("inventory_id").alias("_known_copy")).distinct()
    flagged = (
        rentals.join(customers, F.col("customer_id") == F.col("_known_customer"), "left")
        .join(copies, F.col("inventory_id") == F.col("_known_copy"), "left")
        .select(
            "rental_id", "customer_id", "inventory_id", "rental_date", "return_date",
            F.array_compact(
                F.array(
                    F.when(F.col("customer_id").isNull(), F.lit("null_customer")),
                    F.when(
                        F.col("customer_id").isNotNull() & F.col("_known_customer").isNull(),
                        F.lit("unknown_customer"),
                    ),
                    F.when(F.col("_known_copy").isNull(), F.lit("unknown_inventory")),
                    F.when(
                        F.col("return_date").isNotNull()
                        & (F.col("return_date") < F.col("rental_date")),
                        F.lit("return_before_rental"),
                    ),
                )
            ).alias("reasons"),
        )
    )
    return flagged.where(F.size("reasons") > 0).select(
        "rental_id",
        F.explode("reasons").alias("reason"),
        "customer_id",
        "inventory_id",
        "rental_date",
        "return_date",
    )


def new_rental_ref_violations(
    rental: DataFrame, patron: DataFrame, inventory: DataFrame, since=None
) -> DataFrame:
    """Landed rows (at or after ``since``) that reference an unknown customer or copy."""
    if since is not None:
        rental = rental.where(F.col("last_update") >= F.lit(since))
    batch = rental.dropDuplicates()
    customers = patron.select(F.col("customer_id").alias("_known_customer")).distinct()
    copies = inventory.select(F.col("inventory_id").alias("_known_copy")).distinct()
    flagged = (
        batch.join(customers, F.col("customer_id") == F.col("_known_customer"), "left")
        .join(copies, F.col("inventory_id") == F.col("_known_copy"), "left")
        .select(
            "rental_id",
            "last_update",
            "customer_id",
            "inventory_id",
            (F.col("customer_id").isNotNull() & F.col("_known_customer").isNull()).alias("bad_c"),
            F.col("_known_copy").isNull().alias("bad_i"),
        )
    )
    return flagged.where(F.col("bad_c") | F.col("bad_i")).select(
        "rental_id",
        "last_update",
        "customer_id",
        "inventory_id",
        F.when(F.col("bad_c") & F.col("bad_i"), F.lit("both"))
        .when(F.col("bad_c"), F.lit("customer"))
        .otherwise(F.lit("inventory"))
        .alias("missing"),
    )


def payment_quarantine(payments: DataFrame, rentals: DataFrame) -> DataFrame:
    """Payments with no rental id, or one that no current rental holds."""
    known = rentals.select(F.col("rental_id").alias("_known_rental"))
    return (
        payments.join(known, F.col("rental_id") == F.col("_known_rental"), "left")
        .where(F.col("_known_rental").isNull())
        .select(
            "payment_id",
            F.when(F.col("rental_id").isNull(), F.lit("no_rental"))
            .otherwise(F.lit("unknown_rental"))
            .alias("reason"),
            "rental_id",
            "customer_id",
            "amount",
        )
    )


def blocked_patron_deletes(proposed: DataFrame, history: DataFrame) -> DataFrame:
    """Proposed customer deletions that would orphan a profile: (customer_id, history_rows)."""
    ids = proposed.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    counts = (
        history.join(ids, "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("history_rows"))
    )
    return counts


# DuckDB SQL stating the same results, used by tests over tables registered
# under their own names.
_PK_SQL = """
SELECT '{t}' AS table_name, '{c}' AS column_name, 'primary_key' AS check_name,
       {c} AS value, count(*) AS row_count
FROM {t} GROUP BY {c} HAVING count(*) > 1 OR {c} IS NULL"""

_FK_SQL = """
SELECT '{t}' AS table_name, '{c}' AS column_name, 'foreign_key' AS check_name,
       x.{c} AS value, count(*) AS row_count
FROM {t} x
WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{c})
GROUP BY x.{c}"""

CATALOGUE_KEY_VIOLATIONS_SQL = "\nUNION ALL".join(
    [
        _PK_SQL.format(t="category", c="category_id"),
        _PK_SQL.format(t="film", c="film_id"),
        _PK_SQL.format(t="inventory", c="inventory_id"),
        _PK_SQL.format(t="patron", c="customer_id"),
        _FK_SQL.format(t="film_category", c="film_id", p="film", pc="film_id"),
        _FK_SQL.format(t="inventory", c="film_id", p="film", pc="film_id"),
        _FK_SQL.format(t="film_category", c="category_id", p="category", pc="category_id"),
    ]
)

RENTAL_QUARANTINE_SQL = "WITH" + CURRENT_RENTALS_CTE + """
SELECT rental_id, reason, customer_id, inventory_id, rental_date, return_date FROM (
  SELECT *, 'null_customer' AS reason FROM current_rental WHERE customer_id IS NULL
  UNION ALL
  SELECT *, 'unknown_customer' FROM current_rental r WHERE customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM patron p WHERE p.customer_id = r.customer_id)
  UNION ALL
  SELECT *, 'unknown_inventory' FROM current_rental r
    WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
  UNION ALL
  SELECT *, 'return_before_rental' FROM current_rental
    WHERE return_date IS NOT NULL AND return_date < rental_date
)
"""

NEW_RENTAL_REF_VIOLATIONS_SQL = """
WITH batch AS (
  SELECT DISTINCT * FROM rental WHERE last_update >= TIMESTAMP '2025-07-01 00:00:00'
), flagged AS (
  SELECT rental_id, last_update, customer_id, inventory_id,
    (customer_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM patron p WHERE p.customer_id = b.customer_id)) AS bad_c,
    (NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = b.inventory_id)) AS bad_i
  FROM batch b
)
SELECT rental_id, last_update, customer_id, inventory_id,
  CASE WHEN bad_c AND bad_i THEN 'both' WHEN bad_c THEN 'customer' ELSE 'inventory' END AS missing
FROM flagged WHERE bad_c OR bad_i
"""

BLOCKED_PATRON_DELETES_SQL = "WITH" + HISTORY_CTE + """
SELECT h.customer_id, count(*) AS history_rows
FROM history h
WHERE h.customer_id IN (SELECT customer_id FROM patron WHERE NOT active)
GROUP BY h.customer_id
"""

FIRST_TIME_RENTERS_SQL = "WITH" + HISTORY_CTE + """,
landed AS (SELECT rental_id, min(last_update) AS first_landed FROM rental GROUP BY rental_id)
SELECT customer_id,
  count(*) FILTER (WHERE first_landed >= TIMESTAMP '2025-07-01 00:00:00') AS new_rentals,
  min(rental_date) FILTER (WHERE first_landed >= TIMESTAMP '2025-07-01 00:00:00')
    AS first_rental_date
FROM history JOIN landed USING (rental_id)
GROUP BY customer_id
HAVING count(*) FILTER (WHERE first_landed < TIMESTAMP '2025-07-01 00:00:00') = 0
"""

PAYMENT_QUARANTINE_SQL = "WITH" + CURRENT_RENTALS_CTE + """,
payments AS (SELECT DISTINCT * FROM payment)
SELECT payment_id,
  CASE WHEN rental_id IS NULL THEN 'no_rental' ELSE 'unknown_rental' END AS reason,
  rental_id, customer_id, amount
FROM payments p
WHERE rental_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM current_rental r WHERE r.rental_id = p.rental_id)
"""

PROFILE_NOT_NULL_VIOLATIONS_SQL = "WITH" + HISTORY_CTE + """
SELECT customer_id, count(*) AS history_rows
FROM history GROUP BY customer_id HAVING count(description) = 0
"""
