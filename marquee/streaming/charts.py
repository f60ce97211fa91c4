"""Each store's weekly chart of most-rented films, kept current from the rental feed.

A batch stores where its rentals' latest versions count, and by how much it changes
the number of rentals of a film in a store and week. Both are computed against earlier
batches only and kept in a partition named by the batch, so a replayed batch writes the
same again. The charts of the weeks that changed are then rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import feeds
from marquee.plans.storage import materialize, overwrite_partitions, read_or_none

PLACE = ["store_id", "week_start", "film_id"]
CHART_SCHEMA = "store_id bigint, week_start date, rank int, film_id bigint, rentals bigint"


def placed_rentals(rentals: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """(rental_id, last_update, store_id, week_start, film_id) of each rental.

    Weeks begin on Monday. A rental of an unknown copy or film has a NULL film_id and
    counts nowhere.
    """
    copies = inventory.select("inventory_id", "store_id", "film_id").join(
        film.select("film_id"), "film_id", "left_semi"
    )
    day = F.to_date("rental_date")
    return rentals.join(copies, "inventory_id", "left").select(
        "rental_id", "last_update", "store_id", F.date_sub(day, F.weekday(day)).alias("week_start"), "film_id"
    )


def _count(placed: DataFrame, weight: int) -> DataFrame:
    return placed.where("film_id IS NOT NULL").select(*PLACE, F.lit(weight).cast("bigint").alias("rentals"))


def top_films(counts: DataFrame, k: int) -> DataFrame:
    """The k films with most ``rentals`` of each store and week, ties by lower film_id."""
    order = Window.partitionBy("store_id", "week_start").orderBy(F.desc("rentals"), "film_id")
    return (
        counts.groupBy(*PLACE).agg(F.sum("rentals").alias("rentals")).where("rentals > 0")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("store_id", "week_start", "rank", "film_id", "rentals")
    )


def update_charts(
    batch: DataFrame, batch_id: int, state_dir: str, inventory: DataFrame, film: DataFrame, k: int
) -> None:
    """Take one batch of landed rentals into the charts below ``state_dir``."""
    spark = batch.sparkSession
    versions, changes = f"{state_dir}/versions", f"{state_dir}/changes"
    latest = materialize(placed_rentals(feeds.current_rentals(batch), inventory, film))
    stored = read_or_none(spark, versions)
    replaced = latest.limit(0)
    if stored is not None:
        place = F.struct("last_update", "store_id", "week_start", "film_id")
        replaced = (
            stored.where(F.col("batch_id") < batch_id).join(latest.select("rental_id"), "rental_id", "left_semi")
            .groupBy("rental_id").agg(F.max_by(place, "last_update").alias("old"))
            .select("rental_id", "old.*")
        )
        replaced = materialize(replaced)
        known = replaced.select("rental_id", F.col("last_update").alias("known_update"))
        latest = materialize(
            latest.join(known, "rental_id", "left")
            .where("known_update IS NULL OR last_update > known_update").drop("known_update")
        )
        replaced = replaced.join(latest.select("rental_id"), "rental_id", "left_semi")
    change = materialize(
        _count(latest, 1).unionByName(_count(replaced, -1))
        .groupBy(*PLACE).agg(F.sum("rentals").alias("rentals")).where("rentals <> 0")
    )
    number = F.lit(batch_id).cast("bigint")
    overwrite_partitions(latest.withColumn("batch_id", number), versions, ["batch_id"])
    overwrite_partitions(change.withColumn("batch_id", number), changes, ["batch_id"])

    counts = read_or_none(spark, changes)
    if counts is None:
        return
    weeks = change.select("week_start").distinct()
    fresh = top_films(counts.join(weeks, "week_start", "left_semi"), k)
    # A week that lost its last rental keeps a row without a store, which replaces its old chart.
    # One task writes a week's few rows, as one file.
    fresh = fresh.unionByName(weeks, allowMissingColumns=True).repartition("week_start")
    overwrite_partitions(materialize(fresh), f"{state_dir}/charts", ["week_start"])


def read_charts(spark: SparkSession, state_dir: str) -> DataFrame:
    """(store_id, week_start, rank, film_id, rentals) as of the last batch."""
    charts = read_or_none(spark, f"{state_dir}/charts")
    if charts is None:
        return spark.createDataFrame([], CHART_SCHEMA)
    return charts.where("rank IS NOT NULL").select("store_id", "week_start", "rank", "film_id", "rentals")


def start_store_charts(
    stream: DataFrame, state_dir: str, inventory: DataFrame, film: DataFrame, checkpoint: str,
    k: int = 5, once: bool = True,
):
    """Keep the charts below ``state_dir`` current from a stream of landed rentals.

    Late rentals count however old their week, and a later version moves its rental.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_charts(batch, batch_id, state_dir, inventory, film, k)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
