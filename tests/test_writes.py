"""Refused writes, empty stores and rentals that change hands."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.functions.ranking import scored_pairs
from marquee.operators import feeds
from marquee.operators.quality import CheckFailed, refuse_if_any
from marquee.plans.storage import publish
from marquee.sources.tables import SchemaMismatch
from shop import write_shop


def test_refusal_reports_every_row(spark):
    with pytest.raises(CheckFailed) as refused:
        refuse_if_any(spark.range(35), "demonstration check")
    assert spark.read.parquet(refused.value.report).count() == 35
    refuse_if_any(spark.range(0), "demonstration check")


def test_a_file_without_a_column_is_refused(spark):
    root = write_shop(spark, tempfile.mkdtemp(prefix="shop-"))
    assert jobs.load_rental_feed(spark, root, "whole_feed").count() == 4
    rental = spark.read.parquet(f"{root}/rental.parquet").drop("staff_id")
    spark.createDataFrame(rental.collect(), rental.schema).write.mode("append").parquet(f"{root}/rental.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.load_rental_feed(spark, root, "whole_feed")
    assert spark.table("whole_feed").count() == 4


def test_published_tables_are_replaced_only_by_whole_ones(spark):
    publish(spark.range(3), "demonstration")
    with pytest.raises(Exception, match="made up"):
        publish(spark.range(5).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), "demonstration")
    assert spark.table("demonstration").count() == 3
    publish(spark.range(0), "demonstration")
    assert (spark.table("demonstration").count(), spark.table("demonstration").columns) == (0, ["id"])


def test_recorded_rentals_get_their_own_ids(spark):
    feed = write_shop(spark, tempfile.mkdtemp(prefix="shop-")) + "/rental.parquet"
    now = dt.datetime(2025, 1, 2)
    ids = [feeds.record_rental(spark, feed, 20, 2, 7, now).first()["rental_id"] for _ in range(2)]
    assert ids == [5, 6]
    assert spark.read.parquet(feed).where("staff_id = 7 AND customer_id = 2").count() == 2


def test_one_query_is_scored_by_many_tasks(spark):
    terms = spark.createDataFrame([(1, "red"), (1, "fox")], "query_id long, lexeme string")
    postings = spark.range(200).selectExpr("explode(array('red', 'fox')) AS lexeme", "id AS film_id").selectExpr(
        "lexeme", "film_id", "if(lexeme = 'red', 1, 2) AS position"
    )
    scored = scored_pairs(terms, postings, broadcast_postings=False)
    spread = scored.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in spread) == 200 and len(spread) > 1
