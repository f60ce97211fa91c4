"""Exact deduplication against a persistent digest index.

The index is a table bucketed and sorted by digest. A batch of documents is
reduced to one row per digest, the digests that the index lacks are found by a
sort-merge anti-join and appended, and every document then reads its verdict
from the index. Only digests are shuffled, never texts.

Texts are equal when they are identical after deleting ASCII white space. Of the
equal texts of a batch the one with the most code points stays, then the
smallest ``doc_id``; a null ``doc_id`` comes last. A text that an earlier batch
brought is dropped in later ones, and a replayed batch gets the same verdicts. A
null text counts as empty; empty texts are copies of each other. Rows that repeat
both ``doc_id`` and text share one verdict, and ``drop_copies`` returns one of them.
An empty table gives an empty result. Extra columns are ignored, or passed
through by ``drop_copies``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import look_up_groups, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def digest(text: Column) -> Column:
    """SHA-256 of the text without its ASCII white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def append_new(spark: SparkSession, groups: DataFrame, table: str) -> None:
    """Add the digests that the index lacks; the first call creates the index."""
    new = groups.select("text_sha256", "keep_id")
    if spark.catalog.tableExists(table):
        known = spark.table(table).select("text_sha256")
        new = new.join(known.hint("merge"), "text_sha256", "left_anti")
        buckets = int(
            spark.sql(f"DESCRIBE EXTENDED {table}")
            .where("col_name = 'Num Buckets'")
            .first()["data_type"]
        )
    else:
        # As many buckets as shuffle partitions: each task then writes whole buckets.
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        new.write.mode("append")
        .format("parquet")
        .bucketBy(buckets, "text_sha256")
        .sortBy("text_sha256")
        .saveAsTable(table)
    )


def find_copies(spark: SparkSession, docs: DataFrame, table: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``table`` names the index to use and extend; without it a new one is made.
    ``group_size`` counts this batch's documents with the text.
    """
    table = table or f"text_digests_{uuid.uuid4().hex[:12]}"
    rows = stored(
        docs.select(
            "doc_id",
            F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            digest(F.col("text")).alias("text_sha256"),
        ),
        "digests",
    )
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id")))
    groups = (
        rows.groupBy("text_sha256")
        .agg(best.getField("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    append_new(spark, groups, table)
    verdicts = groups.drop("keep_id").join(spark.table(table), "text_sha256")
    return look_up_groups(rows, verdicts, "text_sha256", "group_size", rows.count()).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(spark: SparkSession, docs: DataFrame, table: str | None = None) -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = (
        find_copies(spark, docs, table)
        .where("kept")
        .select(F.col("doc_id").alias("_keep_id"), F.col("text_sha256").alias("_keep_sha"))
        .distinct()
    )
    tagged = docs.withColumn("_sha", digest(F.col("text")))
    same = tagged["doc_id"].eqNullSafe(kept["_keep_id"]) & (tagged["_sha"] == kept["_keep_sha"])
    return (
        tagged.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_sha"]).select(*docs.columns)
    )


#: The same decisions in SQL over a view ``documents``.
FIND_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents
), g AS (
    SELECT *, first_value(doc_id) OVER (
                  PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM d
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256
FROM g
"""
