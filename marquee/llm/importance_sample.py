"""Documents drawn so that their words are spread like those of a target corpus.

Runs of one to ``RUN`` words are hashed into ``BUCKETS`` buckets. How much more often a
bucket occurs in the target than in the documents is its gain; a document's weight is
the mean gain of its features. Gumbel noise, fixed by the seed and the ``doc_id``, makes
the highest scores a draw without replacement in proportion to the weights.

Tasks count and score whole texts as arrays of bucket numbers. The lowest score that is
still drawn comes from a distributed quickselect: random pivots split the open keys into
smaller, equal and larger ones, exact counts say between which pivots the wanted key
lies, and the search goes on there. Only the documents drawn are sorted and ranked.

A null text or one without words has no features and the weight 0; it is never drawn.
Equal scores go to the smaller ``doc_id``, and of rows that repeat one to any of them. A
null ``doc_id`` hashes like an empty one and comes first in ties. Long texts are read
whole. An empty table gives an empty result; an empty target gives every bucket a gain
all the same. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import ascii_words, stored
from marquee.plans.keys import dense_index

BUCKETS = 10_000
#: Pivots of one pass, about.
PIVOTS = 48
#: What orders the documents: the highest score first, each row once.
KEY = ["loss", "id_order", "row"]
#: Where a null ``doc_id`` comes in ties.
FIRST_ID = -(1 << 63) + 1


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """Bucket of every word and of every two neighbours joined by a space."""
    single = list(map(zlib.crc32, words))
    opened = map(zlib.crc32, repeat(b" "), single)
    double = map(zlib.crc32, words[1:], opened)
    return np.array([*single, *double], np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount(feature_buckets(ascii_words(text.as_py())), minlength=BUCKETS)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    per_task = texts.select("text").mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    # One row a bucket, whatever the input.
    for bucket, n in per_task.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(own: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is commoner in the target."""
    own_total, wanted_total = float(own.sum() + BUCKETS), float(wanted.sum() + BUCKETS)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * own_total / ((s + 1.0) * wanted_total)))
            for s, t in zip(own.tolist(), wanted.tolist(), strict=True)
        ],
        np.int64,
    )


def noise(seed: int, doc_id: str | None) -> int:
    """Gumbel noise in thousandths, the same in every run."""
    h = int(hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            names = batch.column("doc_id").cast(pa.string()).to_pylist()
            for name, text in zip(names, batch.column("text"), strict=True):
                words = ascii_words(text.as_py())
                found = feature_buckets(words)
                weight = int(gains[found].sum()) // max(1, len(found))
                rows.append((len(words), len(found), weight, weight + noise(seed, name)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)],
                ["doc_id", "n_words", "n_features", "weight", "score"],
            )

    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def compare(sign: str, found: Row) -> str:
    """SQL that compares each row's composite key with that of one row that was found."""
    if sign == "=":
        return " AND ".join(f"{c} = {found[c]}L" for c in KEY)
    first, second, third = KEY
    return (
        f"({first} {sign} {found[first]}L OR {first} = {found[first]}L AND "
        f"({second} {sign} {found[second]}L OR {second} = {found[second]}L AND {third} {sign} {found[third]}L))"
    )


def select_key(rows: DataFrame, k: int) -> Row | None:
    """The row with the k-th smallest key; None if there are fewer rows or k is 0."""
    low = high = None
    below, left, turn = 0, rows.count(), 0
    if not 0 < k <= left:
        return None
    while True:
        inside = rows
        if low is not None:
            inside = inside.where(compare(">", low))
        if high is not None:
            inside = inside.where(compare("<", high))
        turn += 1
        pivots = inside.where(f"pmod(xxhash64(row, {turn}), {left}) < {PIVOTS}").select(*KEY).collect()
        if not pivots:
            continue
        tests = [compare(sign, p) for sign in "<=" for p in pivots]
        counts = inside.selectExpr(*[f"count_if({test})" for test in tests]).first()
        smaller = [below + n for n in counts[: len(pivots)]]
        upto = [n + e for n, e in zip(smaller, counts[len(pivots) :], strict=True)]
        end = below + left
        for pivot, before, after in zip(pivots, smaller, upto, strict=True):
            if before < k <= after:
                return pivot
            if after < k and after > below:
                low, below = pivot, after
            if before >= k and before < end:
                high, end = pivot, before
        left = end - below


def resample(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank``: the rank of those drawn, null for the rest.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = score(docs, gains, seed).withColumn("loss", -F.col("score"))
    scored = scored.withColumn("id_order", F.coalesce("doc_id", F.lit(FIRST_ID)))
    # Stored, so that each row keeps its number.
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    eligible = scored.where(F.col("n_words") >= least_words)
    last = select_key(eligible, percent * eligible.count() // 100)
    result = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    is_drawn = F.expr(f"n_words >= {least_words} AND NOT {compare('>', last)}")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = dense_index(scored.where(is_drawn).select(*KEY, *result), KEY, "rank", partitions)
    rest = scored.where(~is_drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*result, "rank").unionByName(rest.select(*result, "rank"))
