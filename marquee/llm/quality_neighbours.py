"""Document quality by votes of the nearest labelled documents.

Texts become counts of hashed byte trigrams, weighted by how rare a trigram is and
projected on the leading latent-semantic directions of a bounded sample of
labelled documents. The sample's vectors are broadcast; every document is
compared with all of them in blocks of exact cosine products, and its nearest
neighbours vote with their labels, weighted by similarity.

A text under three bytes, null or empty texts included, has no trigram and gets
the sample's mean label. Without any labelled document every score is 0.5. Texts
are read whole. Repeated rows get equal scores, an empty table gives an empty
result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import runs_of_rows, utf8_buffer
from marquee.llm.language import held_out

BUCKETS = 1024
DIRECTIONS = 64
#: Labelled documents that may vote, at most.
TRAIN_DOCS = 3000
NEIGHBOURS = 15
THRESHOLD = 0.3
BLOCK_ROWS = 256
RUN_BYTES = 1 << 21


def trigram_counts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(texts, BUCKETS) square roots of trigram counts; no trigram spans two texts."""
    rows = len(starts) - 1
    if len(data) < 3:
        return np.zeros((rows, BUCKETS), np.float32)
    wide = data.astype(np.uint32)
    mixed = wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA6B)
    mixed += wide[2:] * np.uint32(0xC2B2AE35)
    row = np.repeat(np.arange(rows), np.diff(starts))
    place = row[:-2] * BUCKETS + (mixed >> np.uint32(22))
    counts = np.bincount(place[row[:-2] == row[2:]], minlength=rows * BUCKETS)
    return np.sqrt(counts.reshape(rows, BUCKETS), dtype=np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def count_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    """First row, last row and counts of a batch's texts, a block at a time."""
    data, starts = utf8_buffer(batch.column("text"))
    for first, last in runs_of_rows(starts, RUN_BYTES):
        for a in range(first, last, BLOCK_ROWS):
            b = min(last, a + BLOCK_ROWS)
            yield a, b, trigram_counts(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Trigram counts and labels of at most ``most`` documents outside the held-out fold."""
    chosen = (
        labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
        .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(most)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [row.tobytes() for *_, block in count_blocks(batch) for row in block]
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), pa.array(counts, pa.binary())], ["quality", "counts"]
            )

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
        .select("text", "quality")
        .mapInArrow(run, "quality int, counts binary")
        .collect()
    )
    counts = b"".join(r["counts"] for r in rows)
    return (
        np.frombuffer(counts, np.float32).reshape(-1, BUCKETS),
        np.array([r["quality"] for r in rows], np.float32),
    )


def fit_directions(counts: np.ndarray) -> np.ndarray:
    """(BUCKETS, DIRECTIONS) map from counts to latent-semantic coordinates."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    weighted = unit(counts * rarity)
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    return (rarity[:, None] * vectors[:, ::-1][:, :DIRECTIONS]).astype(np.float32)


def vote(vectors: np.ndarray, voters: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Mean label of each vector's nearest voters, weighted by cosine similarity."""
    alike = vectors @ voters.T
    if len(labels) > NEIGHBOURS:
        near = np.argpartition(alike, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS:]
    else:
        near = np.broadcast_to(np.arange(len(labels)), alike.shape)
    weight = np.maximum(np.take_along_axis(alike, near, 1), 1e-6) ** 4
    found = (weight * labels[near]).sum(1) / weight.sum(1)
    return np.where(np.abs(vectors).sum(1) > 0, found, labels.mean())


def score_quality(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    counts, truth = labelled_sample(docs, labels, train_docs)
    directions = fit_directions(counts) if len(counts) else None
    voters = unit(counts @ directions) if len(counts) else None
    # At most train_docs vectors of DIRECTIONS numbers.
    model = spark.sparkContext.broadcast((directions, voters, truth))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions, voters, truth = model.value
        for batch in batches:
            score = np.full(batch.num_rows, 0.5)
            for a, b, block in count_blocks(batch) if len(truth) else []:
                score[a:b] = vote(unit(block @ directions), voters, truth)
            score = np.clip(score, 0, 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array(score),
                    pa.array((score >= THRESHOLD).astype(np.int32)),
                ],
                ["doc_id", "held_out", "score", "predicted"],
            )

    return docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")).mapInArrow(
        run, f"doc_id {id_type}, held_out boolean, score double, predicted int"
    )
