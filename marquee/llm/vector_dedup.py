"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of one length whose cosine reaches a bound are no further apart than epsilon
once scaled to length 1. A grid with cells of that width on the ``LEADING`` principal
dimensions gives every vector a cell, and the cells' lexical order a place in a sequence,
in which close vectors lie in close intervals. The join descends through pairs of
intervals: those whose bounding boxes are further apart than epsilon are skipped, others
are split, first into blocks by Spark joins, then within a task down to ``LEAF`` vectors,
whose exact cosines are computed in double precision. No pair is lost.

Equal vectors are one from here on, so copies cost one row each. A task returns for every
vector its number of links and the first vector that it is connected with, never pairs.

Vectors that are null, of length zero, or hold a null or a number that is not finite link
with nothing, nor do vectors with different numbers of components. A null ``vec_id`` is
linked like any other, but names no component unless all its members lack one. Rows that
repeat a ``vec_id`` count as vectors of their own. An empty table gives an empty result.
Extra columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import look_up_groups, stored
from marquee.llm.near_dedup import components
from marquee.plans.keys import dense_index

#: Principal dimensions that the grid and the bounding boxes use.
LEADING = 8
#: Vectors that the principal dimensions are learnt from, about; any choice gives the same links.
FIT_VECTORS = 5000
#: Vectors of one block, which meets others in one task, and of the smallest interval.
BLOCK, LEAF = 8192, 512
#: Intervals that each longer interval is split into.
FANOUT = 16
#: Boxes that touch but for rounding are not apart.
SLACK = 1e-9


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    found = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # The largest component first: squares of very large or small ones would leave the doubles.
    found = found / np.abs(found).max(1, keepdims=True)
    return found / np.sqrt((found * found).sum(1, keepdims=True))


def principal_dimensions(vectors: DataFrame, total: int) -> np.ndarray:
    """Orthonormal directions in which a bounded sample is spread most, as columns."""
    drawn = F.pmod(F.xxhash64("embedding"), F.lit(max(total, 1))) < FIT_VECTORS
    sample = vectors.where(drawn).select("embedding").toArrow()
    size = vectors.select(F.size("embedding")).first()[0]
    if not len(sample):
        return np.eye(size)[:, :LEADING]
    spread = np.cov(unit_rows(sample.column(0)), rowvar=False, bias=True).reshape(size, size)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :LEADING]


def in_grid_order(vectors: DataFrame, directions: np.ndarray, epsilon: float, partitions: int) -> DataFrame:
    """``at, block, copies, embedding, near``: each vector's place in the sequence of cells."""

    def place(batches):
        for batch in batches:
            near = unit_rows(batch.column("embedding")) @ directions if len(batch) else np.zeros((0, 1))
            cells = np.floor(near / epsilon).astype(np.int32)
            ends = pa.array(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("embedding", "first", "copies")),
                    pa.ListArray.from_arrays(ends, pa.array(cells.ravel())),
                    pa.ListArray.from_arrays(ends, pa.array(near.ravel())),
                ],
                ["embedding", "first", "copies", "cells", "near"],
            )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    placed = vectors.mapInArrow(place, f"{schema}, cells array<int>, near array<double>")
    ordered = dense_index(stored(placed, "cells"), ["cells", "embedding"], "at", partitions)
    return ordered.withColumn("block", F.expr(f"(at - 1) div {BLOCK}")).drop("cells")


def corners(dimensions: int) -> list:
    """Aggregates: the lowest and the highest corner of a bounding box."""
    return [
        F.array(*[side(F.element_at(name, i + 1)) for i in range(dimensions)]).alias(name)
        for side, name in ((F.min, "low"), (F.max, "high"))
    ]


def close_blocks(ordered: DataFrame, dimensions: int, epsilon: float) -> DataFrame:
    """``a, b``: pairs of blocks, a <= b, whose boxes lie within epsilon of each other."""
    boxes = ordered.select("block", F.col("near").alias("low"), F.col("near").alias("high"))
    levels = [stored(boxes.groupBy("block").agg(*corners(dimensions)), "boxes")]
    most = levels[0].agg(F.max("block")).first()[0] or 0
    while most:
        wider = levels[-1].withColumn("block", F.expr(f"block div {FANOUT}"))
        levels.append(stored(wider.groupBy("block").agg(*corners(dimensions)), "boxes"))
        most //= FANOUT
    gaps = "transform(sequence(0, size(low_a) - 1), i -> greatest(low_a[i] - high_b[i], low_b[i] - high_a[i], 0D))"
    apart = F.expr(f"aggregate({gaps}, 0D, (sum, gap) -> sum + gap * gap)")
    pairs = levels[-1].select(F.col("block").alias("a"), F.col("block").alias("b"))
    for boxes in levels[-2::-1]:
        parts = boxes.withColumn("parent", F.expr(f"block div {FANOUT}"))
        for side in "ab":
            own = [F.col(old).alias(new) for old, new in (("parent", side), ("block", f"part_{side}"))]
            pairs = pairs.join(parts.select(*own, *[F.col(c).alias(f"{c}_{side}") for c in ("low", "high")]), side)
        pairs = pairs.where("part_a <= part_b").where(apart <= epsilon * epsilon + SLACK)
        pairs = stored(pairs.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")), "near_blocks")
    return pairs


def least_connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n points the smallest one that the links (a, b) connect it with."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if np.array_equal(label, before):
            return label


class IntervalJoin:
    """Links within one block, or between two, by halving pairs of intervals."""

    def __init__(self, unit: np.ndarray, near: np.ndarray, copies: np.ndarray, epsilon: float, cosine: float):
        self.unit, self.near, self.copies = unit, near, copies
        self.reach, self.cosine = epsilon * epsilon + SLACK, cosine
        self.links = np.zeros(len(unit), np.int64)
        self.stars: list[np.ndarray] = []
        self.boxes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def box(self, part: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        if part not in self.boxes:
            rows = self.near[slice(*part)]
            self.boxes[part] = rows.min(0), rows.max(0)
        return self.boxes[part]

    def join(self, left: tuple[int, int], right: tuple[int, int]) -> None:
        """Compare two intervals that are apart, or one with itself."""
        if left[0] == left[1] or right[0] == right[1]:
            return
        (low, high), (other_low, other_high) = self.box(left), self.box(right)
        gap = np.maximum(np.maximum(low - other_high, other_low - high), 0)
        if gap @ gap > self.reach:
            return
        if max(left[1] - left[0], right[1] - right[0]) <= LEAF:
            self.compare(left, right)
            return
        halves = [((a, (a + b) // 2), ((a + b) // 2, b)) if b - a > LEAF else ((a, b),) for a, b in (left, right)]
        for i, x in enumerate(halves[0]):
            for j, y in enumerate(halves[1]):
                if left != right or i <= j:
                    self.join(x, y)

    def compare(self, left: tuple[int, int], right: tuple[int, int]) -> None:
        linked = self.unit[slice(*left)] @ self.unit[slice(*right)].T >= self.cosine
        if left == right:
            np.fill_diagonal(linked, False)
        row, column = np.nonzero(linked)
        if not len(row):
            return
        self.count(left, row, self.copies[slice(*right)][column])
        if left != right:
            self.count(right, column, self.copies[slice(*left)][row])
        points = np.concatenate([np.arange(*left), np.arange(*right)])
        least = least_connected(len(points), row, column + left[1] - left[0])
        tied = np.flatnonzero(least != np.arange(len(points)))
        self.stars.append(np.stack([points[tied], points[least[tied]]]))

    def count(self, part: tuple[int, int], rows: np.ndarray, copies: np.ndarray) -> None:
        self.links[slice(*part)] += np.bincount(rows, copies, part[1] - part[0]).astype(np.int64)


def links_in_blocks(ordered: DataFrame, pairs: DataFrame, epsilon: float, cosine: float) -> DataFrame:
    """``at, n, least``, once for each pair of blocks in which a vector has links."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        at = table.column("at").to_numpy()
        near = np.array(table.column("near").combine_chunks().flatten()).reshape(len(at), -1)
        found = IntervalJoin(unit_rows(table.column("embedding")), near, table.column("copies").to_numpy(), epsilon, cosine)
        cut = int(np.searchsorted(at, (at[0] - 1) // BLOCK * BLOCK + BLOCK, side="right"))
        if cut == len(at):
            found.join((0, cut), (0, cut))
        else:
            found.join((0, cut), (cut, len(at)))
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *found.stars], axis=1)
        least = least_connected(len(at), a, b)
        some = np.flatnonzero(found.links)
        return pa.table({"at": at[some], "n": found.links[some], "least": at[least[some]]})

    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    rows = ordered.select("block", "at", "copies", "embedding", "near").join(sides, "block").drop("block")
    return rows.groupBy("a", "b").applyInArrow(compare, "at long, n long, least long")


def link_equal_length(spark: SparkSession, vectors: DataFrame, cosine: float) -> DataFrame:
    """``embedding, copies, n_links, component_id`` of different vectors of one length."""
    epsilon = math.sqrt(max(0.0, 2 - 2 * cosine)) or SLACK
    directions = principal_dimensions(vectors, vectors.count())
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(in_grid_order(vectors, directions, epsilon, partitions), "grid_order")
    pairs = close_blocks(ordered, directions.shape[1], epsilon)
    links = stored(links_in_blocks(ordered, pairs, epsilon, cosine), "vector_links")
    counts = links.groupBy("at").agg(F.sum("n").alias("n"))
    tied = components(links.select(F.col("at").alias("a"), F.col("least").alias("b")).distinct())
    named = (
        ordered.select("at", "first", "copies", "embedding")
        .join(counts, "at", "left")
        .join(tied.withColumnRenamed("id", "at"), "at", "left")
        .withColumn("component", F.coalesce("component", "at"))
    )
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return named.join(least, "component").select(
        "embedding",
        "copies",
        (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        "component_id",
    )


def find_near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``."""
    rows = vectors.select("vec_id", "embedding")
    largest = "aggregate(embedding, 0D, (most, x) -> greatest(most, abs(double(x))))"
    whole = "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(double(x)) = double('infinity'))"
    can_link = F.coalesce(F.expr(f"{whole} AND {largest} > 0"), F.lit(False))
    usable = rows.where(can_link)
    distinct = stored(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")),
        "different_vectors",
    )
    alone = rows.where(~can_link).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    total, result = distinct.agg(F.sum("copies")).first()[0], alone
    for (size,) in distinct.select(F.size("embedding")).distinct().collect():
        groups = link_equal_length(spark, distinct.where(F.size("embedding") == size), cosine)
        own = usable.where(F.size("embedding") == size)
        found = look_up_groups(own, stored(groups, "linked_vectors"), "embedding", "copies", total)
        result = result.unionByName(found.select("vec_id", "n_links", "component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
