"""Packing documents into as few token sequences as possible.

A document's tokens are its ids plus an end id; only longer ones are cut, into
full sequences and a last, shorter piece. Lengths are whole numbers up to the
capacity, so however many pieces there are, how many have each length says all
that packing needs. The driver plans with those counts (one number per length):
dominance reduction after Martello and Toth fixes item sets that no other choice
can beat, then best fit places what remains, whole groups of equal bins at a
time. The plan says, for each length, which ranks go to which sequence and
offset, and every piece finds its place by its rank among those of its length.

A null or empty text is one piece holding the end id. Repeated rows are packed
once per row. An empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.bpe import word_table
from marquee.llm.common import stored

#: Equal bins: how many there are, and the lengths each holds in order.
Bins = tuple[int, tuple[int, ...]]


def reduce_dominated(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Fix bins that dominate every other way to pack their largest item; lowers ``counts``.

    The largest item is paired with the largest one that fits beside it if no two
    others fit beside it, if the pair fills the bin, or if no three others fit and that one
    is at least as long as any two that do: whatever else stood beside the largest item
    can then take its partner's place elsewhere. An item that nothing fits beside is a bin.
    """
    fixed: list[Bins] = []
    for large in sorted(counts, reverse=True):
        while counts.get(large):
            counts[large] -= 1
            left = sorted(n for n, c in counts.items() if c)
            counts[large] += 1
            room = capacity - large
            fit = left[: int(np.searchsorted(left, room, side="right"))]
            if not fit:
                fixed.append((counts.pop(large), (large,)))
                break
            partner = fit[-1]
            pair = best_pair(fit, counts, large, room)
            if partner < room and pair and (partner < pair or least_three(fit, counts, large) <= room):
                break
            many = counts[large] // 2 if partner == large else min(counts[large], counts[partner])
            fixed.append((many, (large, partner)))
            for n in (large, partner):
                counts[n] -= many
                if not counts[n]:
                    del counts[n]
    return fixed


def best_pair(fit: list[int], counts: dict[int, int], large: int, room: int) -> int:
    """The largest sum of two further items that fit into ``room`` (0: none do)."""
    best, low, high = 0, 0, len(fit) - 1
    while low <= high:
        total = fit[low] + fit[high]
        if total > room:
            high -= 1
            continue
        if low < high or counts[fit[low]] - (fit[low] == large) >= 2:
            best = max(best, total)
        low += 1
    return best


def least_three(fit: list[int], counts: dict[int, int], large: int) -> float:
    """The sum of the three smallest further items; infinite if there are fewer."""
    least: list[int] = []
    for n in fit[:3]:
        least += [n] * min(3, counts[n] - (n == large))
    return sum(least[:3]) if len(least) >= 3 else float("inf")


def best_fit(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Best fit in falling order of length, for all bins of equal content at once."""
    open_bins: dict[int, list[Bins]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, bins in open_bins.items() if r >= length and bins), default=None)
            if room is None:
                each = capacity // length
                if left >= each:
                    open_bins[capacity - each * length].append((left // each, (length,) * each))
                if left % each:
                    rest = left % each
                    open_bins[capacity - rest * length].append((1, (length,) * rest))
                break
            many, held = open_bins[room].pop()
            used = min(many, left)
            if used < many:
                open_bins[room].append((many - used, held))
            open_bins[room - length].append((used, (*held, length)))
            left -= used
    return [b for bins in open_bins.values() for b in bins]


def plan_bins(counts: dict[int, int], capacity: int) -> list[Bins]:
    counts = {int(n): int(c) for n, c in counts.items() if c}
    fixed = reduce_dominated(counts, capacity)
    return fixed + best_fit(counts, capacity)


def places(bins: list[Bins]) -> dict[int, tuple[np.ndarray, ...]]:
    """Length -> first rank, first sequence and offset of each run of ranks."""
    runs, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for many, held in bins:
        offset = 0
        for length in held:
            runs[length].append((ranks[length], sequence, offset))
            ranks[length] += many
            offset += length
        sequence += many
    return {n: tuple(np.array(x, np.int64) for x in zip(*r, strict=True)) for n, r in runs.items()}


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece, with its rank among the pieces of its length and task."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen, task = word_table(tokenizer_file), defaultdict(int), TaskContext.get()
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text")):
                ids = table.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    n = len(part) // 4
                    rows.append((row, piece, at // 4, n, zlib.crc32(part), seen[n]))
                    seen[n] += 1
            row, piece, *rest = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    *map(pa.array, rest),
                    pa.array(np.full(len(row), task.partitionId(), np.int32)),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "rank", "task"],
            )
        table.forget()

    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, rank long, task int",
    )


def pack(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, one row per piece."""
    pieces = stored(cut_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    # At most ``capacity`` rows, whatever the input.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(places(plan_bins(counts, capacity)))

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = np.zeros((len(length), 2), np.int64)
        for n, rows in length.groupby(length).indices.items():
            first, sequence, offset = plan.value[n]
            r = rank.to_numpy()[rows]
            run = np.searchsorted(first, r, side="right") - 1
            found[rows, 0] = sequence[run] + r - first[run]
            found[rows, 1] = offset[run]
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    return (
        pieces.join(firsts, ["length", "task"])
        .withColumn("at", place("length", F.col("rank") + F.col("first")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
    )
