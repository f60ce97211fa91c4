"""The best documents for each of many texts, found in K2-treaps.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower
case. A document scores, for every different term of an item, a weight that falls with
the number of documents holding it, times a share that grows with its occurrences and
falls with the document's length. All of it is integer arithmetic, so scores don't
depend on the order of sums.

The documents' counts of the items' terms are stored once. Tasks then take shards of
documents. Each shard is a grid with a row for every term and a column for every
document, kept as a K2-treap: a compressed quadtree whose cells hold the greatest impact
below them, and none where there is none. For each item the rows of its terms descend
together from wide ranges of documents to single ones, those with the highest bound
first, until no open range can still hold one of the best. The best documents of a
task's earlier shards raise that bar for the later ones.

Rows that repeat an ``item_id`` are one item with the terms of all; a null one is an item
too. A null text has no terms, and an item without any gets no rows. Rows that repeat a
``doc_id`` rank one by one. Equal scores go to the smaller ``doc_id``, null ones last.
Long texts are read whole, items in groups of bounded size. Empty tables give an empty
result. Extra columns are ignored.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import ascii_words, stored

#: Characters of items that are searched for at once, about.
ITEM_CHARS = 1 << 24
#: Documents and counts of one grid, at most but for the last batch.
SHARD_DOCS, SHARD_CELLS = 1 << 15, 1 << 22
#: Levels of the tree from one stop of the search to the next, and ranges opened at once.
STEP, OPENED = 3, 64
#: Parts in which an item's candidates are ranked before the last ranking.
PARTS = 256

#: Stands for a null ``doc_id`` and sorts last.
NO_ID = (1 << 63) - 1


@functools.lru_cache(maxsize=1)
def spread_bits() -> np.ndarray:
    """The bits of every 16-bit number with a gap after each."""
    n = np.arange(1 << 16, dtype=np.int64)
    return sum(((n >> b) & 1) << (2 * b) for b in range(16))


def morton(row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The quadtree's code of a cell: the bits of its row and column in turn."""
    low, high = 0xFFFF, 16
    table = spread_bits()
    rows = table[row & low] | table[row >> high] << 32
    columns = table[column & low] | table[column >> high] << 32
    return rows << 1 | columns


class K2Treap:
    """Impacts in a grid; level 0 holds single cells, each next one squares twice as wide."""

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        code = morton(row, column)
        order = np.argsort(code)
        code, impact = code[order], impact[order]
        side = int(max(row.max(initial=0), column.max(initial=0)))
        self.height = -(-side.bit_length() // STEP) * STEP
        self.levels = [(code, impact)]
        for _ in range(self.height):
            code = code >> 2
            first = np.flatnonzero(np.diff(code, prepend=-1))
            code, impact = code[first], np.maximum.reduceat(impact, first)
            self.levels.append((code, impact))

    def greatest(self, level: int, rows: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """The greatest impact of each row's square in each range of columns, summed over rows."""
        codes, impact = self.levels[level]
        wanted = morton((rows >> level)[:, None], ranges[None, :])
        at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
        return np.where(codes[at] == wanted, impact[at], 0).sum(0)


class Best:
    """The k best documents met so far for one item."""

    def __init__(self, k: int):
        self.k, self.bar = k, 1
        self.score, self.doc = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, score: np.ndarray, doc: np.ndarray) -> None:
        score, doc = np.concatenate([self.score, score]), np.concatenate([self.doc, doc])
        order = np.lexsort([doc, -score])[: self.k]
        self.score, self.doc = score[order], doc[order]
        if len(order) == self.k:
            self.bar = max(1, int(self.score[-1]))


def search_grid(tree: K2Treap, rows: np.ndarray, docs: np.ndarray, best: Best) -> None:
    """Add the documents of a grid that belong to an item's best. ``docs``: each column's."""
    level = tree.height
    ranges, bound = np.zeros(1, np.int64), np.full(1, np.iinfo(np.int64).max)
    levels = np.full(1, level)
    while len(ranges):
        first = np.argsort(-bound)[:OPENED]
        now = first[levels[first] == levels[first[0]]]
        level, opened = int(levels[now[0]]), ranges[now]
        keep = np.ones(len(ranges), bool)
        keep[now] = False
        if level:
            level -= STEP
            opened = (opened[:, None] << STEP | np.arange(1 << STEP)).ravel()
        opened = opened[opened << level < len(docs)]
        sums = tree.greatest(level, rows, opened)
        if level == 0:
            good = sums >= best.bar
            best.add(sums[good], docs[opened[good]])
            opened, sums = opened[:0], sums[:0]
        ranges = np.concatenate([ranges[keep], opened])
        bound = np.concatenate([bound[keep], sums])
        levels = np.concatenate([levels[keep], np.full(len(opened), level)])
        open_still = bound >= best.bar
        ranges, bound, levels = ranges[open_still], bound[open_still], levels[open_still]


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and its counts of the terms that are numbered from 1."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            n_terms, sizes, found = [], [], []
            for text in batch.column("text"):
                words = ascii_words(text.as_py())
                terms = np.fromiter(filter(None, map(number, words)), np.int32)
                terms, times = np.unique(terms, return_counts=True)
                n_terms.append(len(words))
                sizes.append(len(terms))
                found.append((terms, times))
            ends = pa.array(np.cumsum([0, *sizes]), pa.int32())
            terms, times = (
                np.concatenate([np.zeros(0, np.int32), *(f[i] for f in found)]).astype(np.int32) for i in (0, 1)
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n_terms, pa.int64()),
                    pa.array(sizes, pa.int32()),
                    pa.ListArray.from_arrays(ends, pa.array(terms)),
                    pa.ListArray.from_arrays(ends, pa.array(times)),
                ],
                ["doc_id", "n_terms", "sizes", "terms", "times"],
            )

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(doc_id, "text").mapInArrow(
        run, "doc_id long, n_terms long, sizes int, terms array<int>, times array<int>"
    )


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, docs, cells = [], 0, 0
    for batch in batches:
        held.append(batch)
        docs += len(batch)
        cells += len(batch.column("terms").flatten())
        if docs >= SHARD_DOCS or cells >= SHARD_CELLS:
            yield pa.Table.from_batches(held)
            held, docs, cells = [], 0, 0
    if docs:
        yield pa.Table.from_batches(held)


def best_of_tasks(
    counted: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_docs: int, total: int, k: int
) -> DataFrame:
    """``item, doc_id, score``: each item's k best documents of every task."""
    known = counted.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = known.value
        best = [Best(k) for _ in items]
        for shard in shards(batches):
            # Ranges of documents alike in length have bounds close to their scores.
            shard = shard.sort_by("n_terms").combine_chunks()
            length, docs = (shard.column(c).to_numpy() for c in ("n_terms", "doc_id"))
            term, times = (
                shard.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times")
            )
            column = np.repeat(np.arange(len(docs)), shard.column("sizes").to_numpy())
            room = 50 + 50 * length * n_docs // total
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * room[column]))
            some = impact > 0
            if some.any():
                tree = K2Treap(term[some], column[some], impact[some])
                for rows, top in zip(items, best, strict=True):
                    search_grid(tree, rows, docs, top)
        item = np.repeat(np.arange(len(items), dtype=np.int32), [len(b.doc) for b in best])
        columns = [np.concatenate([np.zeros(0, np.int64), *(getattr(b, c) for b in best)]) for c in ("doc", "score")]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, [item, *columns])), ["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item int, doc_id long, score long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each item with their rank, picked part by part first."""
    order = [F.desc("score"), F.asc("doc_id")]
    part = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*order)
    some = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    whole = Window.partitionBy("item").orderBy(*order)
    return some.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)


def search_for(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The search for a group of items that the driver can hold."""
    terms: dict[object, set[bytes]] = {}
    for row in items.select("item_id", "text").toLocalIterator():
        terms.setdefault(row["item_id"], set()).update(ascii_words(row["text"]))
    numbers = {term: n for n, term in enumerate(sorted(set(chain(*terms.values()))), 1)}
    counted = stored(count_terms(docs, numbers), "term_counts")
    n_docs, total = counted.where(F.col("n_terms") > 0).agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    weights = np.zeros(len(numbers) + 1, np.int64)
    # One row for each of the items' terms.
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    rows = [np.array(sorted(numbers[t] for t in own), np.int64) for own in terms.values()]
    found = best_of_tasks(counted, rows, weights, n_docs, total or 1, k)
    names = spark.createDataFrame(
        list(enumerate(terms)), T.StructType([T.StructField("item", T.IntegerType()), items.schema["item_id"]])
    )
    least_null = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return ranked(found, k).join(F.broadcast(names), "item").select(
        "item_id", F.col("rank").cast("int"), least_null.alias("doc_id"), "score"
    )


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score`` of each item's k best documents that score above 0."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = chars // ITEM_CHARS + 1
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    found = [search_for(spark, docs, items.where(group == i), k) for i in range(groups)]
    return functools.reduce(DataFrame.unionByName, found)
