"""Near-duplicate documents by SetSketch registers, banding and exact confirmation.

A document is the set of its distinct word shingles, words being runs of
characters other than ASCII white space with A-Z in lower case. Documents whose
sets share at least ``percent`` of their union are linked; a component is
everything that links connect, named by its smallest ``doc_id``.

1. Each set becomes ``BANDS * ROWS`` SetSketch registers: minima of exponential
   hash values on a logarithmic scale, truncated to one byte. Equal sets are one
   from here on, so copies cost one row each.
2. Bands of registers deal the sets into buckets. Every set is compared with a
   few leaders of its buckets and the most central set it meets, never with whole
   buckets, which ties large groups together. Then all pairs of a bucket that are still in
   different components are compared in blocks, so that no link is lost to the choice
   of leaders.
3. A pair's likelihood under both register vectors drops those that cannot be
   linked. The rest are confirmed on the full sets, taken from the texts.

Sets of fewer words than a shingle are one shingle of all words. Texts without a
word, or null, are empty sets and linked with nothing. A null ``doc_id`` is linked
with nothing either: its ``component_id`` is null and it stays. Rows that repeat a
``doc_id`` share a component when their texts do. Texts are read whole. An empty
table gives an empty result. Extra columns are ignored, or passed through by
``drop_near_copies``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import look_up_groups, runs_of_rows, stored, utf8_buffer

BANDS, ROWS = 40, 6
#: SetSketch's base and rate; with one byte a register, minima from 20 down to 1e-7 differ.
BASE, RATE = 1.08, 20.0
#: A pair is dropped unseen if a similarity out of reach explains its registers e**8 times better.
LEAST_RATIO = 8.0
RUN_BYTES = 1 << 20
#: Sets of one bucket are compared chunk by chunk; a chunk holds about so many sets and shingles.
CHUNK, CHUNK_SHINGLES = 256, 1 << 20
#: What names a block: its buckets, and the chunks that meet there.
BLOCK = ["part", "guests", "others"]

#: Different orders of the ids: the least id after flipping these bits leads a bucket.
ORDERS = (0, 0x2AAAAAAAAAAAAAAA, 0x1999999999999999)

_rng = np.random.default_rng(2024)
BYTE_VALUE = _rng.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _rng.integers(1 << 31, size=BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _rng.integers(1 << 32, size=BANDS * ROWS, dtype=np.uint32)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUE = BYTE_VALUE[LOWER]
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and its text's row.

    A word's hash is a difference of running sums of byte values times powers,
    moved back to power zero: no loop over words.
    """
    solid = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    joined = solid[1:] & solid[:-1] & ~edge[1:-1]
    first = np.flatnonzero(solid & np.concatenate([[True], ~joined]))
    last = np.flatnonzero(solid & np.concatenate([~joined, [True]])) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), BYTE_VALUE[data] * powers(STEP, len(data))])
    np.cumsum(sums, out=sums)
    hashes = mix((sums[last] - sums[first]) * powers(STEP_BACK, len(data))[first])
    return hashes, np.searchsorted(starts, first, side="right") - 1


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    if not len(data):
        return [np.zeros(0, np.uint64)] * (len(starts) - 1)
    hashes, row = word_hashes(data, starts)
    bounds = np.searchsorted(row, np.arange(len(starts)))
    spans = hashes.copy()
    for step in range(1, words):
        spans[:-step or None] = mix(spans[:-step] * np.uint64(STEP) + hashes[step:])
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= words:
            found = np.sort(spans[a : b - words + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif b > a:
            short = hashes[a]
            for other in hashes[a + 1 : b]:
                short = mix(short[None] * np.uint64(STEP) + other)[0]
            # Apart from every full shingle.
            sets.append(mix(np.array([short ^ np.uint64(b - a)])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def least_hashes(found: np.ndarray) -> np.ndarray:
    """The smallest of each of the registers' hash functions over a set."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 96):
        values = short[at : at + 96, None] * FACTORS
        values += OFFSETS
        np.minimum(least, values.min(0), out=least)
    return least


def registers(least: np.ndarray) -> np.ndarray:
    """Minima on SetSketch's scale: larger for smaller minima, cut to a byte."""
    minimum = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(minimum) / np.log(BASE)), 0, 255).astype(np.uint8)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, registers``; ``set_id`` is a digest of the whole set."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8_buffer(batch.column("text"))
            sizes, digests, least = [], [], []
            for a, b in runs_of_rows(starts, RUN_BYTES):
                own = starts[a : b + 1]
                for found in shingle_sets(data[own[0] : own[-1]], own - own[0], words):
                    sizes.append(len(found))
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                    least.append(least_hashes(found))
            rows = registers(np.array(least, np.uint32).reshape(-1, len(FACTORS)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array([r.tobytes() for r in rows], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "registers"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, set_id binary, registers binary"
    )


def chance_above(x: np.ndarray) -> np.ndarray:
    """SetSketch's p_b: the chance that a register is ahead by a share ``x`` of the union."""
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def may_reach(left, right, n, m, percent: int) -> np.ndarray:
    """Whether sketches may belong to sets with that similarity, by joint likelihood.

    ``left`` and ``right`` hold a pair's registers in equal rows, ``n`` and ``m`` the sets' sizes.
    """
    ahead, behind = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    n, m = n.astype(float)[:, None], m.astype(float)[:, None]
    u, v = n / (n + m), m / (n + m)
    most = np.minimum(u / v, v / u)
    grid = np.linspace(0, 1, 51)
    p, q = chance_above(u - v * grid), chance_above(v - u * grid)
    score = ahead * np.log(p + 1e-9) + behind * np.log(q + 1e-9)
    score += (left.shape[1] - ahead - behind) * np.log(np.maximum(1 - p - q, 1e-9))
    score[grid > most + 0.02] = -np.inf
    reached = score[:, grid >= percent / 100 - 0.01].max(1)
    enough = most[:, 0] * 100 >= percent - 1e-6
    return enough & (reached >= score.max(1) - LEAST_RATIO)


def rows_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def blocks_apart(rows: DataFrame) -> DataFrame:
    """Deal out the buckets of ``rows`` (``key, band, id, component, n_shingles``) in blocks.

    Most sets of a large bucket belong to one component and need no comparison with
    each other. Only the others ("guests") meet every set of the bucket: both are cut
    into chunks of bounded number and size, and every two chunks meet in a block.
    """
    parts = rows.groupBy("key", "component").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size")
    )
    chunks = F.ceil(F.greatest(F.sum("n") / CHUNK, F.sum("size") / CHUNK_SHINGLES))
    n, size = F.sum("n") - F.max("n"), F.sum("size") - F.max_by("size", "n")
    buckets = stored(
        parts.groupBy("key").agg(
            F.max(F.struct("n", "component"))["component"].alias("host"),
            chunks.alias("chunks"),
            F.greatest(F.lit(1), F.ceil(F.greatest(n / CHUNK, size / CHUNK_SHINGLES))).alias("guest_chunks"),
        ),
        "blocks",
    )
    groups = 1 + buckets.agg(F.coalesce(F.sum("chunks"), F.lit(0))).first()[0]
    dealt = rows.join(buckets, "key").withColumn("part", F.pmod("key", F.lit(groups)))
    columns = ["key", "band", "id", "component", (F.col("component") != F.col("host")).alias("guest")]
    meets_all = dealt.where("component <> host").select(
        "part",
        F.expr("pmod(hash(id), guest_chunks)").alias("guests"),
        F.expr("explode(sequence(0L, chunks - 1))").alias("others"),
        F.lit(True).alias("asks"),
        *columns,
    )
    is_met = dealt.select(
        "part",
        F.expr("explode(sequence(0L, guest_chunks - 1))").alias("guests"),
        F.expr("pmod(hash(id), chunks)").alias("others"),
        F.lit(False).alias("asks"),
        *columns,
    )
    return meets_all.union(is_met)


def first_shared_band(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).reshape(len(left), BANDS, ROWS).all(2).argmax(1)


def likely_in_blocks(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``part, guests, others, id, component, partners``: the sets of likely pairs, by block.

    A pair that shares several buckets counts in its first band's.
    """

    def run(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        key, band, ids, component, size = (
            table.column(c).to_numpy() for c in ("key", "band", "id", "component", "n_shingles")
        )
        asks, guest = (table.column(c).to_numpy() for c in ("asks", "guest"))
        sketches, found = rows_of(table.column("registers")), [np.zeros((0, 2), np.int64)]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        for first, last in zip(starts, [*starts[1:], len(key)], strict=True):
            left, right = first + np.flatnonzero(asks[first:last]), first + np.flatnonzero(~asks[first:last])
            step = max(1, (1 << 14) // max(1, len(right)))
            for at in range(0, len(left), step):
                i, j = (x.ravel() for x in np.meshgrid(left[at : at + step], right, indexing="ij"))
                # Two guests meet twice; their order decides where they count.
                take = (component[i] != component[j]) & (~guest[j] | (ids[i] < ids[j]))
                i, j = i[take], j[take]
                near = may_reach(sketches[i], sketches[j], size[i], size[j], percent)
                i, j = i[near], j[near]
                own = first_shared_band(sketches[i], sketches[j]) == band[i]
                found.append(np.stack([i[own], j[own]], 1))
        pairs = np.concatenate(found)
        named = dict(zip(ids[pairs.ravel()].tolist(), component[pairs.ravel()].tolist(), strict=True))
        partners = {x: [] for x in named}
        for a, b in ids[pairs].tolist():
            partners[a].append(b)
        n = len(named)
        return pa.table(
            {
                **{c: pa.array([x.as_py()] * n, pa.int64()) for c, x in zip(BLOCK, group, strict=True)},
                "id": pa.array(named.keys(), pa.int64()),
                "component": pa.array(named.values(), pa.int64()),
                "partners": pa.array(partners.values(), pa.list_(pa.int64())),
            }
        )

    return (
        blocks.join(sets, "id")
        .groupBy(*BLOCK)
        .applyInArrow(
            run, "part long, guests long, others long, id long, component long, partners array<long>"
        )
    )


def confirm_in_blocks(likely: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: components that a block's full shingle sets link.

    A text comes once to each block that needs it, however many partners it has there.
    """

    def run(table: pa.Table) -> pa.Table:
        ids, component = table.column("id").to_pylist(), table.column("component").to_pylist()
        data, starts = utf8_buffer(table.column("text"))
        sets, links = [], set()
        for first, last in runs_of_rows(starts, RUN_BYTES):
            own = starts[first : last + 1]
            sets += shingle_sets(data[own[0] : own[-1]], own - own[0], words)
        row_of = {x: row for row, x in enumerate(ids)}
        for a, partners in enumerate(table.column("partners").to_pylist()):
            for at in range(0, len(partners), 64):
                rows = [row_of[x] for x in partners[at : at + 64]]
                sizes = np.array([len(sets[b]) for b in rows])
                others = np.concatenate([sets[b] for b in rows])
                place = np.minimum(np.searchsorted(sets[a], others), len(sets[a]) - 1)
                shared = np.add.reduceat(sets[a][place] == others, np.cumsum(sizes) - sizes, dtype=np.int64)
                linked = 100 * shared >= percent * (len(sets[a]) + sizes - shared)
                links |= {(component[a], component[rows[k]]) for k in np.flatnonzero(linked)}
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return likely.join(texts, "id").groupBy(*BLOCK).applyInArrow(run, "a long, b long")


def side(table: DataFrame, name: str) -> DataFrame:
    return table.select(*(F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in table.columns))


def likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a, b`` that their registers do not rule out."""

    @F.pandas_udf("boolean")
    def test(a: pd.Series, n: pd.Series, b: pd.Series, m: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b))
        return pd.Series(may_reach(left, right, n.to_numpy(), m.to_numpy(), percent))

    both = pairs.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
    return both.where(test("registers_a", "n_shingles_a", "registers_b", "n_shingles_b")).select("a", "b")


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs ``a, b`` whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            sides = [utf8_buffer(batch.column(f"text_{x}")) for x in "ab"]
            for first, last in runs_of_rows(sides[0][1] + sides[1][1], RUN_BYTES):
                left, right = (
                    shingle_sets(data[at[first] : at[last]], at[first : last + 1] - at[first], words)
                    for data, at in sides
                )
                for row, (x, y) in enumerate(zip(left, right, strict=True), first):
                    both = np.sort(np.concatenate([x, y]))
                    shared = int((both[1:] == both[:-1]).sum())
                    linked[row] = 100 * shared >= percent * (len(both) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return (
        pairs.join(side(texts, "a"), "a")
        .join(side(texts, "b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(run, "a long, b long")
    )


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id connected with each linked id.

    Alternates two steps that hang neighbours on the smallest id they can see,
    until every component is a star around its smallest id.
    """
    edges, before = links.select("a", "b").where("a <> b"), None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.where("a <> b").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now


def centres(crowded: DataFrame) -> DataFrame:
    """``id, leader``: for each set the most central one that it shares a bucket with.

    Variants of one text often differ more from each other than from the original,
    which shares the most buckets with all of them.
    """
    central = crowded.groupBy("id").agg(F.sum("n").alias("weight"))
    by_bucket = (
        crowded.select("id", "key").join(central, "id").groupBy("key").agg(F.max(F.struct("weight", "id")).alias("top"))
    )
    return (
        crowded.select("id", "key")
        .join(by_bucket, "key")
        .groupBy("id")
        .agg(F.max("top").alias("top"))
        .select("id", F.col("top.id").alias("leader"))
    )


def link_sets(spark: SparkSession, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, component`` for the sets that are linked with a different one."""
    keys = F.expr(
        f"transform(sequence(0, {BANDS - 1}), "
        f"i -> xxhash64(i, substring(registers, {ROWS} * i + 1, {ROWS})))"
    )
    bands = sets.select("id", "n_shingles", F.posexplode(keys).alias("band", "key"))
    flipped = [F.min(F.col("id").bitwiseXOR(F.lit(m))).alias(f"first{k}") for k, m in enumerate(ORDERS)]
    shared = bands.groupBy("key").agg(F.count(F.lit(1)).alias("n"), *flipped).where("n > 1")
    crowded = stored(bands.join(shared, "key"), "buckets")
    firsts = [F.min(f"first{k}").bitwiseXOR(F.lit(m)) for k, m in enumerate(ORDERS)]
    leaders = crowded.groupBy("id").agg(F.array_distinct(F.array(*firsts)).alias("leaders"))
    leaders = leaders.select("id", F.explode("leaders").alias("leader")).union(centres(crowded))
    members = crowded.select("id").distinct()
    texts = stored(
        docs.select(F.col("doc_id").cast("long").alias("id"), "text")
        .join(members, "id", "left_semi")
        .dropDuplicates(["id"]),
        "texts",
    )

    def ordered(x: str, y: str) -> list:
        return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]

    pairs = leaders.where("id <> leader").select(*ordered("id", "leader")).distinct()
    links = stored(confirm(likely(pairs, sets, percent), texts, words, percent), "links")
    joined = (
        crowded.select("id", "n_shingles", "band", "key")
        .join(components(links), "id", "left")
        .select("id", "n_shingles", "band", "key", F.coalesce("component", "id").alias("component"))
    )
    apart = joined.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    open_rows = stored(joined.join(apart.where("x <> y").select("key"), "key"), "open")
    near = stored(likely_in_blocks(blocks_apart(open_rows), sets, percent), "likely")
    more = stored(confirm_in_blocks(near, texts, words, percent), "links")
    return components(links.union(more))


def find_near_copies(
    spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document."""
    rows = stored(sketch(docs, words), "sketches")
    groups = (
        rows.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("set_id")
        .agg(
            F.min(F.struct("doc_id", "n_shingles", "registers")).alias("s"),
            F.count(F.lit(1)).alias("size"),
        )
    )
    groups = stored(
        groups.select("set_id", "size", F.col("s.doc_id").cast("long").alias("id"), "s.n_shingles", "s.registers"),
        "sets",
    )
    linked = link_sets(spark, docs, groups.select("id", "n_shingles", "registers").dropDuplicates(["id"]), words, percent)
    named = groups.join(linked, "id", "left").select(
        "set_id", "size", F.coalesce("component", "id").alias("component")
    )
    alone = F.expr("doc_id IS NULL OR n_shingles = 0")
    found = look_up_groups(rows.where(~alone), named, "set_id", "size", rows.count())
    return (
        found.select("doc_id", "n_shingles", F.col("component").alias("component_id"))
        .union(rows.where(alone).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without all but the first of each component, with all their columns."""
    dropped = (
        find_near_copies(spark, docs, words, percent)
        .where("NOT kept")
        .select(F.col("doc_id").alias("_dropped"))
        .distinct()
    )
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
