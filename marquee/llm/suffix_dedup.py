"""Removal of passages that an earlier document already holds, by suffix arrays.

Texts are UTF-8 bytes. Every byte covered by a string of ``length`` bytes that
also starts in a document with a smaller ``doc_id`` is removed; strings never
cross documents and are judged on the texts as they came.

1. Each task cuts its texts into pieces whose strings share their least 8-byte
   hash, and deals pieces to shards by that hash. Equal strings always meet in one
   shard, whatever surrounds them. Pieces that repeat within the task are settled
   there and travel once, so a passage with any number of copies stays small. Hashes
   that a sample shows to hold more strings than a shard should are split by the least
   hash under another function, which equal strings share as well.
2. A shard first settles pieces that are equal as a whole. Those that share only
   some strings go into suffix arrays, sorted by Larsson and Sadakane's refinement
   of groups that are still tied; common prefixes with the neighbour tell which
   strings are equal. A large shard has several arrays, merged by binary search.
3. The covered spans return to their documents, which are cut and hashed.

A null ``doc_id`` counts as larger than all others. A null text is empty. Rows that
repeat a ``doc_id`` do not remove from each other. Texts of any length are read
whole, in overlapping parts. An empty table gives an empty result. Extra columns
are ignored, or passed through by ``drop_passages``.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import utf8_buffer
from marquee.llm.near_dedup import STEP, STEP_BACK, mix, powers

LENGTH = 50
ANCHOR = 8
#: Bytes of text that a task cuts at once, that a shard and a bucket of documents stand for,
#: and that one suffix array holds. A shard's pieces overlap: they are three times its bytes.
PART_BYTES = 3 << 20
SHARD_BYTES = 1 << 21
BUCKET_BYTES = 1 << 24
ARRAY_BYTES = 1 << 22
#: One block of text in so many is read to find the hashes that hold too many strings. They
#: are split up to SPLITS times. The sample decides how work is dealt, never what is found.
SAMPLED, SAMPLE_BYTES = 512, 1 << 12
SPLITS = 3
NO_ID = np.iinfo(np.int64).max

#: Columns of a piece beside its text: document, text's check sum, place and size in bytes.
FIELDS = ("doc", "sum", "start", "size")
TYPES = {"doc": np.int64, "sum": np.uint16, "start": np.int64, "size": np.int32}
PIECES = "shard long, text binary, " + ", ".join(f"{f} binary" for f in FIELDS) + ", settled binary"
SPAN = np.dtype([("doc", np.int64), ("sum", np.uint16), ("start", np.int64), ("end", np.int64)])


def packed(data: np.ndarray | bytes) -> bytes:
    """Compressed bytes after their size: what is shuffled is mostly text."""
    raw = data if isinstance(data, bytes) else np.ascontiguousarray(data).tobytes()
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", 3).compress(raw, asbytes=True)


def unpacked(data: bytes, kind=np.uint8) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), kind)


def long_words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    words = np.empty(len(data) + 8, np.uint64)
    n = len(words) // 8
    for shift in range(8):
        words[shift : shift + 8 * n : 8] = padded[shift : shift + 8 * n].view(">u8")[: len(words[shift::8])]
    return words[: len(data)]


def string_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of the strings at ``starts``, by differences of running sums."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(STEP, len(data)), out=sums[1:])
    return mix((sums[starts + sizes] - sums[starts]) * powers(STEP_BACK, len(data) + 1)[starts])


def split_values(
    value: np.ndarray, large: np.ndarray, words: np.ndarray, place: np.ndarray, width: int, salt: int
) -> None:
    """Replace those hashes that are in ``large`` by ones that also depend on another least hash."""
    heads = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    sizes = np.diff(np.append(heads, len(value)))
    split = np.flatnonzero(np.repeat(np.isin(value[heads], large), sizes))
    other = np.uint64(salt * STEP % (1 << 64))
    for at in range(0, len(split), 1 << 16):
        own = split[at : at + (1 << 16)]
        least = mix(words[place[own][:, None] + np.arange(width)] ^ other).min(1)
        value[own] = (mix(least ^ value[own].astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def cut_pieces(data: np.ndarray, bounds: np.ndarray, length: int, large: tuple[np.ndarray, ...] = ()):
    """Pieces of the texts between ``bounds``: text row, start, size and the hash they share.

    ``large`` has the hashes to split, and those of the results to split again.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint32)
    least = (mix(long_words(data)) >> np.uint64(32)).astype(np.uint32)[: len(data) - ANCHOR + 1]
    width, reach = length - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
    inside = np.arange(len(least)) + length <= bounds[row + 1]
    place = np.flatnonzero(inside)
    if not len(place):
        return none, none, none, none.astype(np.uint32)
    value, owner = least[place], row[place]
    if large:
        words = long_words(data)
        for salt, values in enumerate(large, 1):
            split_values(value, values, words, place, length - ANCHOR + 1, salt)
    new = np.flatnonzero(
        np.concatenate([[True], (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])])
    )
    count = np.diff(np.append(new, len(place)))
    return owner[new], place[new], count + length - 1, value[new]


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The strings at ``starts`` back to back."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


def spans_of(doc, check, start, end) -> np.ndarray:
    found = np.empty(len(doc), SPAN)
    found["doc"], found["sum"], found["start"], found["end"] = doc, check, start, end
    return found


def first_of_each(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the smallest document with an equal piece, and an order by hash."""
    order = np.lexsort((doc, hashes))
    ranked = hashes[order]
    head = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(order) else np.zeros(0, bool)
    first = np.empty(len(order), np.int64)
    first[order] = doc[order][np.flatnonzero(head)[np.cumsum(head) - 1]]
    return first, order


def parts(starts: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, starts and ends of texts or overlapping parts of them, up to PART_BYTES at once."""
    rows, begins, ends, held = [], [], [], 0
    for row in range(len(starts) - 1):
        at, end = int(starts[row]), int(starts[row + 1])
        while end - at >= length:
            stop = min(end, at + PART_BYTES)
            if held + stop - at > PART_BYTES and held:
                yield np.array(rows), np.array(begins), np.array(ends)
                rows, begins, ends, held = [], [], [], 0
            rows.append(row)
            begins.append(at)
            ends.append(stop)
            held += stop - at
            at = stop - length + 1 if stop < end else end
    if rows:
        yield np.array(rows), np.array(begins), np.array(ends)


def spread(keys: np.ndarray, parts: int) -> np.ndarray:
    """A number under ``parts`` for each key, all about equally often."""
    return (mix(keys.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def large_values(docs: DataFrame, length: int) -> tuple[np.ndarray, ...]:
    """Hashes with more strings than a shard should hold, then those left after each split."""
    large: tuple[np.ndarray, ...] = ()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, _ = utf8_buffer(batch.column("text"))
            step = SAMPLED * SAMPLE_BYTES
            begins = np.arange(zlib.crc32(data) // SAMPLE_BYTES % SAMPLED * SAMPLE_BYTES, len(data), step)
            sizes = np.minimum(SAMPLE_BYTES, len(data) - begins)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            _, _, size, value = cut_pieces(gather(data, begins, sizes), bounds, length, large)
            yield pa.RecordBatch.from_pydict(
                {"value": value.astype(np.int64), "n": (size - length + 1).astype(np.int64)}
            )

    while len(large) < SPLITS:
        counts = docs.select("text").mapInArrow(count, "value long, n long").groupBy("value")
        found = counts.agg(F.sum("n").alias("n")).where(F.col("n") * SAMPLED > SHARD_BYTES).collect()
        if not found:
            break
        # At most one value for each SHARD_BYTES of text.
        large += (np.array([r["value"] for r in found], np.uint32),)
    return large


def deal_pieces(docs: DataFrame, shards: int, length: int) -> DataFrame:
    large = large_values(docs, length) if shards > 1 else ()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8_buffer(batch.column("text"))
            ids = batch.column("doc").to_numpy(zero_copy_only=False).astype(np.int64)
            for rows, begins, ends in parts(starts, length):
                text = gather(data, begins, ends - begins)
                bounds = np.concatenate([[0], np.cumsum(ends - begins)])
                sums = np.array(
                    [zlib.crc32(data[starts[r] : starts[r + 1]]) & 0xFFFF for r in rows], np.uint16
                )
                part, at, size, value = cut_pieces(text, bounds, length, large)
                doc, place = ids[rows][part], at - bounds[part] + (begins - starts[rows])[part]
                first, _ = first_of_each(string_hashes(text, at, size), doc)
                known = first < doc
                settled = spans_of(
                    doc[known], sums[part][known], place[known], (place + size)[known]
                )
                # Shared hashes are minima, so they are spread again.
                shard = spread(value, shards)
                sent = np.flatnonzero(~known)
                sent = sent[np.argsort(shard[sent], kind="stable")]
                cuts = np.flatnonzero(np.diff(shard[sent], prepend=-1))
                columns = {"shard": [], "text": [], **{f: [] for f in FIELDS}, "settled": []}
                values = {"doc": doc, "sum": sums[part], "start": place, "size": size}
                for k, own in enumerate(np.split(sent, cuts[1:]) if len(sent) else []):
                    columns["shard"].append(int(shard[own[0]]))
                    columns["text"].append(packed(gather(text, at[own], size[own])))
                    for f in FIELDS:
                        columns[f].append(packed(values[f][own].astype(TYPES[f])))
                    columns["settled"].append(packed(settled if k == 0 else settled[:0]))
                yield pa.RecordBatch.from_pydict(
                    columns,
                    pa.schema([("shard", pa.int64()), *((c, pa.binary()) for c in [*columns][1:])]),
                )

    return docs.mapInArrow(run, PIECES)


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the text from there on, compared for ``depth`` bytes at least.

    Positions start sorted by 8 bytes. Each round compares twice as many by the
    ranks found so far, and sorts only groups that are still tied.
    """
    words = long_words(data)
    order = np.argsort(words, kind="stable")
    tied = np.concatenate([[False], words[order][1:] == words[order][:-1]])
    rank = np.empty(len(data) + 1, np.int64)
    rank[-1], reach = -1, 8
    while True:
        head = np.maximum.accumulate(np.where(tied, 0, np.arange(len(order))))
        rank[order] = head
        if reach >= depth:
            return order
        open_ = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(open_):
            return order
        own = order[open_]
        key = (head[open_] << 32) + rank[np.minimum(own + reach, len(data))] + 1
        by = np.argsort(key, kind="stable")
        order[open_], key = own[by], key[by]
        tied[open_] = np.concatenate([[False], key[1:] == key[:-1]])
        reach *= 2


def same_as_before(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each string's common prefix with its neighbour is ``length`` or more."""
    words, same = long_words(data), np.ones(max(len(order) - 1, 0), bool)
    for shift in [*range(0, length - 8, 8), length - 8]:
        here = words[order + shift]
        same &= here[1:] == here[:-1]
    return np.concatenate([np.zeros(min(len(order), 1), bool), same])


def array_groups(text: np.ndarray, valid: np.ndarray, doc: np.ndarray, length: int):
    """One suffix array: its distinct strings in order, their least document, each place's string."""
    order = suffix_order(text, length)
    order = order[valid[order]]
    group = np.cumsum(~same_as_before(text, order, length)) - 1
    heads = order[np.flatnonzero(np.diff(group, prepend=-1))]
    strings = text[heads[:, None] + np.arange(length)].view(f"S{length}").ravel()
    least = np.full(len(heads), NO_ID)
    np.minimum.at(least, group, doc[order])
    return strings, least, order, group


def merge_arrays(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Two sorted lists of strings with their least documents as one, by binary search."""
    at = np.searchsorted(a[0], b[0])
    known = np.zeros(len(at), bool)
    inner = at < len(a[0])
    known[inner] = a[0][at[inner]] == b[0][inner]
    least = a[1].copy()
    least[at[known]] = np.minimum(least[at[known]], b[1][known])
    return np.insert(a[0], at[~known], b[0][~known]), np.insert(least, at[~known], b[1][~known])


def earlier_strings(text: np.ndarray, sizes: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """Per byte of the pieces, whether a string starts there that a smaller document also has."""
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    valid = np.arange(len(text)) + length <= ends[owner]
    found = np.zeros(len(text), bool)
    arrays, cuts = [], np.flatnonzero(np.diff((ends - sizes) // ARRAY_BYTES, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(sizes)], strict=True):
        own = slice(ends[a] - sizes[a], ends[b - 1])
        arrays.append((own, *array_groups(text[own], valid[own], doc[owner[own]], length)))
    merged = None
    for _, strings, least, *_ in arrays:
        merged = (strings, least) if merged is None else merge_arrays(merged, (strings, least))
    for own, strings, least, order, group in arrays:
        if len(arrays) > 1:
            least = merged[1][np.searchsorted(merged[0], strings)]
        found[own.start + order] = least[group] < doc[owner[own.start + order]]
    return found


def settle_shard(text, doc, check, start, size, length: int) -> np.ndarray:
    """The covered spans of a shard's pieces."""
    at = np.cumsum(size) - size
    first, order = first_of_each(string_hashes(text, at, size), doc)
    later = first < doc
    found = [spans_of(doc[later], check[later], start[later], (start + size)[later])]
    own = np.flatnonzero(~later)
    # Only pieces that share a string's hash with another one can hold more.
    text, size = gather(text, at[own], size[own]), size[own]
    doc, check, start = doc[own], check[own], start[own]
    ends = np.cumsum(size)
    owner = np.repeat(np.arange(len(size), dtype=np.int32), size)
    place = np.flatnonzero(np.arange(len(text)) + length <= ends[owner])
    hashes = string_hashes(text, place, length)
    ranked = np.sort(hashes)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if len(twice):
        # A table of 16 bits of the hash first: few strings need the search.
        seen = np.zeros(1 << 22, bool)
        seen[twice >> np.uint64(42)] = True
        near = np.flatnonzero(seen[hashes >> np.uint64(42)])
        near = near[twice[np.minimum(np.searchsorted(twice, hashes[near]), len(twice) - 1)] == hashes[near]]
        mixed = np.unique(owner[place[near]])
        part = gather(text, (ends - size)[mixed], size[mixed])
        starts = np.flatnonzero(earlier_strings(part, size[mixed], doc[mixed], length))
        bounds = np.cumsum(size[mixed])
        piece = np.searchsorted(bounds, starts, side="right")
        inner = starts - (bounds - size[mixed])[piece] + start[mixed][piece]
        new = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(piece, prepend=-1) != 0))
        last = np.append(new[1:], len(starts))[: len(new)] - 1
        who = mixed[piece[new]]
        found.append(spans_of(doc[who], check[who], inner[new], inner[last] + length))
    return np.concatenate(found)


def find_spans(pieces: DataFrame, buckets: int, length: int) -> DataFrame:
    """``bucket, spans``: packed spans for the documents of each bucket."""

    def run(table: pa.Table) -> pa.Table:
        read = {
            c: np.concatenate([unpacked(x.as_py(), k) for x in table.column(c)])
            for c, k in {"text": np.uint8, **TYPES, "settled": SPAN}.items()
        }
        found = settle_shard(*(read[c] for c in ("text", *FIELDS)), length)
        found = np.concatenate([found, read["settled"]])
        bucket = spread(found["doc"], buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        groups = np.split(order, cuts[1:]) if len(order) else []
        return pa.table(
            {
                "bucket": pa.array([int(bucket[g[0]]) for g in groups], pa.int64()),
                "spans": pa.array([packed(found[g]) for g in groups], pa.binary()),
            }
        )

    return pieces.groupBy("shard").applyInArrow(run, "bucket long, spans binary")


def remaining(text: np.ndarray, spans: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the spans, how many bytes went, and in how many runs."""
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, spans["start"], 1)
    np.add.at(change, spans["end"], -1)
    gone = np.cumsum(change)[:-1] > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return text[~gone].tobytes(), int(gone.sum()), runs


def cut_passages(spark: SparkSession, docs: DataFrame, length: int = LENGTH, keep: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` per document.

    With ``keep`` the columns of ``docs`` but the text come first, as ``_0``, ``_1`` and
    so on, and ``kept_text`` (binary) follows.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards, buckets = 1 + size // SHARD_BYTES, 1 + size // BUCKET_BYTES
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID)))
    names = [c for c in docs.columns if c != "text"] if keep else ["doc_id"]
    spans = find_spans(deal_pieces(docs.select(doc.alias("doc"), "text"), shards, length), buckets, length)

    @F.pandas_udf("bucket long, text binary")
    def dealt(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        small = texts.map(lambda x: None if x is None else packed(x.encode()))
        return pd.DataFrame({"bucket": spread(ids.to_numpy(), buckets), "text": small})

    def run(own: pa.Table, found: pa.Table) -> pa.Table:
        spans = np.concatenate([np.zeros(0, SPAN), *(unpacked(x.as_py(), SPAN) for x in found.column("spans"))])
        spans = spans[np.argsort(spans["doc"], kind="stable")]
        ids = own.column("_doc").to_numpy()
        first, last = (np.searchsorted(spans["doc"], ids, side=s) for s in ("left", "right"))
        results = []
        for small, a, b in zip(own.column("_text"), first, last, strict=True):
            text = unpacked(small.as_py()) if small.is_valid else np.zeros(0, np.uint8)
            mine = spans[a:b]
            if a < b:
                mine = mine[mine["sum"] == zlib.crc32(text) & 0xFFFF]
            left, gone, runs = remaining(text, mine)
            kept = left if keep and small.is_valid else None
            results.append((len(text), gone, runs, hashlib.sha256(left).hexdigest(), kept))
        columns = list(zip(*results, strict=True)) or [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        added = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")[: 4 + keep]
        return pa.table(
            [own.column(i) for i in range(len(names))]
            + [pa.array(c, k) for c, k in zip(columns[: 4 + keep], kinds, strict=False)],
            names=[*(f"_{i}" for i in range(len(names))), *added],
        )

    schema = T.StructType()
    for i, name in enumerate(names):
        schema.add(f"_{i}", docs.schema[name].dataType)
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema.add(name, "long")
    schema.add("kept_sha256", "string")
    rows = docs.select(*names, doc.alias("_doc"), dealt(doc, "text").alias("_dealt"))
    found = (
        rows.select(*names, "_doc", F.col("_dealt.text").alias("_text"), F.col("_dealt.bucket").alias("_bucket"))
        .groupBy("_bucket")
        .cogroup(spans.groupBy("bucket"))
        .applyInArrow(run, schema.add("kept_text", "binary") if keep else schema)
    )
    # Columns of the documents may bear the same names as the added ones.
    return found if keep else found.withColumnRenamed("_0", "doc_id")


def drop_passages(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages cut out of their texts, all columns kept.

    Bytes of a character that a cut went through are left out as well.
    """

    @F.pandas_udf("string")
    def readable(data):
        return data.map(lambda x: None if x is None else x.decode("utf-8", "ignore"))

    found = cut_passages(spark, docs, length, keep=True)
    others = iter(f"_{i}" for i in range(len(docs.columns)))
    return found.select(
        *(
            readable("kept_text").alias(c) if c == "text" else F.col(next(others)).alias(c)
            for c in docs.columns
        )
    )
