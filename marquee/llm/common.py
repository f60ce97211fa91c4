"""Helpers shared by the corpus operators: stored steps, skew-safe lookups, text bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.storage import new_table_dir, write_table

#: Bytes to words of ASCII letters, digits and all that is not ASCII: A-Z in lower case, others to a space.
WORD_BYTES = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower()
)

#: A group holding at least 1/HOT_SHARE of all rows is hot, so there are at most HOT_SHARE of them.
HOT_SHARE = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows as Parquet in the shared folder and read them back."""
    return write_table(df, new_table_dir(df.sparkSession, name))


def look_up_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Join every row with its group's one row of ``groups``, whatever the groups' sizes.

    ``groups`` has one row per ``key`` and its number of rows in ``size``. Groups
    with at least ``total / HOT_SHARE`` rows, of which no more than ``HOT_SHARE``
    can exist, are broadcast; all others meet in an ordinary shuffled join, where
    no key is large.
    """
    is_hot = F.col(size) * HOT_SHARE >= F.lit(total)
    hot = F.broadcast(groups.where(is_hot))
    in_hot = rows.join(hot, key)
    rest = rows.join(hot.select(key), key, "left_anti")
    return in_hot.unionByName(rest.join(groups.where(~is_hot), key))


def ascii_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, cut at ASCII characters other than letters and digits."""
    return (text or "").encode().translate(WORD_BYTES).split()


def utf8_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column back to back, and each row's start (one more than rows).

    Null counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(at[-1] - at[0])
    if not size:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def runs_of_rows(starts: np.ndarray, most_bytes: int) -> list[tuple[int, int]]:
    """Cut rows into runs of about ``most_bytes``; a longer row is a run of its own."""
    runs, first, n = [], 0, len(starts) - 1
    while first < n:
        last = int(np.searchsorted(starts, starts[first] + most_bytes, side="right")) - 1
        last = min(n, max(first + 1, last))
        runs.append((first, last))
        first = last
    return runs
