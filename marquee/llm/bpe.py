"""Byte-pair encoding and decoding through a table of distinct words.

Spark deals out the documents; in each task texts are split into words, every
distinct word is encoded once by the tokenizer, and the ids are joined back by
the words' positions. A word is cut only between a non-space and the white space
after it, where the tokenizers' own patterns always cut too, so joined ids equal
those of the whole text. Decoding joins each id with its piece of bytes.

The table forgets words that it has not met for long, which bounds memory and
changes no result. A null text counts as empty and has no ids. Long
texts are handled whole. Repeated rows give repeated results, an empty table an
empty one. Extra columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: White space as the tokenizers' patterns see it.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: ``str.split`` also cuts at these, the tokenizers' patterns do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: One run of letters, perhaps after a space and before punctuation: two pieces at most.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@]*)")
MOST_WORDS = 400_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level pieces."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


#: The same as a table for ``str.translate`` over bytes read as Latin-1.
BYTE_LETTERS = {b: c for c, b in byte_alphabet().items()}


class WordTable(dict):
    """Word -> its ids as little-endian unsigned 32-bit integers.

    Holds the words met lately in two generations of ``MOST_WORDS`` at most, so
    frequent words stay when rare ones go.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self.lowers = self.drops_space and self.ids("A") == self.ids("a")

    def ids(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def plain_ids(self, letters: str) -> bytes:
        """Ids of a run of letters, which is one piece for the model."""
        letters = letters.lstrip() if self.drops_space else letters
        letters = letters.lower() if self.lowers else letters
        piece = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(piece)])

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            plain = PLAIN.fullmatch(word)
            if plain is None:
                found = self.ids(word)
            elif plain[2]:
                found = self[plain[1]] + self[plain[2]]
            else:
                found = self.plain_ids(word)
        if len(self) >= MOST_WORDS:
            self.older = self.copy()
            self.clear()
        self[word] = found
        return found

    def words(self, text: str) -> list[str]:
        if self.drops_space and not any(c in text for c in SEPARATORS):
            return text.split()
        return WORD.findall(text)

    def forget(self) -> None:
        """Give back the memory of all words; the tokenizer stays."""
        self.clear()
        self.older = {}

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.words(text or "")))


@functools.lru_cache(maxsize=1)
def word_table(tokenizer_file: str) -> WordTable:
    """One table per Python worker; each task empties it at its end, for the worker lives on."""
    return WordTable(tokenizer_file)


def byte_pieces(tokenizer) -> list[bytes]:
    """Id -> bytes; special tokens stand for their own text."""
    byte_of = byte_alphabet()
    pieces = [b""] * (max(tokenizer.get_vocab().values(), default=-1) + 1)
    for piece, i in tokenizer.get_vocab().items():
        if all(c in byte_of for c in piece):
            pieces[i] = bytes(byte_of[c] for c in piece)
        else:
            pieces[i] = piece.encode()
    return pieces


def decode(ids: bytes, pieces: list[bytes]) -> str:
    found = map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())
    return b"".join(found).decode("utf-8", "replace")


def round_trip(docs: DataFrame, tokenizer_file: str, keep_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``, and with
    ``keep_ids`` also ``ids`` (array<int>) and ``decoded``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer_file)
        pieces = byte_pieces(table.tokenizer)
        for batch in batches:
            counts, id_hashes, text_hashes, all_ids, texts = [], [], [], [], []
            for text in batch.column("text"):
                ids = table.encode(text.as_py())
                decoded = decode(ids, pieces)
                counts.append(len(ids) // 4)
                id_hashes.append(hashlib.sha256(ids).hexdigest())
                text_hashes.append(hashlib.sha256(decoded.encode()).hexdigest())
                if keep_ids:
                    all_ids.append(np.frombuffer(ids, "<i4"))
                    texts.append(decoded)
            columns = [
                batch.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.array(id_hashes, pa.string()),
                pa.array(text_hashes, pa.string()),
            ]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns += [pa.array(all_ids, pa.list_(pa.int32())), pa.array(texts, pa.string())]
                names += ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays(columns, names)
        table.forget()

    return docs.select("doc_id", "text").mapInArrow(
        run, schema + (", ids array<int>, decoded string" if keep_ids else "")
    )
