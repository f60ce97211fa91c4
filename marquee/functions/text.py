"""English text analysis as Spark jobs.

Texts become term vectors: every distinct lexeme with its ascending word
positions. The rules:

* words are maximal runs of Unicode letters or digits, lower-cased;
* words joined by single hyphens also form a compound, which takes one
  position before its parts take one position each;
* positions count from 1; stop words are dropped after numbering, so they
  leave gaps;
* every other token, compounds whole, is reduced with the Snowball English
  (Porter2) stemmer.

Tokenizing and numbering run inside the JVM (``regexp_extract_all`` and
higher-order array functions). Where words become rows, stemming runs once per
distinct token of the corpus (``corpus_lexicon``); occurrences meet their lexeme
through an equi-join that adaptive execution broadcasts when the lexicon is
small. Vectors are built text by text instead (``term_vector``).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from marquee.functions import stemmer
from marquee.functions.stemmer import stem

# Ship the stemming code to Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(stemmer)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The 127 English stop words: the Snowball English list from "i" to "now",
# which is also the start of Spark's StopWordsRemover English list.
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves "
    "he him his himself she her hers herself it its itself they them their "
    "theirs themselves what which who whom this that these those am is are was "
    "were be been being have has had having do does did doing a an the and but "
    "if or because as until while of at by for with about against between into "
    "through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both "
    "each few more most other some such no nor not only own same so than too "
    "very s t can will just don should now"
).split()

# A word, optionally followed by hyphen-joined words that make a compound.
WORD_PATTERN = r"[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*"

VECTOR_TYPE = "array<struct<lexeme:string,positions:array<int>>>"


@F.pandas_udf(StringType())
def stem_tokens(tokens: pd.Series) -> pd.Series:
    """Vectorized Porter2 stemming of a batch of distinct tokens."""
    return tokens.map(stem)


def position_tokens(text: Column) -> Column:
    """Array of lower-case tokens in position order: position = index + 1.

    A compound contributes itself and then each of its parts.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    return F.flatten(
        F.transform(
            words,
            lambda w: F.when(
                F.instr(w, "-") > 0, F.concat(F.array(w), F.split(w, "-"))
            ).otherwise(F.array(w)),
        )
    )


def is_stop_word(token: Column) -> Column:
    return token.isin(STOP_WORDS)


def token_occurrences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per token occurrence: (id, token, position)."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.posexplode(position_tokens(F.col(text_col))).alias("pos0", "token"),
    ).select("doc_id", "token", (F.col("pos0") + 1).cast("int").alias("position"))


def corpus_lexicon(tokens: DataFrame) -> DataFrame:
    """Map each distinct token to its lexeme, once per token.

    ``tokens`` has a ``token`` column. Result: (token, lexeme, is_stop), with a
    NULL lexeme for stop words.
    """
    distinct = tokens.select("token").distinct()
    return distinct.select(
        "token",
        F.when(is_stop_word(F.col("token")), F.lit(None).cast("string"))
        .otherwise(stem_tokens(F.col("token")))
        .alias("lexeme"),
        is_stop_word(F.col("token")).alias("is_stop"),
    )


def lexeme_postings(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per kept occurrence: (doc_id, lexeme, position).

    Stop words are removed after numbering. The lexicon is derived from the
    same documents, so every token has its lexeme.
    """
    occ = token_occurrences(docs, id_col, text_col).where(~is_stop_word(F.col("token")))
    lexicon = (
        occ.select("token")
        .distinct()
        .select("token", stem_tokens(F.col("token")).alias("lexeme"))
    )
    return occ.join(lexicon, "token").select("doc_id", "lexeme", "position")


@F.arrow_udf(ArrayType(StructType().add("lexeme", "string").add("positions", ArrayType(IntegerType()))))
def vector_of(tokens: pa.Array) -> pa.Array:
    """The term vector of each list of tokens; a NULL list gives a NULL vector."""
    lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(tokens)), lengths)
    position = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
    coded = tokens.flatten().dictionary_encode()
    stop_words = set(STOP_WORDS)
    stems = [None if t in stop_words else stem(t) for t in coded.dictionary.to_pylist()]
    lexemes = sorted({s for s in stems if s is not None}, key=str.encode)
    place = {s: i for i, s in enumerate(lexemes)}
    lexeme = np.array([place.get(s, -1) for s in stems], np.int64)[coded.indices.to_numpy()]

    kept = lexeme >= 0
    entry = row[kept] * len(lexemes) + lexeme[kept]
    # A stable sort leaves the positions of an entry in ascending order.
    order = np.argsort(entry, kind="stable")
    entry, position = entry[order], position[kept][order]
    first = np.flatnonzero(np.diff(entry, prepend=-1))
    entry = entry[first]
    entries = pa.StructArray.from_arrays(
        [
            pa.array(lexemes, pa.string()).take(pa.array(entry % max(1, len(lexemes)))),
            pa.ListArray.from_arrays(
                pa.array(np.append(first, len(position)), pa.int32()), pa.array(position, pa.int32())
            ),
        ],
        ["lexeme", "positions"],
    )
    bounds = np.searchsorted(entry, np.arange(len(tokens) + 1) * len(lexemes))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries, mask=tokens.is_null())


def term_vector(text: Column) -> Column:
    """The term vector of a text: lexemes in byte order, each with its positions.

    A NULL text gives a NULL vector; a text with no lexeme an empty one. Each text is
    analysed where it is, so its words never become rows.
    """
    return vector_of(position_tokens(text))


def term_vectors(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, vector) for every row of ``docs``."""
    return docs.select(id_col, term_vector(F.col(text_col)).alias("vector"))


def query_lexemes(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct (query_id, lexeme) of each query text; order and repeats drop."""
    return (
        lexeme_postings(queries, id_col, text_col)
        .select(F.col("doc_id").alias("query_id"), "lexeme")
        .distinct()
    )


def analyse_literal(spark, text: str | None) -> DataFrame:
    """Distinct lexemes of one literal text as a one-column DataFrame."""
    one = spark.createDataFrame([(0, text)], "query_id long, text string")
    return query_lexemes(one, "query_id", "text").select("lexeme")
