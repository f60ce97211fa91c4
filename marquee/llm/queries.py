"""The corpus operators over a folder's tables, with production settings.

Each function takes the session and the folder holding ``documents``, ``pages``,
``labels``, ``embeddings`` and ``benchmark`` as Parquet, and returns one row per document,
page, piece, vector or search hit.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import (
    bpe,
    exact_dedup,
    html_extract,
    importance_sample,
    language,
    near_dedup,
    packing,
    quality_neighbours,
    quality_rules,
    ranked_search,
    suffix_dedup,
    vector_dedup,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_extract.extract(table(spark, folder, "pages"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 80 % of their word pairs."""
    return near_dedup.find_near_copies(spark, table(spark, folder, "documents"), words=2, percent=80)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's byte-level token ids and of the text decoded from them."""
    return bpe.round_trip(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.identify(spark, table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4,096."""
    return packing.pack(spark, table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and rule verdict of every document."""
    return quality_rules.judge(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.find_copies(spark, table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality_neighbours.score_quality(
        spark, table(spark, folder, "documents"), table(spark, folder, "labels")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of earlier ones are cut out."""
    return suffix_dedup.cut_passages(spark, table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Components of embeddings whose cosine is 0.95 or more."""
    return vector_dedup.find_near_vectors(spark, table(spark, folder, "embeddings"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words are like the benchmark's."""
    return importance_sample.resample(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
