"""Proximity ranking: how close together a query's lexemes occur in a film.

Rules, for a query Q (its distinct lexemes) and a film's term vector, first
that applies:

* NULL query text: score NULL, rank_key -2.
* Q or the vector empty: score 0, rank_key -2.
* One lexeme in Q, found n times: score = sum(0.1 / j^2, j = 1..n) / 1.64493406685,
  rank_key = round(1e12 * score); 0 and -2 when n = 0.
* Fewer than two lexemes of Q found: score 1e-20, rank_key -1.
* Otherwise, over every pair of film positions held by two different lexemes of
  Q at distance d: w(d) = 1 / (1.005 + 0.05 * exp(d / 1.5 - 2)) (1e-30 past 100),
  c(d) = 0.1 * sqrt(w(d)); rank_key = sum of round(1e12 * -ln(1 - c(d))) and
  score = max(1 - exp(-rank_key / 1e12), 1e-20).

Pair evidence is summed by numpy over Arrow batches of position-sorted
matches (``pair_sums``); the 85-entry evidence table makes the sums exact
integers. Sorting uses the integer rank_key, which sums exactly in any order and
separates films whose double scores saturate near 1. Pairs further apart than
``MAX_DISTANCE`` add nothing to the rounded evidence, so only nearby pairs are
visited.

Only (query, film) pairs sharing a lexeme are ever produced, through an
equi-join of query lexemes with film postings; every other film takes its
rule's default, so top-k jobs fill from a film ordering instead of scoring all
pairs.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ship this module to Python workers by value, like the stemmer.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SINGLE_TERM_NORM = 1.64493406685
TINY_SCORE = 1e-20


def pair_evidence(d: int) -> int:
    """Integer evidence of two matched positions at distance ``d``."""
    w = 1.0 / (1.005 + 0.05 * math.exp(d / 1.5 - 2)) if d <= 100 else 1e-30
    c = 0.1 * math.sqrt(w)
    return int(math.floor(1e12 * -math.log(1.0 - c) + 0.5))


def _evidence_horizon() -> int:
    d = 1
    while pair_evidence(d + 1) > 0:
        d += 1
    return d


# Largest distance whose rounded evidence is not zero (85).
MAX_DISTANCE = _evidence_horizon()
EVIDENCE = [pair_evidence(d) for d in range(1, MAX_DISTANCE + 1)]

_EVIDENCE_BY_DISTANCE = np.array([0] + EVIDENCE, dtype=np.int64)

PAIR_SUM_SCHEMA = (
    "query_id bigint, film_id bigint, n_terms bigint, n_hits bigint, n_found bigint, "
    "evidence bigint"
)


def _sum_pairs(hits: pd.DataFrame) -> pd.DataFrame:
    """Evidence per (query_id, film_id) group of rows sorted by group, then position.

    Offset j compares every hit with the j-th next one; positions in a group
    are distinct and increasing, so offsets past MAX_DISTANCE add nothing and
    the loop stops once no pair at an offset is close enough. Sums are int64.
    """
    q = hits["query_id"].to_numpy()
    f = hits["film_id"].to_numpy()
    p = hits["position"].to_numpy().astype(np.int64)
    lex = pd.factorize(hits["lexeme"])[0]
    n = len(hits)
    starts = np.ones(n, dtype=bool)
    starts[1:] = (q[1:] != q[:-1]) | (f[1:] != f[:-1])
    gid = np.cumsum(starts) - 1
    groups = int(gid[-1]) + 1
    evidence = np.zeros(groups, dtype=np.int64)
    for j in range(1, min(MAX_DISTANCE, n - 1) + 1):
        same = gid[j:] == gid[:-j]
        dist = p[j:] - p[:-j]
        near = same & (dist <= MAX_DISTANCE)
        if not near.any():
            break
        take = near & (lex[j:] != lex[:-j])
        if take.any():
            g = gid[:-j][take]
            vals = _EVIDENCE_BY_DISTANCE[dist[take]]
            cut = np.flatnonzero(np.r_[True, g[1:] != g[:-1]])
            evidence[g[cut]] += np.add.reduceat(vals, cut)
    pair_keys = np.unique(gid.astype(np.int64) * (int(lex.max()) + 1) + lex)
    found = np.bincount(pair_keys // (int(lex.max()) + 1), minlength=groups)
    first = np.flatnonzero(starts)
    return pd.DataFrame(
        {
            "query_id": q[first],
            "film_id": f[first],
            "n_terms": hits["n_terms"].to_numpy()[first],
            "n_hits": np.bincount(gid, minlength=groups).astype(np.int64),
            "n_found": found.astype(np.int64),
            "evidence": evidence,
        }
    )


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum evidence over a partition's sorted hits, carrying a group across batches."""
    carry = None
    for batch in batches:
        if carry is not None and len(carry):
            batch = pd.concat([carry, batch], ignore_index=True)
        if batch.empty:
            continue
        tail = (batch["query_id"] == batch["query_id"].iat[-1]) & (
            batch["film_id"] == batch["film_id"].iat[-1]
        )
        carry = batch[tail.to_numpy()]
        done = batch[~tail.to_numpy()]
        if len(done):
            yield _sum_pairs(done.reset_index(drop=True))
    if carry is not None and len(carry):
        yield _sum_pairs(carry.reset_index(drop=True))


def pair_sums(matched: DataFrame) -> DataFrame:
    """(query_id, film_id, n_terms, n_hits, n_found, evidence) per matched pair.

    ``matched`` rows (query_id, film_id, n_terms, lexeme, position) must be
    partitioned so that a (query_id, film_id) pair sits in one partition; they
    are sorted within partitions and evaluated in Arrow batches with numpy.
    """
    ordered = matched.select(
        "query_id", "film_id", "n_terms", "lexeme", "position"
    ).sortWithinPartitions("query_id", "film_id", "position")
    return ordered.mapInPandas(_pair_sums, PAIR_SUM_SCHEMA)


def single_term_score(n_hits: Column) -> Column:
    """Score of a one-lexeme query found ``n_hits`` times, summed j = 1..n."""
    return (
        F.aggregate(
            F.sequence(F.lit(1), n_hits),
            F.lit(0.0),
            lambda acc, j: acc + F.lit(0.1) / (j * j).cast("double"),
        )
        / F.lit(SINGLE_TERM_NORM)
    )


def evidence_score(evidence: Column) -> Column:
    """Score of a film for a query of two or more lexemes."""
    return F.greatest(1 - F.exp(-evidence.cast("double") / F.lit(1e12)), F.lit(TINY_SCORE))


def query_info(queries: DataFrame, qterms: DataFrame) -> DataFrame:
    """(query_id, is_null, n_terms) for every query row."""
    counts = qterms.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_terms"))
    return queries.select(
        "query_id", F.col("text").isNull().alias("is_null")
    ).join(counts, "query_id", "left").select(
        "query_id", "is_null", F.coalesce(F.col("n_terms"), F.lit(0)).cast("long").alias("n_terms")
    )


def default_rank(is_null: Column, n_terms: Column, has_terms: Column) -> tuple[Column, Column]:
    """(score, rank_key) of a film that shares fewer lexemes than scoring needs."""
    score = (
        F.when(is_null, F.lit(None).cast("double"))
        .when((n_terms >= 2) & has_terms, F.lit(TINY_SCORE))
        .otherwise(F.lit(0.0))
    )
    rank_key = F.when(~is_null & (n_terms >= 2) & has_terms, F.lit(-1)).otherwise(F.lit(-2))
    return score, rank_key.cast("bigint")


def film_upper_bounds(postings: DataFrame) -> DataFrame:
    """(film_id, bound): a film's evidence when every one of its lexemes is queried.

    Every pair term is non-negative, so no query's rank_key for the film can
    exceed it.
    """
    as_query = postings.select(
        F.col("film_id").alias("query_id"), "film_id", F.lit(0).cast("bigint").alias("n_terms"),
        "lexeme", "position",
    ).repartition("film_id")
    return pair_sums(as_query).select("film_id", F.col("evidence").alias("bound"))


def scored_pairs(qterms: DataFrame, postings: DataFrame, broadcast_postings: bool) -> DataFrame:
    """Pairs that score above their rule's default: (query_id, film_id, score, rank_key).

    ``qterms`` is (query_id, lexeme), distinct; ``postings`` is
    (lexeme, film_id, position). For many queries over postings small enough
    to broadcast (the caller checks their size), query lexemes stay hash
    partitioned by query_id and the per-pair evaluation runs where the join
    produced its rows. Otherwise Spark picks the join, and the matches move once,
    by query and film, so that even a single query is scored by many tasks.
    """
    sized = qterms.repartition("query_id").withColumn(
        "n_terms", F.count(F.lit(1)).over(Window.partitionBy("query_id"))
    )
    if broadcast_postings:
        matched = sized.join(F.broadcast(postings), "lexeme")
    else:
        # A stated number keeps Spark from merging partitions that are small but slow to score.
        tasks = int(qterms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        matched = sized.join(postings, "lexeme").repartition(tasks, "query_id", "film_id")
    with_counts = pair_sums(matched).where((F.col("n_terms") == 1) | (F.col("n_found") >= 2))
    raw = with_counts.select(
        "query_id",
        "film_id",
        "n_terms",
        F.when(F.col("n_terms") == 1, single_term_score(F.col("n_hits"))).alias("single"),
        F.when(F.col("n_terms") >= 2, F.col("evidence")).alias("evidence"),
    )
    return raw.select(
        "query_id",
        "film_id",
        F.when(F.col("n_terms") == 1, F.col("single"))
        .otherwise(evidence_score(F.col("evidence")))
        .alias("score"),
        F.when(F.col("n_terms") == 1, F.round(F.col("single") * F.lit(1e12)).cast("bigint"))
        .otherwise(F.col("evidence"))
        .alias("rank_key"),
    )
