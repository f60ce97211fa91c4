"""The analysed film catalogue every matching job shares.

Film documents are the title, one space, then the description (a NULL
description leaves the title alone). Queries drawn from films or profiles use
descriptions only, so the catalogue also keeps each film's description
lexemes: a profile's query terms are the union of those over its history,
which equals analysing the space-joined profile text without building it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import (
    VECTOR_TYPE,
    corpus_lexicon,
    lexeme_postings,
    position_tokens,
    term_vectors,
)
from marquee.plans.keys import dense_index
from marquee.plans.storage import materialize, publish

# Postings up to this many rows are broadcast to the scoring join (about 100 bytes
# a row as a hash table, so ~200 MB at the limit); larger catalogues shuffle.
BROADCAST_POSTINGS_ROWS = 2_000_000
# Numbered lexemes up to this many rows are broadcast, larger lexicons shuffle.
BROADCAST_LEXEMES = 500_000

FILM_TEXT = ["film_id", "title", "description"]
ANALYSED_FILM_SCHEMA = (
    "film_id bigint, title string, description string, "
    f"fulltext {VECTOR_TYPE}, description_lexemes array<string>"
)


@dataclass
class Catalog:
    films: DataFrame  # film_id, title, description
    postings: DataFrame  # lexeme, film_id, position
    description_terms: DataFrame  # film_id, lexeme (distinct)
    info: DataFrame  # film_id, has_terms
    broadcast_postings: bool


def film_document(film: DataFrame) -> DataFrame:
    """(film_id, doc): title, a space, then the description."""
    return film.select("film_id", F.concat_ws(" ", "title", "description").alias("doc"))


def film_postings(film: DataFrame) -> DataFrame:
    """One row per film, lexeme and position: (lexeme, film_id, position)."""
    return lexeme_postings(film_document(film), "film_id", "doc").select(
        "lexeme", F.col("doc_id").alias("film_id"), "position"
    )


def film_term_vectors(film: DataFrame) -> DataFrame:
    """(film_id, fulltext) for every film."""
    return term_vectors(film_document(film), "film_id", "doc").withColumnRenamed(
        "vector", "fulltext"
    )


def catalogue_lexicon(film: DataFrame) -> DataFrame:
    """Every distinct token of the film documents with its lexeme or stop mark."""
    tokens = film_document(film).select(F.explode(position_tokens(F.col("doc"))).alias("token"))
    return corpus_lexicon(tokens)


def build_catalog(film: DataFrame, broadcast_limit: int = BROADCAST_POSTINGS_ROWS) -> Catalog:
    """Analyse the catalogue once and keep the results checkpointed."""
    films = film.select("film_id", "title", "description")
    postings = materialize(film_postings(films))
    description_terms = materialize(
        lexeme_postings(films, "film_id", "description")
        .select(F.col("doc_id").alias("film_id"), "lexeme")
        .distinct()
    )
    has_terms = postings.select("film_id").distinct().withColumn("has_terms", F.lit(True))
    info = materialize(
        films.select("film_id")
        .join(has_terms, "film_id", "left")
        .select("film_id", F.coalesce(F.col("has_terms"), F.lit(False)).alias("has_terms"))
    )
    n_postings = postings.count()
    return Catalog(
        films=films,
        postings=postings,
        description_terms=description_terms,
        info=info,
        broadcast_postings=n_postings <= broadcast_limit,
    )


def analyse_films(film: DataFrame) -> DataFrame:
    """Each film's text, term vector and distinct description lexemes, all that ranking needs."""
    films = film.select(*FILM_TEXT)
    lexemes = (
        lexeme_postings(films, "film_id", "description")
        .groupBy(F.col("doc_id").alias("film_id"))
        .agg(F.collect_set("lexeme").alias("description_lexemes"))
    )
    return films.join(film_term_vectors(films), "film_id").join(lexemes, "film_id", "left").select(
        *FILM_TEXT, "fulltext",
        F.coalesce("description_lexemes", F.expr("cast(array() as array<string>)")).alias("description_lexemes"),
    )


def without_texts_of(films: DataFrame, others: DataFrame) -> DataFrame:
    """Films that ``others`` doesn't hold with the same title and description."""
    return films.join(others.select(*FILM_TEXT), _same_text(films, others), "left_anti")


def _same_text(films: DataFrame, others: DataFrame):
    return (films["film_id"] == others["film_id"]) & films["title"].eqNullSafe(others["title"]) & films[
        "description"
    ].eqNullSafe(others["description"])


def catalog_of(analysed: DataFrame, broadcast_limit: int = BROADCAST_POSTINGS_ROWS) -> Catalog:
    """The catalogue of films analysed before: their vectors are only unfolded."""
    terms = analysed.select("film_id", F.explode("fulltext").alias("term"))
    n_postings = analysed.agg(
        F.sum(F.aggregate("fulltext", F.lit(0), lambda n, term: n + F.size(term["positions"])))
    ).first()[0]
    return Catalog(
        films=analysed.select(*FILM_TEXT),
        postings=terms.select(
            F.col("term.lexeme").alias("lexeme"), "film_id", F.explode("term.positions").alias("position")
        ),
        description_terms=analysed.select("film_id", F.explode("description_lexemes").alias("lexeme")),
        info=analysed.select("film_id", (F.size("fulltext") > 0).alias("has_terms")),
        broadcast_postings=(n_postings or 0) <= broadcast_limit,
    )


def stored_films(film: DataFrame, name: str = "analysed_film") -> DataFrame:
    """The analysed films of ``film``, kept from job to job under the catalog's view ``name``.

    Only films whose title or description the view doesn't hold are analysed. The view
    then moves to a table of exactly these films; if nothing changed, nothing is written.
    """
    spark = film.sparkSession
    films = film.select(*FILM_TEXT)
    if not spark.catalog.tableExists(name):
        return publish(analyse_films(films), name)
    stored = spark.table(name)
    new = materialize(without_texts_of(films, stored))
    gone = without_texts_of(stored, films)
    if new.isEmpty() and gone.isEmpty():
        return stored
    kept = stored.join(films, _same_text(stored, films), "left_semi")
    return publish(kept.unionByName(analyse_films(new)), name)


def stored_catalog(film: DataFrame) -> Catalog:
    """The catalogue of ``film`` from stored vectors, analysing only what changed since."""
    return catalog_of(stored_films(film))


def with_lexeme_numbers(catalog: Catalog, partitions: int) -> Catalog:
    """The same catalogue with a number in place of each lexeme.

    Ranking only asks which lexemes are equal. Jobs with many queries keep and move a list
    of lexemes for each, which takes far less space as numbers than as words.
    """
    lexemes = catalog.postings.select("lexeme").union(catalog.description_terms.select("lexeme")).distinct()
    numbers = materialize(
        dense_index(lexemes, ["lexeme"], "number", partitions).select("lexeme", F.col("number").cast("int"))
    )
    if numbers.count() <= BROADCAST_LEXEMES:
        numbers = F.broadcast(numbers)

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.join(numbers, "lexeme").withColumn("lexeme", F.col("number")).drop("number")

    return replace(
        catalog, postings=numbered(catalog.postings), description_terms=numbered(catalog.description_terms)
    )
