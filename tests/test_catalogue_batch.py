"""New and changed films reach every stored table; stored film vectors follow the catalogue."""

import pytest

from marquee.operators import catalog as cat

SCHEMA = "id bigint, value string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stored_films_analyse_only_what_changed(spark, monkeypatch):
    analysed = []
    analyse = cat.analyse_films
    monkeypatch.setattr(cat, "analyse_films", lambda film: analysed.append(film.count()) or analyse(film))
    schema = "film_id bigint, title string, description string"
    first = [(1, "Fox", "red foxes"), (2, "Owl", None), (3, "", ""), (4, "Den", "a den")]
    later = [(1, "Fox", "red foxes"), (2, "Owl", "an owl"), (3, "", ""), (5, "Sea", None)]
    for films in (first, first, later):
        film = spark.createDataFrame(films, schema)
        stored = cat.catalog_of(cat.stored_films(film, "films_of_a_test"))
        fresh = cat.build_catalog(film)
        for part in ("films", "postings", "description_terms", "info"):
            columns = getattr(fresh, part).columns
            assert _rows(getattr(stored, part).select(columns)) == _rows(getattr(fresh, part)), part
    assert analysed == [4, 2]
    spark.sql("DROP VIEW films_of_a_test")
