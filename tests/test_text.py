from pyspark.sql import functions as F

from marquee.functions.text import query_lexemes, term_vectors
from marquee.operators.catalog import film_term_vectors

import brute


def _vectors(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = term_vectors(docs, "id", "text").orderBy("id").collect()
    return [
        None if r.vector is None else {e.lexeme: list(e.positions) for e in r.vector} for r in rows
    ]


def test_worked_examples(spark):
    got = _vectors(
        spark,
        ["The sailors are running", "A slow-moving ship", "Cats chase cats", "of the", None],
    )
    assert got[0] == {"run": [4], "sailor": [2]}
    assert got[1] == {"move": [4], "ship": [5], "slow": [3], "slow-mov": [2]}
    assert got[2] == {"cat": [1, 3], "chase": [2]}
    assert got[3] == {}
    assert got[4] is None


def test_case_punctuation_and_space_do_not_matter(spark):
    a, b = _vectors(spark, ["Red  FOX,\tden!", "red fox den"])
    assert a == b


def test_compound_parts_and_stop_word_gaps(spark):
    # Made-up phrases exercising three-part compounds and doubled hyphens.
    (got,) = _vectors(spark, ["a coming-of-age tale--told"])
    assert got == {"age": [5], "come": [3], "coming-of-ag": [2], "tale": [6], "told": [7]}


def test_vectors_sorted_by_lexeme_bytes(spark):
    docs = spark.createDataFrame([(1, "zebra Ärger apple")], "id long, text string")
    (row,) = term_vectors(docs, "id", "text").collect()
    lexemes = [e.lexeme for e in row.vector]
    assert lexemes == sorted(lexemes, key=lambda s: s.encode())


def test_vectors_are_built_without_moving_words(spark):
    docs = spark.range(3).selectExpr("id", "concat('red fox ', id) AS text")
    plan = term_vectors(docs, "id", "text")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Generate" not in plan


def test_film_vectors_match_plain_python(spark, data_dir):
    film = spark.read.parquet(f"{data_dir}/sf0.01/film.parquet")
    got = {
        r.film_id: {e.lexeme: list(e.positions) for e in r.fulltext}
        for r in film_term_vectors(film).collect()
    }
    rows = film.select("film_id", F.concat_ws(" ", "title", "description").alias("doc")).collect()
    for r in rows:
        assert got[r.film_id] == brute.vector(r.doc), r.film_id


def test_query_lexemes_drop_positions_and_repeats(spark):
    q = spark.createDataFrame([(7, "fox red red owl"), (8, None)], "query_id long, text string")
    got = sorted((r.query_id, r.lexeme) for r in query_lexemes(q, "query_id", "text").collect())
    assert got == [(7, "fox"), (7, "owl"), (7, "red")]
