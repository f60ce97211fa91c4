"""Jobs against DuckDB SQL that states the same result over the same tables."""

import decimal
import os

import duckdb
import pytest

from marquee import jobs
from marquee.operators import feeds, quality, reports

TABLES = ["category", "film", "film_category", "inventory", "patron", "rental", "payment"]

CASES = {
    "load_rental_feed": (jobs.load_rental_feed, feeds.CURRENT_RENTALS_SQL),
    "load_payment_feed": (jobs.load_payment_feed, feeds.DISTINCT_PAYMENTS_SQL),
    "rental_history": (jobs.rental_history, feeds.RENTAL_HISTORY_SQL),
    "validate_catalogue": (jobs.validate_catalogue, quality.CATALOGUE_KEY_VIOLATIONS_SQL),
    "rental_quarantine": (jobs.rental_quarantine, quality.RENTAL_QUARANTINE_SQL),
    "check_new_rental_refs": (jobs.check_new_rental_refs, quality.NEW_RENTAL_REF_VIOLATIONS_SQL),
    "check_patron_deletes": (jobs.check_patron_deletes, quality.BLOCKED_PATRON_DELETES_SQL),
    "first_time_renters": (jobs.first_time_renters, quality.FIRST_TIME_RENTERS_SQL),
    "payment_quarantine": (jobs.payment_quarantine, quality.PAYMENT_QUARANTINE_SQL),
    "check_profile_not_null": (jobs.check_profile_not_null, quality.PROFILE_NOT_NULL_VIOLATIONS_SQL),
    "sales_by_category": (jobs.sales_by_category, reports.SALES_BY_CATEGORY_SQL),
}


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return str(value)
    return value


def _rows(rows):
    return sorted(
        (tuple(_norm(v) for v in r) for r in rows),
        key=lambda t: tuple((v is None, str(v)) for v in t),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_dir, scale, name):
    root = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = job(spark, root).collect()
    assert _rows(got) == _rows(expected)
    if name == "sales_by_category":
        assert [r[0] for r in got] == [r[0] for r in expected]
