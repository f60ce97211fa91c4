"""A hand-sized store written as Parquet tables with the declared schemas.

Every name, text and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from marquee.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)

FILMS = [
    (1, "red fox", "Nature"),
    (2, "owl den", "Nature|Night"),
    (3, "red fox den", "Nature"),
    (4, "red and fox", "Nature"),
    (5, "blue ship", "Sea"),
    (6, None, "Sea"),
]
COPIES = {10: 1, 11: 1, 20: 2, 30: 3, 40: 4, 50: 5, 60: 6}
CATEGORIES = {1: "Nature", 2: "Night", 3: "Sea"}


def write_shop(spark, root: str, rentals=None) -> str:
    """Write the shop's tables under ``root``; ``rentals`` is (id, copy, customer, amount)."""
    if rentals is None:
        rentals = [(1, 10, 1, "1.00"), (2, 11, 1, "2.00"), (3, 20, 1, "4.00"), (4, 50, 11, "8.00")]
    by_name = {v: k for k, v in CATEGORIES.items()}
    tables = {
        "film": [
            (fid, "", desc, 2020, 3, Decimal("2.99"), 90, Decimal("19.99"), "PG", [], T0)
            for fid, desc, _ in FILMS
        ],
        "category": [(cid, name, T0) for cid, name in CATEGORIES.items()],
        "film_category": [
            (fid, by_name[c], T0) for fid, _, cats in FILMS for c in cats.split("|")
        ],
        "inventory": [(iid, fid, 1, T0) for iid, fid in COPIES.items()],
        "patron": [
            (cid, 1, f"First{cid}", f"Last{cid}", None, cid != 11, T0, T0) for cid in (1, 2, 11)
        ],
        "rental": [
            (rid, T0 + dt.timedelta(days=rid), copy, cust, None, 1, T0 + dt.timedelta(days=rid))
            for rid, copy, cust, _ in rentals
        ],
        "payment": [
            (rid, cust, 1, rid, Decimal(amount), T0 + dt.timedelta(days=rid), T0 + dt.timedelta(days=rid))
            for rid, _, cust, amount in rentals
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet")
        )
    return root
