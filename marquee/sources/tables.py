"""Declared schemas of the store's tables and a checked Parquet reader."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "category": "category_id bigint, name string, last_update timestamp_ntz",
    "film": (
        "film_id bigint, title string, description string, release_year int, "
        "rental_duration int, rental_rate decimal(4,2), length int, "
        "replacement_cost decimal(5,2), rating string, "
        "special_features array<string>, last_update timestamp_ntz"
    ),
    "film_category": "film_id bigint, category_id bigint, last_update timestamp_ntz",
    "inventory": (
        "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz"
    ),
    "patron": (
        "customer_id bigint, store_id bigint, first_name string, last_name string, "
        "email string, active boolean, create_date timestamp_ntz, "
        "last_update timestamp_ntz"
    ),
    "rental": (
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, "
        "customer_id bigint, return_date timestamp_ntz, staff_id bigint, "
        "last_update timestamp_ntz"
    ),
    "payment": (
        "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
        "amount decimal(12,2), payment_date timestamp_ntz, last_update timestamp_ntz"
    ),
}


class SchemaMismatch(ValueError):
    """A table's files do not carry the declared columns and types."""


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` with the declared column order, or raise SchemaMismatch."""
    declared = schema_of(name)
    found = dict(_shape(df.schema))
    wanted = _shape(declared)
    if sorted(found.items()) != sorted(wanted):
        raise SchemaMismatch(f"{name}: expected {wanted}, found {sorted(found.items())}")
    return df.select(*[f.name for f in declared.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and check it against the declared schema.

    ``mergeSchema`` makes Spark look at every file footer, so one stray file
    with other columns or types fails the read instead of being coerced.
    """
    df = spark.read.option("mergeSchema", "true").parquet(table_path(root, name))
    return check_schema(df, name)


def refuse_partial_files(df: DataFrame, name: str) -> DataFrame:
    """Return a table as read, or raise SchemaMismatch if one of its files lacks a column.

    Spark fills a missing column with NULLs, so only files without any value in
    some column are opened to compare their own schema.
    """
    counts = [F.count(c).alias(c) for c in df.columns]
    per_file = df.groupBy(F.input_file_name().alias("_file")).agg(*counts)
    suspects = per_file.where(F.least(*df.columns) == 0).select("_file")
    for row in suspects.toLocalIterator():
        check_schema(df.sparkSession.read.parquet(unquote(row["_file"])), name)
    return df


def read_stream(spark: SparkSession, path: str, name: str, max_files: int = 1) -> DataFrame:
    """Read a folder of Parquet files of a declared table as a stream."""
    return (
        spark.readStream.schema(schema_of(name))
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )


class Tables:
    """Lazily read, schema-checked source tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
