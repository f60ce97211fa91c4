"""Where jobs write, and how they write.

Every job writes below one shared folder: the ``spark.checkpoint.dir`` the
cluster names. Only a local session without that setting gets a fresh
temporary folder, as in tests. Writes go through Parquet; partial rewrites use
dynamic partition overwrite so untouched partitions keep their files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set only when unset on local."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="marquee-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's copy of a table."""
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared folder: cuts lineage, survives lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # A table without rows may have no file to take a schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` in a fresh folder and let the catalog's view ``name`` show it.

    The view moves only once the write has ended, so readers never see half a
    table and a failed write leaves the one before it in place.
    """
    spark = df.sparkSession
    path = new_table_dir(spark, name)
    table = write_table(df, path)
    if table.isEmpty():
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in df.schema)
        rows = f"SELECT {columns} WHERE false"
    else:
        rows = f"SELECT * FROM parquet.`{path}`"
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {rows}")
    return table


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others keep their files."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table if it exists and has rows in any file."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
