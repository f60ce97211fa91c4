"""Dense, ordered row numbers without a single-partition window.

Rows are range partitioned and sorted on the ordering keys; each row's number
is its position inside its partition plus the row count of all earlier
partitions. Only one row per partition ever meets in a single task, so the
numbering scales with the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.storage import materialize


def dense_index(df: DataFrame, order_cols: list[str], name: str, partitions: int) -> DataFrame:
    """Add ``name``: 1..n in the order of ``order_cols`` (which must be unique)."""
    ranged = materialize(
        df.repartitionByRange(partitions, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    pid = F.shiftright(F.col("_mid"), 33)
    local = ranged.withColumn("_pid", pid).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    )
    offsets = (
        local.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_pid", "_offset")
    )
    # One row per partition: a size bound that holds at any scale.
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_mid", "_pid", "_local", "_offset")
    )
