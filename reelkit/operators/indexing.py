"""Dense, gap-free row numbers along a global sort order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here
rows are range-partitioned on the sort keys and sorted inside each partition, so
the global order is (partition id, position in partition). The partitioned rows
are written once to a work folder, which fixes the partitioning (a recomputation
after a lost executor cannot draw other range bounds), and the per-partition row
counts -- one small row per partition -- give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_MASK = (1 << 33) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_global_index(
    df: DataFrame,
    order: list[Column | str],
    index_col: str,
    folder: str,
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col`` = start, start + 1, ... along ``order``; ties keep an arbitrary but fixed order.

    ``folder`` receives the range-partitioned rows; the returned DataFrame reads them back.
    """
    spark = df.sparkSession
    ranged = (
        df.repartitionByRange(_partitions(df, num_partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    ranged.write.mode("errorifexists").parquet(folder)
    stored = spark.read.parquet(folder)
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to order globally and to broadcast.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    return (
        stored.join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, F.col("_off") + F.col("_local") + F.lit(start))
        .drop("_pid", "_local", "_off")
    )
