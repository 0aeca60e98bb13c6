"""Streaming reviewer baskets and frequent itemsets.

Distinct (reviewer, movie) pairs of each micro-batch are appended to a pair
table partitioned by a hash bucket of the reviewer. The basket table holds one
row per reviewer and is rewritten only in the buckets the batch touched
(dynamic partition overwrite), so a batch costs in proportion to the reviewers
it touches, not to the whole history. Pairs delivered again change nothing,
because baskets are sets.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkit.operators import baskets as B
from reelkit.operators import patterns as P

DEFAULT_BUCKETS = 64


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def refresh_baskets(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    pairs_path: str,
    baskets_path: str,
    key: str,
    item: str,
    buckets: int,
) -> None:
    """Record the batch's pairs and rebuild the baskets of the buckets it touched.

    The rows of a bucket meet in one task before they are written, so a batch adds one file to each bucket.
    """
    pairs = (
        batch.select(key, item).where(F.col(key).isNotNull()).distinct()
        .withColumn("bucket", _bucket(key, buckets))
    ).persist()
    (pairs.withColumn("batch_id", F.lit(batch_id)).repartition("bucket")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "batch_id").parquet(pairs_path))
    touched = [r["bucket"] for r in pairs.select("bucket").distinct().collect()]
    pairs.unpersist()
    if not touched:
        return
    stored = spark.read.parquet(pairs_path).where(F.col("bucket").isin(touched))
    rebuilt = B.set_baskets(stored.select(key, item, "bucket"), key, item, "movies")
    rebuilt = rebuilt.withColumn("bucket", _bucket(key, buckets))
    (rebuilt.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket").parquet(baskets_path))


def basket_stream(
    reviews: DataFrame,
    pairs_path: str,
    baskets_path: str,
    checkpoint: str,
    key: str = "reviewer",
    item: str = "movie",
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-reviewer movie sets current as reviews stream in."""
    spark = reviews.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        refresh_baskets(spark, batch, batch_id, pairs_path, baskets_path, key, item, buckets)

    writer = reviews.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _versions(spark: SparkSession, table: str, finished: bool) -> list[int]:
    """Numbers of the versions of an itemset table, all or only those written to their end."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*" + ("/_SUCCESS" if finished else ""))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(re.findall(r"/version=(\d+)", f.getPath().toString())[-1]) for f in found)


def refresh_itemsets(
    spark: SparkSession, baskets_path: str, table: str, key: str = "reviewer", min_support: float = 0.001
) -> DataFrame:
    """Mine the current basket table, make the result the content of the itemset table and return it.

    One new basket changes their number and with it every threshold, so a refresh mines all baskets.
    Call it as often as fresh itemsets are needed, not for every micro-batch. Each refresh writes a new
    version in the folder ``table``; ``read_itemsets`` reads the newest finished one, so readers never see
    half a table and a refresh that was cut short changes nothing.
    """
    version = max(_versions(spark, table, finished=False), default=-1) + 1
    mined = P.mine(read_baskets(spark, baskets_path, key), "movies", min_support).itemsets
    mined.write.parquet(f"{table}/version={version}")
    return read_itemsets(spark, table)


def read_itemsets(spark: SparkSession, table: str) -> DataFrame:
    """The frequent itemsets as of the last finished refresh: items and freq."""
    return spark.read.parquet(f"{table}/version={_versions(spark, table, finished=True)[-1]}")


def read_baskets(spark: SparkSession, baskets_path: str, key: str = "reviewer") -> DataFrame:
    """The current basket table: key and movies."""
    return spark.read.parquet(baskets_path).select(key, "movies")
