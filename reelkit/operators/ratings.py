"""The rating matrix: one rating per (user, item), its split and cold-start checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Resolution of the split hash: the share of pairs sent to train is exact to 1e-6.
_SPLIT_BUCKETS = 1_000_000


def average_pairs(
    df: DataFrame, user: str = "reviewer", item: str = "movie", rating: str = "rating", count_col: str | None = "n_rows"
) -> DataFrame:
    """One row per (user, item) with the mean rating of all its rows (each row counted)."""
    aggs = [F.avg(F.col(rating).cast("double")).alias(rating)]
    if count_col:
        aggs.append(F.count(F.lit(1)).cast("long").alias(count_col))
    return df.groupBy(user, item).agg(*aggs)


def split_side(keys: list[str], ratio: float = 0.75, seed: int = 42) -> tuple:
    """A column 'train'/'test' drawn from a seeded hash of the key columns.

    The side depends only on the keys and the seed, never on partitioning, task
    order or the rating, so the split is the same in every run and on every cluster.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(_SPLIT_BUCKETS))
    return F.when(bucket < F.lit(int(round(ratio * _SPLIT_BUCKETS))), "train").otherwise("test")


def split(df: DataFrame, keys: list[str], ratio: float = 0.75, seed: int = 42, side_col: str = "side") -> DataFrame:
    """Tag every row with ``side_col`` = 'train' or 'test' (about ``ratio`` train)."""
    return df.withColumn(side_col, split_side(keys, ratio, seed))


def split_frames(df: DataFrame, keys: list[str], ratio: float = 0.75, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(train, test) as two DataFrames over the same seeded hash split."""
    side = split_side(keys, ratio, seed)
    return df.where(side == "train"), df.where(side == "test")


def warm_flags(
    scores: DataFrame, known: DataFrame, user: str = "reviewer", item: str = "movie", out: str = "warm"
) -> DataFrame:
    """Add ``out`` = both the user and the item occur somewhere in ``known``.

    Distinct known users and items are each joined once; Spark picks the join
    strategy from their measured size at run time.
    """
    users = known.select(user).distinct().withColumn("_u", F.lit(True))
    items = known.select(item).distinct().withColumn("_i", F.lit(True))
    flagged = scores.join(users, user, "left").join(items, item, "left")
    return flagged.withColumn(out, F.coalesce(F.col("_u") & F.col("_i"), F.lit(False))).drop("_u", "_i")


def warm_only(scores: DataFrame, known: DataFrame, user: str = "reviewer", item: str = "movie") -> DataFrame:
    """Rows of ``scores`` whose user and item both occur in ``known`` (two semi-joins)."""
    return scores.join(known.select(user).distinct(), user, "left_semi").join(
        known.select(item).distinct(), item, "left_semi"
    )
