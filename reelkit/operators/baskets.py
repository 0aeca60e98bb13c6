"""Baskets: the items of each key (reviewer), as lists or sets, and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.operators.indexing import with_global_index


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column (or in every column of ``subset``)."""
    return df.na.drop(how="any", subset=subset)


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove columns by name; names that do not exist are ignored."""
    return df.drop(*names)


def list_baskets(df: DataFrame, key: str, item: str, out: str = "items") -> DataFrame:
    """One row per key with every non-null item, repeats kept, in ascending order."""
    return df.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias(out))


def set_baskets(df: DataFrame, key: str, item: str, out: str = "movies") -> DataFrame:
    """One row per key with its distinct non-null items in ascending (code-point) order.

    A single shuffle by key: each task first folds its rows into one item set
    per key, so repeats never cross the network, and a key's final set holds
    at most one entry per distinct item however many rows the key has.
    """
    return df.groupBy(key).agg(F.array_sort(F.collect_set(item)).alias(out))


def count_keys(df: DataFrame, key: str, out: str = "n_reviewers") -> DataFrame:
    """One row: the number of distinct non-null keys."""
    return df.agg(F.count_distinct(key).cast("long").alias(out))


def basket_size_profile(df: DataFrame, key: str, item: str) -> DataFrame:
    """How many keys hold baskets of each size (distinct non-null items per key).

    Sizes are counted from distinct pairs, so no basket array is ever built.
    A key whose items are all null has size 0.
    """
    pairs = df.select(key, item).dropDuplicates([key, item])
    sizes = pairs.groupBy(key).agg(F.count(item).cast("int").alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).cast("long").alias("n_baskets"))


def numbered(
    df: DataFrame, order: list, folder: str, pos_col: str = "pos"
) -> DataFrame:
    """Number rows 1..n along ``order`` without funnelling them through one task."""
    return with_global_index(df, order, pos_col, folder, start=1)


def first_baskets(baskets: DataFrame, key: str, n: int = 10, descending: bool = True) -> DataFrame:
    """The first ``n`` baskets in key order with ``pos`` from 1 (a top-n, so only n rows meet)."""
    order = F.col(key).desc() if descending else F.col(key).asc()
    top = baskets.orderBy(order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(order)).cast("int"))
