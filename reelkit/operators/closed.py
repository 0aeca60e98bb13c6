"""Closed frequent itemsets: those that no larger itemset in equally many baskets already implies.

Mining all frequent itemsets and dropping the implied ones fails on long baskets, since n items that occur together
have 2^n - 1 subsets. Here only closed sets are ever built. Each starts from a smaller closed set: one item is added,
and then every item that all baskets with the result share. To reach each closed set once, a result is kept only if
that last step adds no item before the added one. All sets of a round grow together, in joins of the (set, basket)
pairs with the items of the baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators.als import item_index
from reelkit.operators.patterns import min_count
from reelkit.sources.workspace import run_folder


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def closed_itemsets(df: DataFrame, min_support: float, user: str = "reviewer", item: str = "movie", folder: str | None = None) -> DataFrame:
    """(items, freq) of each closed itemset in at least ``min_support`` of the baskets; items ascend.

    A basket is the distinct non-null items of one user. Repeated rows do not matter.
    """
    work = folder or run_folder(df.sparkSession, "closed-itemsets")
    names = item_index(df, item, "idx", f"{work}/index")
    n_baskets = df.select(user).distinct().count()
    least = max(min_count(min_support, n_baskets), 1)
    pairs = df.join(names, item).select(F.struct(F.col(user)).alias("basket"), "idx").distinct()
    pairs = _store(pairs.select(F.xxhash64("basket").alias("basket"), "idx"), f"{work}/pairs")
    counts = pairs.groupBy("idx").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    held = _store(pairs.join(counts.select("idx"), "idx", "left_semi"), f"{work}/held")

    everywhere = F.array_sort(F.collect_list(F.when(F.col("n") == n_baskets, F.col("idx"))))  # what all baskets share
    sets = _store(counts.agg(everywhere.alias("items")).select(
        F.lit(0).cast("long").alias("id"), "items", F.lit(n_baskets).cast("long").alias("n")
    ), f"{work}/sets-0")
    inside = held.select("basket").distinct().select(F.lit(0).cast("long").alias("id"), F.lit(-1).alias("core"), "basket")
    found, size = [sets.where(F.size("items") > 0)], 0
    while True:
        size += 1
        grown = inside.join(held, "basket").where(F.col("idx") > F.col("core")).select("id", "idx", "basket")
        larger = grown.groupBy("id", "idx").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
        larger = larger.join(sets.select("id", F.col("items").alias("smaller")), "id").where(~F.array_contains("smaller", F.col("idx")))
        larger = _store(larger.withColumn("new", F.monotonically_increasing_id()), f"{work}/larger-{size}")
        inside = _store(
            grown.join(larger.select("id", "idx", "new"), ["id", "idx"]).select(F.col("new").alias("id"), F.col("idx").alias("core"), "basket"),
            f"{work}/inside-{size}",
        )
        shared = inside.select("id", "basket").join(held, "basket").groupBy("id", "idx").agg(F.count(F.lit(1)).alias("m"))
        closed = (
            shared.join(larger.select(F.col("new").alias("id"), "n", "smaller", F.col("idx").alias("core")), "id").where("m = n")
            .groupBy("id", "n", "core", "smaller").agg(F.array_sort(F.collect_list("idx")).alias("items"))
        )
        first = closed.where("filter(items, x -> x < core) = filter(smaller, x -> x < core)")
        sets = _store(first.select("id", "items", "n"), f"{work}/sets-{size}")
        if sets.isEmpty():
            break
        found.append(sets)
        inside = inside.join(sets.select("id"), "id", "left_semi")

    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    titled = everything.select("items", "n", F.explode("items").alias("idx")).join(names, "idx")
    return titled.groupBy("items", "n").agg(F.array_sort(F.collect_list(item)).alias("titles")).select(
        F.col("titles").alias("items"), F.col("n").alias("freq")
    )
