"""Items whose users overlap most: the exact top ``k`` by Jaccard similarity of their user sets.

Pairs of items are counted within baskets, so a user with n items costs n^2 / 2 pairs. That is fine for ordinary
users, but not for the few with very large baskets. These are handled apart:

* *Ordinary users* (at most ``heavy`` items): pairs are taken from each basket and counted.
* *Heavy users*: every item lists its heavy users. A pair found above adds the size of the overlap of the two
  lists. Pairs that only heavy users connect depend on nothing but the list and the number of users of each
  item, its profile; items of one profile tie and are ordered by name. So profiles are paired instead of items,
  each heavy user's profiles spread over many tasks, and ``k + 1`` items of the best profiles are enough for each item.

The result does not depend on ``heavy``; it only shifts work between the two ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.operators.als import item_index
from reelkit.sources.workspace import run_folder

HEAVY = 500
#: Tasks over which the profiles of one heavy user are paired.
SPREAD = 64


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _score(shared: Column, left: Column, right: Column) -> Column:
    return shared / (left + right - shared)


def _best(pairs: DataFrame, of: str, order: list, n: int) -> DataFrame:
    """The first ``n`` rows of each ``of``; Spark keeps only these in each task before it shuffles."""
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy(of).orderBy(*order)))
    return ranked.where(F.col("rank") <= n)


def _light_pairs(baskets: DataFrame) -> DataFrame:
    """(a, b, light) in both directions: the number of ordinary users with both items."""
    firsts = baskets.select("items", F.posexplode("items").alias("at", "a"))
    rest = F.slice("items", F.col("at") + 2, F.size("items"))
    counted = firsts.select("a", F.explode(rest).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("light"))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return counted.select(both.alias("p"), "light").select("p.a", "p.b", "light")


def _heavy_pairs(items: DataFrame, k: int, work: str) -> DataFrame:
    """(a, b, shared): for each item with heavy users, candidates ranked by the heavy users that both have."""
    named = Window.partitionBy("users", "size").orderBy("idx")
    ranked = items.where(F.size("users") > 0).withColumn("place", F.row_number().over(named))
    profiles = _store(
        ranked.groupBy("users", "size").agg(
            F.min("idx").alias("profile"), F.array_sort(F.collect_list(F.when(F.col("place") <= k + 1, F.col("idx")))).alias("first")
        ), f"{work}/profiles",
    )
    listed = profiles.select("profile", "size", F.explode("users").alias("user"))
    left = listed.select("user", F.col("profile").alias("p"), F.col("size").alias("np")).withColumn("part", F.pmod(F.hash("p"), F.lit(SPREAD)))
    right = listed.select(
        "user", F.col("profile").alias("q"), F.col("size").alias("nq"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    )
    met = left.join(right, ["user", "part"]).groupBy("p", "np", "q", "nq").agg(F.count(F.lit(1)).alias("shared"))
    order = [_score(F.col("shared"), F.col("np"), F.col("nq")).desc(), F.col("shared").desc(), "q"]
    near = _best(met, "p", order, k + 1).select("p", "q", "shared")
    offered = near.join(profiles.select(F.col("profile").alias("q"), "first"), "q").select("p", "shared", F.explode("first").alias("b"))
    members = ranked.join(profiles.select("users", "size", "profile"), ["users", "size"]).select(F.col("profile").alias("p"), F.col("idx").alias("a"))
    return members.join(offered, "p").where("a != b").select("a", "b", "shared")


def similar_items(
    df: DataFrame, user: str = "reviewer", item: str = "movie", k: int = 10, heavy: int = HEAVY, folder: str | None = None
) -> DataFrame:
    """(item, rank, similar_item, shared, score): for each item the ``k`` others with the most similar users.

    Higher score first, then more shared users, then the name. Items that share no user with another have no rows.
    Repeated rows do not matter; rows without user or item are left out.
    """
    work = folder or run_folder(df.sparkSession, "similar")
    names = item_index(df, item, "idx", f"{work}/index")  # numbered in order of name, so ties are ordered by number
    pairs = _store(df.where(F.col(user).isNotNull()).join(names, item).select(F.col(user).alias("user"), "idx").distinct(), f"{work}/pairs")
    baskets = pairs.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    heavy_users = _store(baskets.where(F.col("n") > heavy).select("user"), f"{work}/heavy")
    items = _store(
        pairs.join(heavy_users.withColumn("heavy", F.lit(True)), "user", "left").groupBy("idx").agg(
            F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_list(F.when(F.col("heavy"), F.col("user")))).alias("users")
        ), f"{work}/items",
    )
    ordinary = pairs.join(heavy_users, "user", "left_anti").groupBy("user").agg(F.array_sort(F.collect_list("idx")).alias("items"))
    side = lambda name: items.select(F.col("idx").alias(name), F.col("size").alias(f"n{name}"), F.col("users").alias(f"u{name}"))
    light = _light_pairs(ordinary).join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "na", "nb", (F.col("light") + F.size(F.array_intersect("ua", "ub"))).alias("shared")
    )
    sizes = lambda name: side(name).drop(f"u{name}")
    only_heavy = _heavy_pairs(items, k, work).join(sizes("a"), "a").join(sizes("b"), "b").select("a", "b", "na", "nb", "shared")
    # A pair can come both ways; the way over baskets counts all its users.
    met = light.unionByName(only_heavy).groupBy("a", "b", "na", "nb").agg(F.max("shared").alias("shared"))
    scored = met.withColumn("score", _score(F.col("shared"), F.col("na"), F.col("nb")))
    top = _best(scored, "a", [F.col("score").desc(), F.col("shared").desc(), "b"], k)
    title = lambda idx, name: names.select(F.col("idx").alias(idx), F.col(item).alias(name))
    return top.join(title("a", item), "a").join(title("b", f"similar_{item}"), "b").select(
        item, F.col("rank").cast("int").alias("rank"), f"similar_{item}", "shared", "score"
    )
