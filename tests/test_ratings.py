"""Rating matrix, seeded split, cold-start flags and dense indexes."""

from __future__ import annotations

from reelkit.operators import ratings as RT
from reelkit.operators.indexing import with_global_index


def test_average_pairs_counts_every_row(spark):
    df = spark.createDataFrame([(1, "a", 8), (1, "a", 8), (1, "a", 0), (2, "a", 5)], "reviewer int, movie string, rating int")
    got = {(r[0], r[1]): (r[2], r[3]) for r in RT.average_pairs(df).collect()}
    assert got == {(1, "a"): (16 / 3, 3), (2, "a"): (5.0, 1)}


def test_split_is_complete_stable_and_about_a_quarter(spark):
    pairs = spark.range(20000).selectExpr("cast(id % 997 as int) as reviewer", "cast(id as string) as movie", "1.0 as rating")
    a = RT.split(pairs.repartition(3), ["reviewer", "movie"]).select("movie", "side")
    b = RT.split(pairs.repartition(11), ["reviewer", "movie"]).select("movie", "side")
    da, db = dict(map(tuple, a.collect())), dict(map(tuple, b.collect()))
    assert da == db and len(da) == 20000
    share = sum(1 for s in da.values() if s == "test") / len(da)
    assert 0.24 <= share <= 0.26


def test_warm_flags(spark):
    known = spark.createDataFrame([(1, "a"), (2, "b")], "reviewer int, movie string")
    scores = spark.createDataFrame([(1, "b", 1.0), (1, "c", 2.0), (3, "a", 3.0), (1, "b", 1.0)], "reviewer int, movie string, prediction float")
    got = sorted(tuple(r) for r in RT.warm_flags(scores, known).select("reviewer", "movie", "warm").collect())
    assert got == [(1, "b", True), (1, "b", True), (1, "c", False), (3, "a", False)]
    assert RT.warm_only(scores, known).count() == 2


def test_global_index_is_dense_and_ordered(spark, scratch):
    values = spark.createDataFrame([(f"m{i:04d}",) for i in range(500)] + [("Ä",), ("a",)], "movie string")
    out = with_global_index(values.repartition(5), ["movie"], "idx", f"{scratch}/ranged", num_partitions=7).collect()
    got = sorted((r["idx"], r["movie"]) for r in out)
    assert [i for i, _ in got] == list(range(502))
    assert [m for _, m in got] == sorted(m for _, m in got)
