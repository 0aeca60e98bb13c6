"""Approximate profiles against exact answers on built rows."""

from __future__ import annotations

import itertools
import random

from reelkit.operators import sketches as K


def test_distinct_per_group_is_exact_for_small_groups(spark):
    rows = [("small", i % 37) for i in range(500)] + [("big", i) for i in range(20000)] + [("big", 1)] * 50
    df = spark.createDataFrame(rows, "movie string, reviewer int")
    got = {r[0]: r[1] for r in K.distinct_per_group(df, "movie", "reviewer", exact_below=1000).collect()}
    assert got["small"] == 37
    assert abs(got["big"] - 20000) <= 0.05 * 20000


def test_distinct_estimates_of_many_large_groups_stay_within_bounds(spark):
    # 60 groups of 2,000 to 61,000 distinct values each, every value repeated once.
    df = spark.range(60).selectExpr("id as g", "explode(sequence(0, 2000 + id * 1000)) as v")
    df = df.unionByName(df).selectExpr("cast(g as string) as movie", "cast(v * 7919 + g as int) as reviewer")
    got = {r[0]: r[1] for r in K.distinct_per_group(df, "movie", "reviewer").collect()}
    errors = [abs(got[str(g)] - (2001 + g * 1000)) / (2001 + g * 1000) for g in range(60)]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_quantiles_within_rank_error(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 10) for _ in range(3000)]
    df = spark.createDataFrame([("m", v) for v in values], "movie string, rating int")
    r = K.quantiles_per_group(df, "movie", "rating", [0.5, 0.9], ["p50", "p90"]).first()
    n = len(values)
    for q, v in [(0.5, r["p50"]), (0.9, r["p90"])]:
        below = sum(x < v for x in values) / n
        at_or_below = sum(x <= v for x in values) / n
        assert below <= q + 0.01 and at_or_below >= q - 0.01
    assert r["n"] == n


def test_frequent_pairs_exact_when_all_baskets_fit(spark):
    rng = random.Random(5)
    baskets = [sorted(set(rng.sample("abcdefghij", rng.randint(1, 4)))) for _ in range(400)]
    df = spark.createDataFrame([(i, m) for i, b in enumerate(baskets) for m in b + b[:1]], "reviewer int, movie string")
    got = {(r[0], r[1]): r[2] for r in K.frequent_pairs(df, "reviewer", "movie", threshold=0.05, error=0.001).collect()}
    counts = {}
    for b in baskets:
        for p in itertools.combinations(b, 2):
            counts[p] = counts.get(p, 0) + 1
    expected = {p: c / 400 for p, c in counts.items() if c / 400 >= 0.049}
    assert got.keys() == expected.keys()
    assert all(abs(got[p] - expected[p]) < 1e-12 for p in got)


def test_frequent_pairs_of_a_real_sample_stay_within_the_error(spark):
    # Of 20,000 reviewers every second holds A and B, every fifth A and C, and one in a hundred B and D.
    df = spark.range(20_000).selectExpr(
        "id as reviewer", "explode(filter(array('A', if(id % 2 = 0, 'B', null), if(id % 5 = 0, 'C', null), "
        "if(id % 100 = 0, 'D', null)), m -> m is not null)) as movie",
    )
    assert K.sample_size(0.05, 0.99, 16) * 1.1 < 10_000
    got = {(r[0], r[1]): r[2] for r in K.frequent_pairs(df, "reviewer", "movie", threshold=0.15, error=0.05).collect()}
    assert got.keys() == {("A", "B"), ("A", "C"), ("B", "C")} or got.keys() == {("A", "B"), ("A", "C")}
    assert abs(got["A", "B"] - 0.5) <= 0.05 and abs(got["A", "C"] - 0.2) <= 0.05


def test_sample_size_grows_as_error_shrinks():
    assert K.sample_size(0.001, 0.99) > K.sample_size(0.002, 0.99) > 0
