"""Closed itemsets against enumeration, and on a basket far too long to enumerate."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest

from reelkit.operators.closed import closed_itemsets
from reelkit.plans import mining

SCHEMA = "reviewer int, movie string"


def _closed(itemsets):
    best = {}
    for items, freq in itemsets.items():
        for x in items:
            smaller = tuple(i for i in items if i != x)
            best[smaller] = max(best.get(smaller, 0), freq)
    return {k: v for k, v in itemsets.items() if v > best.get(k, 0)}


def _rows(df):
    return {tuple(r["items"]): r["freq"] for r in df.collect()}


@pytest.mark.parametrize("support", [0.02, 0.15])
def test_matches_enumeration(spark, support):
    rng = random.Random(23)
    rows = [(rng.randrange(40), f"m{min(rng.randrange(12), rng.randrange(12))}") for _ in range(220)]
    rows += [(i, m) for i in range(40) for m in ("always", f"with{i % 3}", f"also{i % 3}")] + [(3, None)]
    baskets = {}
    for user, item in rows:
        baskets.setdefault(user, set()).update([item] if item else [])
    counts = Counter(s for b in baskets.values() for k in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), k))
    frequent = {k: v for k, v in counts.items() if v >= math.ceil(support * len(baskets))}
    assert _rows(closed_itemsets(spark.createDataFrame(rows, SCHEMA), support)) == _closed(frequent)


def test_long_baskets_and_nothing(spark):
    movies = [f"m{i:02}" for i in range(40)]
    assert _rows(closed_itemsets(spark.createDataFrame([(1, m) for m in movies], SCHEMA), 0.001)) == {tuple(movies): 1}
    assert closed_itemsets(spark.createDataFrame([], SCHEMA), 0.001).collect() == []


def test_job_keeps_what_the_frequent_sets_say(spark, sf001):
    frequent = _rows(mining.frequent_itemsets(spark, sf001))
    assert _rows(mining.closed_itemsets(spark, sf001)) == _closed(frequent)
