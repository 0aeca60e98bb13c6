"""Similar items against enumeration, with few and with many users treated as heavy."""

from __future__ import annotations

import random

import pytest

from reelkit.operators.similarity import similar_items


def _expected(rows, k):
    users = {}
    for user, item in rows:
        if user is not None and item is not None:
            users.setdefault(item, set()).add(user)
    out = []
    for a, left in users.items():
        found = [
            (-len(left & right) / len(left | right), -len(left & right), b) for b, right in users.items() if b != a and left & right
        ]
        out += [(a, rank, b, -shared, -score) for rank, (score, shared, b) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("heavy", [0, 6, 1000])
def test_matches_enumeration_however_users_are_handled(spark, heavy):
    rng = random.Random(heavy)
    rows = [(rng.randrange(60), f"m{min(rng.randrange(80), rng.randrange(80))}") for _ in range(500)]
    rows += [(99, f"m{i}") for i in range(120)] + [(98, f"m{i}") for i in range(40, 140)]  # very large baskets
    rows += [(None, "m1"), (5, None), (77, "alone")]
    found = similar_items(spark.createDataFrame(rows, "reviewer int, movie string"), k=3, heavy=heavy)
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, 3)


def test_no_rows_without_reviews(spark):
    assert similar_items(spark.createDataFrame([], "reviewer int, movie string")).collect() == []
