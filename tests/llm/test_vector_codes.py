"""Vector codes against a brute-force version, on ordinary, repeated and odd vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from reelkit.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def _nearest(points, book):
    away = ((points[:, None] - book[None]) ** 2).sum(axis=2)
    return away.argmin(axis=1), away.min(axis=1)


def _expected(rows, entries=256):
    usable = sorted((i, v, label) for i, v, label in rows if v and None not in v and np.isfinite(v).all())
    ints = np.floor(np.array([v for _, v, _ in usable], np.float32).astype(np.float64) * 1024).astype(np.int64)
    codes, error, flat = [], 0, []
    for part in np.split(ints, 4, axis=1):
        book = part[:entries].copy()
        for _ in range(4):
            chosen, _ = _nearest(part, book)
            for e in set(chosen.tolist()):
                members = part[chosen == e]
                book[e] = members.sum(axis=0) // len(members)
        chosen, away = _nearest(part, book)
        codes.append(chosen)
        error = error + away
        flat += book.ravel().tolist()
    sha = hashlib.sha256(",".join(map(str, flat)).encode()).hexdigest()
    by_label = {}
    for (_, _, label), e in zip(usable, error.tolist()):
        by_label[label] = by_label.get(label, 0) + e
    return sorted(
        (i, "".join(f"{c[k]:02x}" for c in codes), int(error[k]), by_label[label], sha) for k, (i, _, label) in enumerate(usable)
    )


@pytest.mark.parametrize("spread", [0.02, 1.0, 5000.0])
def test_codes_match_brute_force(spark, spread):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(30, 8)) * spread * 3
    vectors = (middles[rng.integers(30, size=1500)] + rng.normal(size=(1500, 8)) * spread).astype(np.float32)
    vectors[200:300] = vectors[7]  # repeats, also among the first entries
    rows = [(i * 3, v.tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(vectors)]
    rows += [(1, None, 1), (2, [None] * 8, 1), (4, [float("nan")] * 8, 2), (5, [float("inf")] + [0.0] * 7, 2), (7, [0.0] * 8, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(tuple(r) for r in vector_codes.compress(docs).collect()) == _expected(rows)


def test_balls_own_their_points():
    rng = np.random.default_rng(6)
    points = rng.integers(-300, 300, size=(3000, 4)) // 100 * 100 + rng.integers(5, size=(3000, 4))
    book = points[:50].copy()
    balls = vector_codes.build_balls(points)
    sums, counts, chosen = vector_codes.own(points, balls, book, each=True)
    assert (chosen == _nearest(points, book)[0]).all()
    assert (counts == np.bincount(chosen, minlength=50)).all()
    assert all((sums[e] == points[chosen == e].sum(axis=0)).all() for e in range(50))


def test_few_repeated_and_missing_vectors(spark):
    same = (1, [0.5] * 4, None)
    odd = [same, same, (None, [1.0] * 4, 3), (9, [1.0] * 8, 3), (10, [1e30] * 4, 3), (11, [], 3)]
    found = vector_codes.compress(spark.createDataFrame(odd, SCHEMA).withColumnRenamed("x", "y")).collect()
    assert sorted((r["vec_id"] or 0, r["code"], r["error"]) for r in found) == [(0, "02020202", 0), (1, "00000000", 0), (1, "00000000", 0)]
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).collect() == []
