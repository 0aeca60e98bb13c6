"""Groups of overlapping documents against a brute-force version, and the sketches behind them."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from reelkit.llm import shingle_overlap


def _sets(texts):
    found = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    return found


def _expected(rows):
    sets = _sets([t for _, t in rows])
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 85 * (len(a) + len(sets[j]) - both):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [(rows[i][0], len(sets[i]), rows[find(i)][0], find(i) == i) for i in range(len(rows))]


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [2048, 20])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_overlap, "BLOCK", block)
    rng = random.Random(31)
    texts = [None, "", " \t\n", "one", "One", "one two", "one two three", "ONE two Three four", "É é", "é é"]
    for size in (6, 9, 14, 40, 150, 1100, 2500):  # made-up words; copies with more and more edits link in chains
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        texts += [_edited(rng, base, rng.randrange(max(2, size // 12))) for _ in range(60)]
    texts += [" ".join(f"w{rng.randrange(30)}" for _ in range(rng.randrange(1, 40))) for _ in range(80)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(tuple(r) for r in shingle_overlap.groups(docs).collect()) == _expected(rows)


def test_repeated_rows_missing_ids_and_nothing(spark):
    schema = "doc_id long, text string, n string, band string, root string"
    rows = [(4, "a b c d", "x", "x", "x")] * 2 + [(None, "a b c d", None, None, None), (None, "other words", None, None, None), (None, None, None, None, None)]
    found = shingle_overlap.groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(4, 2, 4, True)] * 2 + [(None, 2, 4, False), (None, 1, None, False), (None, 0, None, False)], key=repr
    )
    assert shingle_overlap.groups(spark.createDataFrame([], schema)).collect() == []


def test_estimates_are_near_the_similarity():
    rng = np.random.default_rng(1)
    for n in (5, 60, 3000):
        repeats = shingle_overlap.repeats_for(n)
        off = []
        for _ in range(200):
            hashes = rng.integers(1 << 63, size=n + n // 5, dtype=np.uint64)
            left, right = hashes[:n], hashes[n // 5 :]
            a, b = (shingle_overlap.registers(h, repeats)[None] for h in (left, right))
            dealt = np.array([n * repeats])
            off.append(shingle_overlap.similarity(a, b, dealt, dealt)[0] - (n - n // 5) / (n + n // 5))
        assert abs(np.mean(off)) < 0.01
        assert np.std(off) < 0.06
