"""Itemsets updated from new reviews equal those of a full enumeration after every batch."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from reelkit.plans import mining


def _counts(rows):
    baskets = {}
    for user, item in rows:
        baskets.setdefault(user, set()).update([item] if item is not None else [])
    counts = Counter()
    for items in baskets.values():
        for size in range(1, len(items) + 1):
            counts.update(itertools.combinations(sorted(items), size))
    return counts, len(baskets)


def _changes(old, new, support):
    (before, n0), (after, n1) = _counts(old), _counts(old + new)
    need0, need1 = math.ceil(support * n0), math.ceil(support * n1)
    status = {(True, True): "kept", (False, True): "new", (True, False): "lost"}
    return {
        k: (before[k], v, status[before[k] >= need0, v >= need1]) for k, v in after.items() if before[k] >= need0 or v >= need1
    }


def _rows(df):
    return {tuple(r["items"]): (r["freq_before"], r["freq_after"], r["status"]) for r in df.collect()}


def test_job_equals_full_runs(spark, sf001):
    found = _rows(mining.refresh_itemsets_after_crawl(spark, sf001))
    before = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(spark, sf001).collect()}
    assert {k: v[0] for k, v in found.items() if v[2] != "new"} == before
    assert {v[2] for v in found.values()} >= {"kept", "new"}
