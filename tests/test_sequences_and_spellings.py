"""Sequences and spellings against enumeration."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

from reelkit.operators.sequences import frequent_sequences
from reelkit.operators.spellings import fold, looked_up, own_keys, spellings
from reelkit.plans import mining


def _patterns(days):
    """Every pattern that a sequence of item sets contains."""
    found = {()}
    for items in days:
        subsets = [s for k in range(1, len(items) + 1) for s in itertools.combinations(sorted(items), k)]
        found |= {(*p, s) for p in found for s in subsets}
    return found - {()}


def test_sequences_match_enumeration(spark):
    rng = random.Random(41)
    rows = [(rng.randrange(30), rng.choice("abcde"), f"{rng.randrange(1, 4)} March 20{rng.choice([18, 19])}") for _ in range(130)]
    expected = {}
    for user, item, date in rows:
        day = (date[-4:], date[0])
        expected.setdefault(user, {})[item] = min(day, expected.setdefault(user, {}).get(item, day))
    odd = ["31 February 2019", "march 2019", None, "2019-03-01", "07 March 2019", "7 March 2019 ", ""]  # made up, not days as written
    rows += [(1, "never", date) for date in odd] + [(99, "never", None), (1, None, "7 March 2019")]
    counts = Counter()
    for firsts in expected.values():
        days = [[i for i, d in firsts.items() if d == day] for day in sorted(set(firsts.values()))]
        counts.update(_patterns(days))
    need = math.ceil(0.1 * len(expected))
    found = frequent_sequences(spark.createDataFrame(rows, "reviewer int, movie string, review_date string"), 0.1).collect()
    assert {tuple(map(tuple, r["pattern"])): r["freq"] for r in found} == {k: v for k, v in counts.items() if v >= need}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _spellings(titles):
    found = {}
    for a, b in itertools.combinations(sorted(titles), 2):
        x, y = fold(a), fold(b)
        if re.sub("[^0-9]", "", x) == re.sub("[^0-9]", "", y) and abs(len(x) - len(y)) <= max(len(x), len(y)) / 10:
            if 10 * (d := _distance(x, y)) <= max(len(x), len(y)):
                found[a, b] = (d, titles[a], titles[b])
    return found


def test_spellings_match_enumeration(spark):
    rng = random.Random(43)
    titles = {"Café (2001)": 0, "Café (2001)": 0, "CAFÉ  (2001)": 0, "Café (2002)": 0, "A": 0, "a ": 0, "": 0, " ": 0, "Up 1": 0, "Up 2": 0}
    for size in (9, 10, 19, 20, 31, 45, 90, 100):  # made-up titles with more and more edits
        base = [rng.choice("abcd é") for _ in range(size)]
        for edits in range(14):
            word = list(base)
            for _ in range(edits):
                at = rng.randrange(len(word))
                word[at : at + rng.randrange(2)] = rng.choice(["", "x", "é"])
            titles["".join(word)] = 0
    rows = [(i % 7, t) for i, t in enumerate(titles) for i in range(i % 5 + 1)] + [(1, None)]
    for title in titles:
        titles[title] = len({u for u, t in rows if t == title})
    found = spellings(spark.createDataFrame(rows, "reviewer int, movie string")).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == _spellings(titles)
    assert len(found) > 50


def test_null_and_repeated_rows_of_titles(spark):
    # made-up rows: a repeated one, a title without any known reviewer, and null titles
    rows = [(1, "Up"), (1, "Up"), (2, "Up"), (None, "Up"), (None, "UP"), (3, None), (None, None)]
    found = spellings(spark.createDataFrame(rows, "reviewer int, movie string")).collect()
    assert [tuple(r) for r in found] == [("UP", "Up", 0, 0, 2)]
    assert spellings(spark.createDataFrame(rows[-2:], "reviewer int, movie string")).count() == 0


def test_titles_that_only_share_a_year_do_not_meet():
    # made-up titles of one length and year
    forms = [fold(f"{name} (2020)") for name in ("Abcdefghijklmn", "Opqrstuvwxyzab", "Mnbvcxzlkjhgfd")]
    for a, b in itertools.permutations(forms, 2):
        assert set(own_keys(a)) & set(looked_up(a))
        assert not set(own_keys(a)) & set(looked_up(b))


def test_jobs_answer(spark, sf001):
    assert mining.movie_sequences(spark, sf001).where("size(pattern) > 1").count() > 0
    titles = mining.table(spark, sf001, "review_history").groupBy("movie").agg(mining.F.count_distinct("reviewer"))
    found = mining.title_spellings(spark, sf001).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == _spellings(dict(map(tuple, titles.collect())))
