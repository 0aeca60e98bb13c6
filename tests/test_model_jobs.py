"""Jobs that compare, save and reuse rating models, checked against plain Python on the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelkit.operators import ratings as RT
from reelkit.operators import reviews as R
from reelkit.operators import spam
from reelkit.plans import models
from reelkit.sources.tables import table


@pytest.fixture(scope="module")
def odd(data_root):
    path = data_root / "odd"
    if not path.exists():
        pytest.skip(f"{path} not present")
    return str(path)


def test_baseline_errors_match_plain_averages(spark, odd):
    pairs = RT.average_pairs(table(spark, odd, "review_history"), count_col=None)
    rows = RT.split(pairs, ["reviewer", "movie"], models.TRAIN_RATIO, models.SPLIT_SEED).collect()
    by_reviewer, by_movie, everything = defaultdict(list), defaultdict(list), []
    for r in rows:
        if r["side"] == "train" and r["rating"] is not None:
            by_reviewer[r["reviewer"]].append(r["rating"])
            by_movie[r["movie"]].append(r["rating"])
            everything.append(r["rating"])
    mean = lambda xs: sum(xs) / len(xs)
    test = [r for r in rows if r["side"] == "test" and r["reviewer"] in by_reviewer and r["movie"] in by_movie]
    guesses = {
        "global_mean": lambda r: mean(everything),
        "reviewer_mean": lambda r: mean(by_reviewer[r["reviewer"]]),
        "movie_mean": lambda r: mean(by_movie[r["movie"]]),
    }
    got = {r["model"]: r for r in models.compare_with_baselines(spark, odd).collect()}
    assert got.keys() == {*guesses, "factor_model"}
    assert {r["scored_rows"] for r in got.values()} == {len(test)}
    for name, guess in guesses.items():
        gaps = [guess(r) - r["rating"] for r in test]
        assert math.isclose(got[name]["mae"], mean([abs(g) for g in gaps]), rel_tol=1e-9)
        assert math.isclose(got[name]["rmse"], math.sqrt(mean([g * g for g in gaps])), rel_tol=1e-9)


def test_sweep_marks_the_lowest_error(spark, odd):
    rows = models.als_rank_sweep(spark, odd, ranks=(2, 4), reg_params=(0.1, 1.0)).collect()
    assert [(r["rank"], r["reg_param"]) for r in rows] == [(2, 0.1), (2, 1.0), (4, 0.1), (4, 1.0)]
    assert len({r["scored_rows"] for r in rows}) == 1
    assert [r["rmse"] for r in rows if r["best"]] == [min(r["rmse"] for r in rows)]


def test_saved_model_ranks_unseen_candidates(spark, odd):
    history = {(r[0], r[1]) for r in table(spark, odd, "review_history").select("reviewer", "movie").collect()}
    users, movies = {u for u, _ in history}, {m for _, m in history}
    want = defaultdict(set)
    for u, m in table(spark, odd, "candidate_scores").select("reviewer", "movie").collect():
        if u in users and m in movies and (u, m) not in history and None not in (u, m):
            want[u].add(m)
    got = defaultdict(list)
    for r in sorted(models.rank_with_saved_model(spark, odd).collect()):
        got[r["reviewer"]].append(r)
    assert got.keys() == want.keys()
    for u, rows in got.items():
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(want[u])) + 1))
        assert {r["movie"] for r in rows} <= want[u]
        assert rows == sorted(rows, key=lambda r: (-r["score"], r["movie"]))


def test_suggestions_from_the_crawl_leave_out_every_reviewed_movie(spark, odd):
    raw = table(spark, odd, "raw_reviews")
    seen = {(r["reviewer"], r["movie"]) for r in R.normalize(raw).collect()}
    valid = R.normalize_valid(raw).select("reviewer", "movie").where(F.col("movie").isNotNull()).collect()
    movies = {r["movie"] for r in valid}
    counts = defaultdict(int)
    for r in models.raw_reviews_to_recommendations(spark, odd).collect():
        assert (r["reviewer"], r["movie"]) not in seen and r["movie"] in movies
        counts[r["reviewer"]] += 1
    for reviewer in {r["reviewer"] for r in valid} - {None}:
        assert counts[reviewer] == min(10, len(movies - {m for u, m in seen if u == reviewer}))


def test_spam_filter_tells_held_out_mail_apart(spark):
    # Made-up mail for the test.
    words = {1: ["win", "cash", "prize", "now"], 0: ["meeting", "notes", "lunch", "report"]}
    rows = [(i % 2, " ".join([words[i % 2][i // 2 % 4], words[i % 2][i // 8 % 4], f"n{i // 3}"])) for i in range(400)]
    mails = spam.mark_sides(spark.createDataFrame(rows + rows[:50], "label int, processed string"))
    assert mails.groupBy("processed").agg(F.count_distinct("side").alias("n")).where("n > 1").count() == 0
    row = spam.evaluate(spam.fit(mails.where("side = 'train'")), mails).first()
    assert row["train_rows"] + row["test_rows"] == 450
    assert row["accuracy"] > 0.95 and row["f1"] > 0.95
