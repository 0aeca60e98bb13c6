"""Rating and ranking metrics on hand-worked examples and against Spark ML evaluators."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RankingEvaluator, RegressionEvaluator

from reelkit.operators import metrics as M


def test_rating_metrics_example(spark):
    pairs = spark.createDataFrame([(8.0, 7.0), (6.0, 6.0), (4.0, 5.0), (10.0, 8.0)], "rating double, prediction double")
    r = M.rating_metrics(pairs).first()
    assert r["rmse"] == pytest.approx(1.224745, abs=1e-6)
    assert r["mae"] == pytest.approx(1.0)
    assert r["r2"] == pytest.approx(0.7)
    assert r["explained_variance"] == pytest.approx(0.75)
    assert r["n_pairs"] == 4
    for metric, key in [("rmse", "rmse"), ("mae", "mae"), ("r2", "r2")]:
        ev = RegressionEvaluator(metricName=metric, labelCol="rating", predictionCol="prediction")
        assert ev.evaluate(pairs) == pytest.approx(r[key])


def test_rating_metrics_empty_and_constant(spark):
    empty = spark.createDataFrame([], "rating double, prediction double")
    r = M.rating_metrics(empty).first()
    assert r["rmse"] is None and r["r2"] is None and r["n_pairs"] == 0
    const = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "rating double, prediction double")
    r = M.rating_metrics(const).first()
    assert r["r2"] is None and r["explained_variance"] is None and r["rmse"] == pytest.approx(1.0)


def _ranking(spark, divisor="min"):
    preds = spark.createDataFrame(
        [(1, 1, 0.9), (1, 2, 0.8), (1, 3, 0.7), (2, 6, 0.9), (2, 7, 0.8)], "reviewer int, movie int, prediction double"
    )
    truth = spark.createDataFrame([(1, 1), (1, 3), (1, 4), (1, 5), (2, 7)], "reviewer int, movie int")
    ranked = M.top_k(preds, 3)
    return M.ranking_metrics(M.per_user_ranking(ranked, truth, 3), 3, map_divisor=divisor).first()


def test_ranking_metrics_example(spark):
    r = _ranking(spark)
    assert r["map_at_k"] == pytest.approx(0.527778, abs=1e-6)
    assert r["ndcg_at_k"] == pytest.approx(0.667424, abs=1e-6)
    assert r["precision_at_k"] == pytest.approx(0.5)
    assert r["recall_at_k"] == pytest.approx(0.75)
    assert r["n_reviewers"] == 2
    assert _ranking(spark, "truth")["map_at_k"] == pytest.approx(0.458333, abs=1e-6)


def test_clean_predictions_drops_nan_null_and_exact_repeats(spark):
    rows = [(1, "a", 2.0), (1, "a", 2.0), (1, "a", 4.0), (1, "b", float("nan")), (1, "c", None)]
    df = spark.createDataFrame(rows, "reviewer int, movie string, prediction float")
    got = {r["movie"]: r["prediction"] for r in M.clean_predictions(df).collect()}
    assert got == {"a": 3.0}


def test_top_k_ties_and_limit(spark):
    rows = [(1, m, 1.0) for m in "dcba"] + [(1, "e", 2.0)]
    df = spark.createDataFrame(rows, "reviewer int, movie string, prediction double")
    got = [(r["rank"], r["movie"]) for r in M.top_k(df, 3).orderBy("rank").collect()]
    assert got == [(1, "e"), (2, "a"), (3, "b")]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 11), min_size=1, max_size=9, unique=True),
            st.lists(st.integers(0, 11), min_size=1, max_size=6, unique=True),
        ),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([1, 3, 5]),
)
def test_ranking_metrics_equal_spark_ranking_evaluator(spark, users, k):
    preds, truth, lists = [], [], []
    for u, (ranked_items, true_items) in enumerate(users):
        n = len(ranked_items)
        preds += [(u, f"i{item:02d}", float(n - pos)) for pos, item in enumerate(ranked_items)]
        truth += [(u, f"i{item:02d}") for item in true_items]
        lists.append(([float(x) for x in ranked_items], [float(x) for x in true_items]))
    ranked = M.top_k(spark.createDataFrame(preds, "reviewer int, movie string, prediction double"), k)
    known = spark.createDataFrame(truth, "reviewer int, movie string")
    got = M.ranking_metrics(M.per_user_ranking(ranked, known, k), k).first()
    frame = spark.createDataFrame(lists, "prediction array<double>, label array<double>")
    for ours, theirs in [
        ("map_at_k", "meanAveragePrecisionAtK"), ("ndcg_at_k", "ndcgAtK"),
        ("precision_at_k", "precisionAtK"), ("recall_at_k", "recallAtK"),
    ]:
        want = RankingEvaluator(metricName=theirs, k=k).evaluate(frame)
        assert math.isclose(got[ours], want, rel_tol=1e-9, abs_tol=1e-12), (ours, got[ours], want)


def test_reviewers_without_a_usable_prediction_do_not_count(spark):
    scores = spark.createDataFrame([(1, "a", 5.0), (2, "a", None), (3, "a", float("nan"))], "reviewer int, movie string, prediction float")
    truth = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a")], "reviewer int, movie string")
    ranked = M.top_k(M.clean_predictions(scores), 10)
    found = M.ranking_metrics(M.per_user_ranking(ranked, truth, 10), 10).first()
    assert (found["n_reviewers"], found["recall_at_k"]) == (1, 1.0)
