"""Metric intervals: exact values, agreement with plain redrawing, and undefined metrics."""

from __future__ import annotations

import math

import numpy as np

from reelkit.operators import bootstrap
from reelkit.plans import evaluation


def test_values_equal_the_metrics(spark, sf001):
    found = {r["metric"]: r for r in evaluation.metric_intervals(spark, sf001).collect()}
    exact = evaluation.rating_metrics(spark, sf001).first().asDict() | evaluation.ranking_metrics(spark, sf001).first().asDict()
    assert len(found) == 8
    for name, row in found.items():
        assert math.isclose(row["value"], exact[name], rel_tol=1e-9)
        assert row["lower"] <= row["value"] <= row["upper"]
    assert found["map_at_k"]["n_reviewers"] == exact["n_reviewers"]


def test_intervals_agree_with_redrawn_users(spark):
    rng = np.random.default_rng(2)
    rows = [(u, float(rng.integers(1, 11)), float(rng.normal(5, 2))) for u in range(60) for _ in range(rng.integers(1, 9))]
    scores = [(u, *rng.random(4).tolist()) for u in range(60)]
    found = bootstrap.metric_intervals(
        spark.createDataFrame(rows, "reviewer int, rating double, prediction double").repartition(3),
        spark.createDataFrame(scores, "reviewer int, ap double, ndcg double, precision double, recall double"),
    )
    found = {r["metric"]: r for r in found.collect()}
    pairs = [np.array([r[1:] for r in rows if r[0] == u]) for u in range(60)]
    drawn = {"mae": [], "r2": [], "recall_at_k": []}
    for _ in range(10_000):
        users = rng.integers(60, size=60)
        y, p = np.concatenate([pairs[u] for u in users]).T
        drawn["mae"].append(np.abs(y - p).mean())
        drawn["r2"].append(1 - ((y - p) ** 2).mean() / y.var())
        drawn["recall_at_k"].append(np.mean([scores[u][4] for u in users]))
    for name, values in drawn.items():
        low, high = np.quantile(values, [0.025, 0.975])
        assert abs(found[name]["lower"] - low) < 0.1 * (high - low)
        assert abs(found[name]["upper"] - high) < 0.1 * (high - low)


def test_undefined_metrics_are_null(spark):
    one = spark.createDataFrame([(1, 0.1, 0.3)] * 3, "reviewer int, rating double, prediction double")
    none = spark.createDataFrame([], "reviewer int, ap double, ndcg double, precision double, recall double")
    found = {r["metric"]: tuple(r)[1:] for r in bootstrap.metric_intervals(one, none).collect()}
    assert found["r2"] == (None, None, None, 1)
    assert found["recall_at_k"] == (None, None, None, 0)
    assert math.isclose(found["mae"][0], 0.2)
