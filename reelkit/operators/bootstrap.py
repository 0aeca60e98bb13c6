"""Intervals for rating and ranking metrics: how much they depend on which users happened to be there.

Users are drawn again with replacement, many times at once: in each draw a user counts as often as a Poisson number
with mean 1 says, which is how often each of many users comes up. The numbers follow from the user alone, so they are
the same in every run. Every metric is a function of a few sums over users; tasks add up those sums for all draws, and
only they are brought together. The first "draw" counts every user once and gives the metric itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 4000
RATING = ["rmse", "mae", "r2", "explained_variance"]
RANKING = {"map_at_k": "ap", "ndcg_at_k": "ndcg", "precision_at_k": "precision", "recall_at_k": "recall"}


def _drawn_sums(per_user: DataFrame, draws: int) -> np.ndarray:
    """The sums of all columns but ``seed`` over the users of each draw; a row for each draw."""
    names = [c for c in per_user.columns if c != "seed"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((draws + 1, len(names)))
        for batch in batches:
            values = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in names])
            for seed, row in zip(batch["seed"].to_pylist(), values):
                times = np.concatenate(([1], np.random.Generator(np.random.SFC64(seed % (1 << 64))).poisson(1, draws)))
                sums += times[:, None] * row
        yield pa.RecordBatch.from_arrays([pa.array(range(draws + 1), pa.int32()), pa.array(list(sums), pa.list_(pa.float64()))], ["draw", "sums"])

    found = per_user.mapInArrow(add, "draw int, sums array<double>").groupBy("draw").agg(
        *[F.sum(F.col("sums")[i]).alias(n) for i, n in enumerate(names)]
    )
    rows = sorted(tuple(r) for r in found.collect())  # one row for each draw
    return np.array(rows or [(i, *[0.0] * len(names)) for i in range(draws + 1)], float)[:, 1:]


def _interval(name: str, values: np.ndarray, n: int) -> tuple:
    defined = values[1:][np.isfinite(values[1:])]
    if not math.isfinite(values[0]) or not len(defined):
        return name, None, None, None, n
    return name, float(values[0]), *np.quantile(defined, [0.025, 0.975]).tolist(), n


def metric_intervals(aligned: DataFrame, ranked: DataFrame, user: str = "reviewer", draws: int = DRAWS) -> DataFrame:
    """(metric, value, lower, upper, n_reviewers): each metric with its 95% interval; nulls where it is undefined.

    ``aligned`` has a ``rating`` and a ``prediction`` for each pair, ``ranked`` the scores of each user's ranking.
    """
    seed = F.xxhash64(user).alias("seed")
    y, e = F.col("rating").cast("double"), F.col("rating").cast("double") - F.col("prediction").cast("double")
    one = F.lit(1.0)
    per_user = aligned.groupBy(user).agg(
        one.alias("users"), F.count(F.lit(1)).cast("double").alias("n"), F.sum(e * e).alias("ee"), F.sum(F.abs(e)).alias("ae"),
        F.sum(e).alias("e"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"),
    )
    users, n, ee, ae, e, y, yy = _drawn_sums(per_user.select(seed, "users", "n", "ee", "ae", "e", "y", "yy"), draws).T
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = yy / n - (y / n) ** 2
        spread = np.where(spread > 1e-12 * (1 + yy / n), spread, np.nan)  # equal ratings, but for rounding
        values = [np.sqrt(ee / n), ae / n, 1 - ee / n / spread, 1 - (ee / n - (e / n) ** 2) / spread]
        rows = [_interval(name, v, int(users[0])) for name, v in zip(RATING, values)]
        users, *scores = _drawn_sums(ranked.select(seed, one.alias("users"), *RANKING.values()), draws).T
        rows += [_interval(name, v / users, int(users[0])) for name, v in zip(RANKING, scores)]
    return aligned.sparkSession.createDataFrame(rows, "metric string, value double, lower double, upper double, n_reviewers long")
