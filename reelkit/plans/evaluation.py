"""Evaluation of an earlier model's scores (``candidate_scores``) against ``review_history``.

Truth is the mean rating per (reviewer, movie); predictions are cleaned (exact
repeats removed, null and NaN dropped, the rest averaged per pair). Ranking
metrics use each reviewer's top 100 scored movies and, as relevant items, every
movie the reviewer has a row for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit.operators import bootstrap
from reelkit.operators import metrics as M
from reelkit.operators import ratings as RT
from reelkit.sources.tables import table

K = 100


def _aligned(spark: SparkSession, folder: str) -> DataFrame:
    return M.aligned_pairs(table(spark, folder, "review_history"), table(spark, folder, "candidate_scores"))


def _per_user(spark: SparkSession, folder: str) -> DataFrame:
    preds = M.clean_predictions(table(spark, folder, "candidate_scores"))
    ranked = M.top_k(preds, K)
    return M.per_user_ranking(ranked, table(spark, folder, "review_history"), K)


def average_rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The rating matrix: mean rating and row count per (reviewer, movie)."""
    return RT.average_pairs(table(spark, folder, "review_history"))


def split_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The rating matrix tagged train or test, about 75/25, seed 42."""
    pairs = RT.average_pairs(table(spark, folder, "review_history"), count_col=None)
    return RT.split(pairs, ["reviewer", "movie"], 0.75, 42)


def cold_start_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Each scored pair flagged warm when its reviewer and movie both occur in the ratings."""
    scores = table(spark, folder, "candidate_scores")
    return RT.warm_flags(scores, table(spark, folder, "review_history")).select(
        "reviewer", "movie", "prediction", "warm"
    )


def align_truth_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Known mean rating beside the cleaned prediction, per matched (reviewer, movie)."""
    return _aligned(spark, folder)


def top_k_per_reviewer(spark: SparkSession, folder: str) -> DataFrame:
    """Each reviewer's hundred best-scored movies, ranked from 1."""
    return M.top_k(M.clean_predictions(table(spark, folder, "candidate_scores")), K)


def rating_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MAE, R^2, explained variance and the number of matched pairs."""
    return M.rating_metrics(_aligned(spark, folder))


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Root-mean-square error over matched pairs."""
    return rating_metrics(spark, folder).select("rmse")


def mae(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error over matched pairs."""
    return rating_metrics(spark, folder).select("mae")


def r_squared(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of determination over matched pairs."""
    return rating_metrics(spark, folder).select("r2")


def explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Explained-variance score over matched pairs."""
    return rating_metrics(spark, folder).select("explained_variance")


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAP, NDCG, precision and recall at 100, and the number of reviewers counted."""
    return M.ranking_metrics(_per_user(spark, folder), K)


def map_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Mean average precision at 100 (divisor min(|G|, k))."""
    return ranking_metrics(spark, folder).select("map_at_k")


def map_at_k_full_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Mean average precision at 100 dividing by all of a reviewer's movies."""
    return M.ranking_metrics(_per_user(spark, folder), K, map_divisor="truth").select("map_at_k")


def ndcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised discounted cumulative gain at 100, binary relevance."""
    return ranking_metrics(spark, folder).select("ndcg_at_k")


def precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Precision at 100 (divisor k)."""
    return ranking_metrics(spark, folder).select("precision_at_k")


def recall_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Recall at 100 (divisor |G|)."""
    return ranking_metrics(spark, folder).select("recall_at_k")


def metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """How far the eight metrics could differ by chance of who reviewed: 95% intervals over redrawn reviewers."""
    return bootstrap.metric_intervals(_aligned(spark, folder), M.per_user_scores(_per_user(spark, folder), K))
