"""Approximate profiles of the review history, cheap enough for the full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit.operators import sketches as S
from reelkit.sources.tables import table


def approx_reviewers_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers per movie (exact for small movies)."""
    return S.distinct_per_group(table(spark, folder, "review_history"), "movie", "reviewer", out="est_reviewers")


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, median and 90th-percentile rating per movie."""
    return S.quantiles_per_group(
        table(spark, folder, "review_history"), "movie", "rating", [0.5, 0.9], ["p50", "p90"]
    )


def approx_frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Movie pairs sharing at least about 1% of reviewers' baskets, with estimated support."""
    pairs = S.frequent_pairs(table(spark, folder, "review_history"), "reviewer", "movie", threshold=0.01, error=0.001)
    return pairs.withColumnRenamed("item_a", "movie_a").withColumnRenamed("item_b", "movie_b")
