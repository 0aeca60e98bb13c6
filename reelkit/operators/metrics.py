"""Rating and ranking metrics of predictions against known ratings.

Rating metrics are computed over matched (user, item) pairs, with
``e = rating - prediction``:

* rmse = sqrt(mean(e^2)); mae = mean(|e|)
* r2 = 1 - mean(e^2) / var_pop(rating)
* explained_variance = 1 - var_pop(e) / var_pop(rating)

Ranking metrics take each user's ranked list (top ``k`` by prediction) and the
set ``G`` of items the user actually has. A hit is a listed item in ``G``; for a
hit at rank ``i``, ``h`` is the number of hits at ranks <= i. Per user:

* AP = sum(h / i) / min(|G|, k)   (or / |G| with ``map_divisor='truth'``)
* NDCG = sum over hits of 1/log2(i+1), over the same sum for ranks 1..min(|G|, k)
* precision = hits / k; recall = hits / |G|

Each is averaged over the users present in both inputs; a user with no hits counts 0. A user whose
predictions are all null or NaN has no ranked list, so is not present and does not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.operators.ratings import average_pairs


def clean_predictions(
    scores: DataFrame, user: str = "reviewer", item: str = "movie", prediction: str = "prediction"
) -> DataFrame:
    """One prediction per pair: exact repeats removed, null/NaN dropped, remaining values averaged."""
    rows = scores.select(user, item, prediction).distinct()
    valid = rows.where(F.col(prediction).isNotNull() & ~F.isnan(F.col(prediction)))
    return valid.groupBy(user, item).agg(F.avg(F.col(prediction).cast("double")).alias(prediction))


def align(
    truth: DataFrame, predictions: DataFrame, user: str = "reviewer", item: str = "movie"
) -> DataFrame:
    """Inner match of truth (user, item, rating) and predictions (user, item, prediction)."""
    return truth.join(predictions, [user, item], "inner")


def aligned_pairs(history: DataFrame, scores: DataFrame, user: str = "reviewer", item: str = "movie") -> DataFrame:
    """Mean known rating and mean clean prediction per pair, for pairs present in both."""
    truth = average_pairs(history, user, item, "rating", count_col=None)
    return align(truth, clean_predictions(scores, user, item), user, item).select(
        F.col(user).cast("int").alias(user), item, "rating", "prediction"
    )


def rating_metrics(aligned: DataFrame, rating: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: rmse, mae, r2, explained_variance, n_pairs (metrics null on empty input)."""
    e = F.col(rating).cast("double") - F.col(prediction).cast("double")
    stats = aligned.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(e).alias("var_e"),
        F.var_pop(F.col(rating).cast("double")).alias("var_y"),
    )
    var_y = F.when(F.col("var_y") > 0, F.col("var_y"))
    return stats.select(
        F.sqrt("mse").alias("rmse"),
        F.col("mae").cast("double").alias("mae"),
        (F.lit(1.0) - F.col("mse") / var_y).alias("r2"),
        (F.lit(1.0) - F.col("var_e") / var_y).alias("explained_variance"),
        F.col("n").cast("long").alias("n_pairs"),
    )


def top_k(
    predictions: DataFrame,
    k: int = 100,
    user: str = "reviewer",
    item: str = "movie",
    prediction: str = "prediction",
) -> DataFrame:
    """Each user's best ``k`` items by prediction (ties by item ascending), with rank from 1.

    Spark plans ``row_number() <= k`` with a partial per-task limit before the
    shuffle, so a user with a huge list sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(user).orderBy(F.col(prediction).desc(), F.col(item).asc())
    return (
        predictions.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(user, F.col("rank").cast("int").alias("rank"), item, prediction)
    )


def per_user_ranking(
    ranked: DataFrame, truth_items: DataFrame, k: int = 100, user: str = "reviewer", item: str = "movie"
) -> DataFrame:
    """Per user in both inputs: n_truth, hits, ap_sum (sum of h/i) and dcg.

    Listed and true (user, item) cells are stacked and grouped once, so the
    truth table is read and shuffled a single time, its repeats removed by the
    map-side part of that aggregation. A second grouping by user counts the
    true items and gathers the ranks of the hits, at most ``k`` per user
    however many items the user has; AP and DCG are folds over those ranks.
    """
    listed = ranked.select(
        user, item, F.col("rank").cast("int").alias("_rank"), F.lit(None).cast("int").alias("_truth")
    )
    truth = truth_items.select(user, item, F.lit(None).cast("int").alias("_rank"), F.lit(1).alias("_truth"))
    cells = listed.unionByName(truth).groupBy(user, item).agg(
        F.min("_rank").alias("_rank"), F.max("_truth").alias("_truth")
    )
    is_hit = F.col("_rank").isNotNull() & F.col("_truth").isNotNull() & F.col(item).isNotNull()
    per_user = cells.groupBy(user).agg(
        F.count("_truth").alias("n_truth"),
        F.count("_rank").alias("_listed"),
        F.array_sort(F.collect_list(F.when(is_hit, F.col("_rank")))).alias("_hits"),
    )
    # The j-th hit (from 0) at rank r adds (j + 1) / r to AP and 1 / log2(r + 1) to DCG.
    ap = F.aggregate(F.transform("_hits", lambda r, j: (j + 1) / r), F.lit(0.0), lambda acc, x: acc + x)
    dcg = F.aggregate(F.transform("_hits", lambda r: 1.0 / F.log2(r + 1)), F.lit(0.0), lambda acc, x: acc + x)
    return per_user.where((F.col("_listed") > 0) & (F.col("n_truth") > 0) & F.col(user).isNotNull()).select(
        user,
        F.size("_hits").cast("long").alias("hits"),
        ap.alias("ap_sum"),
        dcg.alias("dcg"),
        "n_truth",
    )


def per_user_scores(per_user: DataFrame, k: int = 100, map_divisor: str = "min", user: str = "reviewer") -> DataFrame:
    """(user, ap, ndcg, precision, recall) of each user."""
    n_ideal = F.least(F.col("n_truth"), F.lit(k))
    idcg = F.aggregate(
        F.sequence(F.lit(1), n_ideal.cast("int")), F.lit(0.0), lambda acc, i: acc + 1.0 / F.log2(i + 1)
    )
    divisor = n_ideal if map_divisor == "min" else F.col("n_truth")
    return per_user.select(
        user,
        (F.col("ap_sum") / divisor).alias("ap"),
        (F.col("dcg") / idcg).alias("ndcg"),
        (F.col("hits") / F.lit(float(k))).alias("precision"),
        (F.col("hits") / F.col("n_truth")).alias("recall"),
    )


def ranking_metrics(per_user: DataFrame, k: int = 100, map_divisor: str = "min", user: str = "reviewer") -> DataFrame:
    """One row: map_at_k, ndcg_at_k, precision_at_k, recall_at_k, n_reviewers."""
    return per_user_scores(per_user, k, map_divisor, user).agg(
        F.avg("ap").alias("map_at_k"),
        F.avg("ndcg").alias("ndcg_at_k"),
        F.avg("precision").alias("precision_at_k"),
        F.avg("recall").alias("recall_at_k"),
        F.count(F.lit(1)).cast("long").alias("n_reviewers"),
    )
