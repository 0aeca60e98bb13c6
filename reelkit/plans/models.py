"""Latent-factor jobs: item index, ALS fit, scoring, top-K suggestions and held-out evaluation.

Users are coded reviewer ids and items exact movie titles. Repeated
(reviewer, movie) rows are averaged into one rating first, so a pair never
appears on both sides of a split. The split is a seeded hash of the pair,
about 75% train and 25% test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import als as A
from reelkit.operators import metrics as M
from reelkit.operators import ratings as RT
from reelkit.operators import reviews as R
from reelkit.sources.tables import table
from reelkit.sources.workspace import run_folder

TRAIN_RATIO = 0.75
SPLIT_SEED = 42
METRIC_K = 100
RECOMMEND_K = 10
EVALUATION_COLUMNS = [
    "rmse", "mae", "r2", "explained_variance",
    "map_at_k", "ndcg_at_k", "precision_at_k", "recall_at_k",
    "scored_rows", "test_rows",
]


def movie_index_map(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Dense integer ids 0..n-1 for every distinct movie title, stored in the new folder ``index`` for later jobs.

    ``fit_als`` reads the ids from there. Without it the map is stored in a
    folder of this run.
    """
    history = table(spark, folder, "review_history")
    return A.item_index(history, "movie", "movie_idx", index or run_folder(spark, "movie-index"))


def _fit_history(spark: SparkSession, folder: str, index: str | None = None) -> tuple[A.FittedModel, DataFrame, str]:
    history = table(spark, folder, "review_history")
    work = run_folder(spark, "als")
    # The rating matrix feeds both the item index and the fit; store it once.
    RT.average_pairs(history, count_col=None).write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    item_map = A.read_index(spark, index) if index else A.item_index(pairs, "movie", "movie_idx", f"{work}/index")
    fitted = A.fit(pairs, item_map)
    A.save(fitted, f"{work}/saved")
    return fitted, history, work


def fit_als(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Fit rank-100 ALS on the mean ratings, save the model, return user and item factors.

    With ``index``, movies keep the ids that ``movie_index_map`` stored there, and movies without one are left out.
    """
    fitted, _, _ = _fit_history(spark, folder, index)
    return A.factors(fitted)


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for the distinct candidate pairs whose reviewer and movie the model knows."""
    fitted, _, _ = _fit_history(spark, folder)
    pairs = table(spark, folder, "candidate_scores").select("reviewer", "movie").distinct()
    return A.score(fitted, pairs).select("reviewer", "movie", F.col("prediction").cast("float"))


def recommend_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unseen movies per reviewer with the highest predicted rating."""
    fitted, history, _ = _fit_history(spark, folder)
    return A.recommend(fitted, history.select("reviewer", "movie"), RECOMMEND_K)


def rank_candidates(spark: SparkSession, saved: str, history: DataFrame, candidates: DataFrame) -> DataFrame:
    """Ten best candidate movies per reviewer by a saved model, without those already reviewed."""
    pairs = candidates.select("reviewer", "movie").distinct()
    unseen = pairs.join(history.select("reviewer", "movie"), ["reviewer", "movie"], "left_anti")
    ranked = M.top_k(A.score(A.load(spark, saved), unseen), RECOMMEND_K)
    return ranked.select("reviewer", "rank", "movie", F.col("prediction").cast("float").alias("score"))


def rank_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model, then rank the candidate pairs from the saved files alone."""
    _, history, work = _fit_history(spark, folder)
    return rank_candidates(spark, f"{work}/saved", history, table(spark, folder, "candidate_scores"))


def raw_reviews_to_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """From the crawl to ten unseen movies per reviewer; the model and the suggestions are stored.

    Reviews with a malformed rating are set aside and not learned from, but their movies count as seen.
    """
    work = run_folder(spark, "raw-to-recommendations")
    raw = table(spark, folder, "raw_reviews")
    R.quarantine(raw).write.parquet(f"{work}/quarantine")
    RT.average_pairs(R.normalize_valid(raw), count_col=None).write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    fitted = A.fit(pairs, A.item_index(pairs, "movie", "movie_idx", f"{work}/index"))
    A.save(fitted, f"{work}/saved")
    seen = R.normalize(raw).select("reviewer", "movie")
    A.recommend(fitted, seen, RECOMMEND_K).write.parquet(f"{work}/recommendations")
    return spark.read.parquet(f"{work}/recommendations")


def suggest_to_new(spark: SparkSession, saved: str, history: DataFrame, raw: DataFrame, work: str) -> DataFrame:
    """Ten movies for each reviewer of a crawl who is not in ``history``, by a saved model and their new reviews alone."""
    R.quarantine(raw).write.parquet(f"{work}/quarantine")
    new = lambda rows: rows.join(history.select("reviewer").distinct(), "reviewer", "left_anti")
    ratings = RT.average_pairs(new(R.normalize_valid(raw)), count_col=None)
    extended = A.fold_in(A.load(spark, saved), ratings, f"{work}/new-reviewers")
    seen = new(R.normalize(raw).select("reviewer", "movie"))  # a review with a malformed rating is one all the same
    A.recommend(extended, seen, RECOMMEND_K).write.parquet(f"{work}/suggestions")
    return spark.read.parquet(f"{work}/suggestions")


def recommend_to_new_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model on the earlier reviews, then suggest movies to those who first appear in the crawl."""
    _, history, work = _fit_history(spark, folder)
    return suggest_to_new(spark, f"{work}/saved", history, table(spark, folder, "raw_reviews"), run_folder(spark, "new-reviewers"))


def _stored_split(spark: SparkSession, folder: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Train pairs, and the test pairs whose reviewer and movie both occur in train."""
    pairs = RT.average_pairs(table(spark, folder, "review_history"), count_col=None)
    train, test = RT.split_frames(pairs, ["reviewer", "movie"], TRAIN_RATIO, SPLIT_SEED)
    train.write.parquet(f"{work}/train")
    train = spark.read.parquet(f"{work}/train")
    RT.warm_only(test, train).write.parquet(f"{work}/test")
    return train, spark.read.parquet(f"{work}/test")


def compare_with_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the factor model beside that of the overall, reviewer and movie means."""
    work = run_folder(spark, "als-baselines")
    train, test = _stored_split(spark, folder, work)
    fitted = A.fit(train, A.item_index(train, "movie", "movie_idx", f"{work}/index"))
    overall = train.agg(F.avg("rating")).first()[0]
    by_reviewer = train.groupBy("reviewer").agg(F.avg("rating").alias("reviewer_mean"))
    by_movie = train.groupBy("movie").agg(F.avg("rating").alias("movie_mean"))
    judged = (
        A.score(fitted, test).withColumnRenamed("prediction", "factor_model")
        .join(by_reviewer, "reviewer").join(by_movie, "movie")
        .withColumn("global_mean", F.lit(overall))
    )
    errors = []
    for name in ("global_mean", "reviewer_mean", "movie_mean", "factor_model"):
        gap = F.col(name) - F.col("rating")
        errors.append(F.struct(
            F.lit(name).alias("model"), F.sqrt(F.avg(gap * gap)).alias("rmse"), F.avg(F.abs(gap)).alias("mae"),
            F.count(F.lit(1)).alias("scored_rows"),
        ))
    return judged.agg(F.array(*errors).alias("rows")).select(F.inline("rows"))


def als_rank_sweep(
    spark: SparkSession,
    folder: str,
    ranks: tuple[int, ...] = (10, 50, 100),
    reg_params: tuple[float, ...] = (0.05, 0.5, 2.0),
) -> DataFrame:
    """Held-out error for each rank and regularisation on one split, with the best setting marked."""
    work = run_folder(spark, "als-sweep")
    train, test = _stored_split(spark, folder, work)
    item_map = A.item_index(train, "movie", "movie_idx", f"{work}/index")
    rows = []
    for rank in ranks:
        for reg in reg_params:
            scored = A.score(A.fit(train, item_map, rank=rank, reg_param=reg), test)
            error = M.rating_metrics(scored).first()
            rows.append((rank, reg, error["rmse"], error["n_pairs"]))
    best = min((r for r in rows if r[2] is not None), key=lambda r: (r[2], r[0], -r[1]), default=None)
    return spark.createDataFrame(
        [(*r, r is best) for r in rows], "rank int, reg_param double, rmse double, scored_rows long, best boolean"
    )


def train_evaluate(pairs: DataFrame, work: str, k: int = METRIC_K) -> DataFrame:
    """Split rating pairs, fit on train, score warm test pairs, report eight metrics and counts."""
    spark = pairs.sparkSession
    split = RT.split(pairs, ["reviewer", "movie"], TRAIN_RATIO, SPLIT_SEED)
    split.write.mode("overwrite").parquet(f"{work}/split")
    split = spark.read.parquet(f"{work}/split")
    train = split.where(F.col("side") == "train").drop("side")
    test = split.where(F.col("side") == "test").drop("side")
    item_map = A.item_index(train, "movie", "movie_idx", f"{work}/index")
    fitted = A.fit(train, item_map)
    scored = A.score(fitted, test).select("reviewer", "movie", "rating", F.col("prediction").cast("double"))
    scored.write.mode("overwrite").parquet(f"{work}/scored")
    scored = spark.read.parquet(f"{work}/scored")
    rating = M.rating_metrics(scored).withColumnRenamed("n_pairs", "scored_rows")
    ranked = M.top_k(scored.select("reviewer", "movie", "prediction"), k)
    ranking = M.ranking_metrics(M.per_user_ranking(ranked, test, k), k).drop("n_reviewers")
    tested = test.agg(F.count(F.lit(1)).cast("long").alias("test_rows"))
    return side_by_side([rating, ranking, tested]).select(*EVALUATION_COLUMNS)


def unseen_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking metrics at 100 when every movie that a reviewer did not train on competes for the list."""
    work = run_folder(spark, "als-unseen")
    pairs = RT.average_pairs(table(spark, folder, "review_history"), count_col=None)
    RT.split(pairs, ["reviewer", "movie"], TRAIN_RATIO, SPLIT_SEED).write.parquet(f"{work}/split")
    split = spark.read.parquet(f"{work}/split")
    train, test = (split.where(F.col("side") == side).drop("side") for side in ("train", "test"))
    fitted = A.fit(train, A.item_index(train, "movie", "movie_idx", f"{work}/index"))
    ranked = A.recommend(fitted, train.select("reviewer", "movie"), METRIC_K)
    return M.ranking_metrics(M.per_user_ranking(ranked, test, METRIC_K), METRIC_K)


def side_by_side(rows: list[DataFrame]) -> DataFrame:
    """Put single-row results (global aggregates with distinct columns) into one row.

    The rows are stacked with each other's columns left null and folded by one
    global aggregation, so no join is needed to line them up.
    """
    stacked = rows[0]
    for more in rows[1:]:
        stacked = stacked.unionByName(more, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def als_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Train on about 75% of the mean ratings, report rating and ranking metrics on the rest."""
    pairs = RT.average_pairs(table(spark, folder, "review_history"), count_col=None)
    return train_evaluate(pairs, run_folder(spark, "als-evaluate"))


def raw_reviews_to_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """From the crawl: normalise (quarantining bad ratings), then train and evaluate as above."""
    work = run_folder(spark, "raw-to-metrics")
    raw = table(spark, folder, "raw_reviews")
    R.quarantine(raw).write.mode("overwrite").parquet(f"{work}/quarantine")
    R.normalize_valid(raw).write.mode("overwrite").parquet(f"{work}/normalized")
    normalized = spark.read.parquet(f"{work}/normalized")
    pairs = RT.average_pairs(normalized, count_col=None)
    return train_evaluate(pairs, work)
