"""Basket-mining jobs: which movies do the same reviewers review?

Baskets are built from the normalised review table (``review_history``): one
basket per reviewer holding the distinct movie titles they reviewed, titles
compared as exact strings. The notebook form of the job first drops every row
with a null in any column; the plain itemset, rule and suggestion jobs do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import baskets as B
from reelkit.operators import closed
from reelkit.operators import patterns as P
from reelkit.operators import refresh
from reelkit.operators import reviews as R
from reelkit.operators import sequences
from reelkit.operators import similarity
from reelkit.operators import spellings
from reelkit.sources.tables import table
from reelkit.sources.workspace import run_folder

MOVIE_SUPPORT = 0.001
MOVIE_CONFIDENCE = 0.006
REVIEW_ID_SUPPORT = 0.5
REVIEW_ID_CONFIDENCE = 0.6
TOP_ITEMSETS = 20


def movie_baskets(history: DataFrame, complete_rows_only: bool = False) -> DataFrame:
    """(reviewer, movies) from normalised reviews, optionally after dropping incomplete rows."""
    rows = B.drop_incomplete(history) if complete_rows_only else history
    return B.set_baskets(rows, "reviewer", "movie", "movies")


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie set in at least 0.1% of reviewers' baskets, with its basket count."""
    baskets = movie_baskets(table(spark, folder, "review_history"))
    return P.mine(baskets, "movies", MOVIE_SUPPORT, MOVIE_CONFIDENCE).itemsets


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules 'reviewers of X also review y' at support 0.001 and confidence 0.006."""
    baskets = movie_baskets(table(spark, folder, "review_history"))
    return P.mine(baskets, "movies", MOVIE_SUPPORT, MOVIE_CONFIDENCE).rules


def rule_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: their basket and the movies the rules suggest that they have not reviewed."""
    # The baskets feed both the mining and the matching; store them once.
    stored = run_folder(spark, "rule-predictions")
    movie_baskets(table(spark, folder, "review_history")).write.parquet(f"{stored}/baskets")
    baskets = spark.read.parquet(f"{stored}/baskets")
    mined = P.mine(baskets, "movies", MOVIE_SUPPORT, MOVIE_CONFIDENCE)
    P.predict(baskets, mined.rules, "reviewer", "movies").write.parquet(f"{stored}/predictions")
    return spark.read.parquet(f"{stored}/predictions")


def top_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent movie sets of the complete-row baskets, ranked from 1."""
    baskets = movie_baskets(table(spark, folder, "review_history"), complete_rows_only=True)
    itemsets = P.mine(baskets, "movies", MOVIE_SUPPORT, MOVIE_CONFIDENCE).itemsets
    return P.top_itemsets(itemsets, TOP_ITEMSETS)


def top_pair_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent sets of two or more movies, which single titles would crowd out."""
    baskets = movie_baskets(table(spark, folder, "review_history"), complete_rows_only=True)
    itemsets = P.mine(baskets, "movies", MOVIE_SUPPORT, MOVIE_CONFIDENCE).itemsets
    return P.top_itemsets(itemsets, TOP_ITEMSETS, min_size=2)


def mine_and_write(
    baskets: DataFrame, key: str, items: str, min_support: float, min_confidence: float, out: str
) -> dict[str, str]:
    """Mine ``baskets`` and store itemsets, rules and per-basket suggestions side by side under ``out``."""
    paths = {name: f"{out}/{name}" for name in ("itemsets", "rules", "predictions")}
    mined = P.mine(baskets, items, min_support, min_confidence, folder=paths["itemsets"])
    mined.rules.write.mode("overwrite").parquet(paths["rules"])
    rules = baskets.sparkSession.read.parquet(paths["rules"])
    P.predict(baskets, rules, key, items).write.mode("overwrite").parquet(paths["predictions"])
    return paths


def mine_movie_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook job: complete rows -> movie baskets -> itemsets, rules and suggestions, written out.

    Returns the written frequent itemsets.
    """
    history = table(spark, folder, "review_history")
    baskets = movie_baskets(history, complete_rows_only=True).persist()
    out = run_folder(spark, "movie-baskets")
    paths = mine_and_write(baskets, "reviewer", "movies", MOVIE_SUPPORT, MOVIE_CONFIDENCE, out)
    baskets.unpersist()
    return spark.read.parquet(paths["itemsets"])


def review_id_baskets(raw: DataFrame) -> DataFrame:
    """(reviewer, items): each reviewer's distinct review ids, ascending."""
    return B.set_baskets(raw, "reviewer", "review_id", "items")


def mine_review_id_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """The script job: review ids that recur together across reviewers, at support 0.5.

    Rules (confidence 0.6) and suggestions are written beside the itemsets;
    returns the itemsets.
    """
    return spark.read.parquet(_mine_review_ids(spark, folder)["itemsets"])


def rule_suggestions_review_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: their review ids and those that the script job's rules suggest."""
    return spark.read.parquet(_mine_review_ids(spark, folder)["predictions"])


def _mine_review_ids(spark: SparkSession, folder: str) -> dict[str, str]:
    baskets = review_id_baskets(table(spark, folder, "raw_reviews")).persist()
    out = run_folder(spark, "review-id-baskets")
    paths = mine_and_write(baskets, "reviewer", "items", REVIEW_ID_SUPPORT, REVIEW_ID_CONFIDENCE, out)
    baskets.unpersist()
    return paths


def basket_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many reviewers hold baskets of each size, to judge a support level before mining."""
    return B.basket_size_profile(table(spark, folder, "review_history"), "reviewer", "movie")


def count_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewers left after dropping incomplete rows: the number of baskets to be mined."""
    return B.count_keys(B.drop_incomplete(table(spark, folder, "review_history")), "reviewer")


def set_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Each reviewer's distinct movies, ascending."""
    return movie_baskets(table(spark, folder, "review_history"))


def list_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Each reviewer's review ids from the crawl, repeats kept, ascending."""
    return B.list_baskets(table(spark, folder, "raw_reviews"), "reviewer", "review_id", "items")


def sort_baskets_asc(spark: SparkSession, folder: str) -> DataFrame:
    """Review-id baskets numbered by ascending reviewer name (code-point order)."""
    baskets = B.list_baskets(table(spark, folder, "raw_reviews"), "reviewer", "review_id", "items")
    out = B.numbered(baskets, [F.col("reviewer").asc()], run_folder(spark, "baskets-asc"))
    return out.select(F.col("pos").cast("long").alias("pos"), "reviewer", "items")


def sort_baskets_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Complete-row movie baskets numbered by descending reviewer id."""
    baskets = movie_baskets(table(spark, folder, "review_history"), complete_rows_only=True)
    out = B.numbered(baskets, [F.col("reviewer").desc()], run_folder(spark, "baskets-desc"))
    return out.select(F.col("pos").cast("long").alias("pos"), "reviewer", "movies")


def first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten complete-row movie baskets with the greatest reviewer ids, pos 1 first."""
    baskets = movie_baskets(table(spark, folder, "review_history"), complete_rows_only=True)
    return B.first_baskets(baskets, "reviewer", 10, descending=True).select("pos", "reviewer", "movies")


def raw_reviews_to_rules(spark: SparkSession, folder: str) -> DataFrame:
    """From the crawl: normalise (quarantining bad ratings), keep complete rows, mine movie rules.

    Reviewers are grouped by their numeric code, so names that share a code
    share a basket. Itemsets and rules are written; returns the rules.
    """
    work = run_folder(spark, "raw-to-rules")
    raw = table(spark, folder, "raw_reviews")
    R.quarantine(raw).write.mode("overwrite").parquet(f"{work}/quarantine")
    R.normalize_valid(raw).write.mode("overwrite").parquet(f"{work}/normalized")
    normalized = spark.read.parquet(f"{work}/normalized")
    baskets = movie_baskets(normalized, complete_rows_only=True)
    mined = P.mine(baskets, "movies", MOVIE_SUPPORT, MOVIE_CONFIDENCE, folder=f"{work}/itemsets")
    mined.rules.write.mode("overwrite").parquet(f"{work}/rules")
    return spark.read.parquet(f"{work}/rules")


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For every movie, the ten movies whose reviewers overlap most with its own."""
    return similarity.similar_items(table(spark, folder, "review_history"))


def refresh_itemsets_after_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Which movie sets became frequent, stayed frequent or no longer are once a new crawl is taken in.

    The sets of the earlier reviews are mined and stored first; the crawl then updates the stored sets, and the
    refreshed state is stored for the next run. Reviews with a malformed rating are set aside.
    """
    work = run_folder(spark, "itemsets-after-crawl")
    refresh.start(table(spark, folder, "review_history"), f"{work}/before", MOVIE_SUPPORT)
    raw = table(spark, folder, "raw_reviews")
    R.quarantine(raw).write.parquet(f"{work}/quarantine")
    crawl = R.normalize_valid(raw).select("reviewer", "movie")
    return refresh.refresh(spark, f"{work}/before", crawl, f"{work}/after", MOVIE_SUPPORT)


def closed_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent movie sets without those that a larger, equally frequent set implies."""
    return closed.closed_itemsets(table(spark, folder, "review_history"), MOVIE_SUPPORT)


def movie_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Movies that reviewers tend to come to one after another."""
    return sequences.frequent_sequences(table(spark, folder, "review_history"), MOVIE_SUPPORT)


def title_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Movie titles that are probably spellings of one movie."""
    return spellings.spellings(table(spark, folder, "review_history"))
