"""A spam filter over preprocessed mail text: hashed term counts and multinomial naive Bayes."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators import ratings as RT

#: Term counts are kept in this many hash buckets, whatever the size of the vocabulary.
BUCKETS = 1 << 18


def mark_sides(mails: DataFrame, ratio: float = 0.75, seed: int = 42) -> DataFrame:
    """Add ``side``, 'train' or 'test'; mails with equal ``processed`` text are always on the same side."""
    return RT.split(mails, ["processed"], ratio, seed)


def fit(mails: DataFrame) -> PipelineModel:
    """Learn from ``processed`` and ``label`` (1 for spam). Needs at least one mail."""
    terms = SQLTransformer(statement="SELECT *, filter(split(processed, ' '), t -> t != '') AS _terms FROM __THIS__")
    counts = HashingTF(inputCol="_terms", outputCol="_counts", numFeatures=BUCKETS)
    bayes = NaiveBayes(featuresCol="_counts", labelCol="label", predictionCol="spam", smoothing=1.0)
    return Pipeline(stages=[terms, counts, bayes]).fit(mails)


def load(folder: str) -> PipelineModel:
    """A saved filter; its ``transform`` adds ``spam`` (1.0 or 0.0) to mails with ``processed`` text."""
    return PipelineModel.load(folder)


def evaluate(model: PipelineModel, mails: DataFrame) -> DataFrame:
    """One row: sizes of both sides, and accuracy, precision, recall and f1 for spam on the test side."""
    judged = model.transform(mails)
    test = F.col("side") == "test"
    count = lambda which: F.count_if(which).cast("long")
    said, true = F.col("spam") == 1, F.col("label") == 1
    sums = judged.agg(
        count(~test).alias("train_rows"), count(test).alias("test_rows"), count(test & (said == true)).alias("right"),
        count(test & said & true).alias("hits"), count(test & said).alias("said"), count(test & true).alias("true"),
    )
    return sums.select(
        "train_rows", "test_rows",
        F.try_divide("right", "test_rows").alias("accuracy"),
        F.try_divide("hits", "said").alias("precision"),
        F.try_divide("hits", "true").alias("recall"),
        F.try_divide(2 * F.col("hits"), F.col("said") + F.col("true")).alias("f1"),
    )
