"""Frequent sequences: items that users come to one after another, mined with Spark ML's PrefixSpan."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
LONGEST = (1 << 31) - 1


def day(text: str) -> Column:
    """The day written as '7 March 2019'; null for anything else."""
    written = F.when(F.col(text).rlike(rf"^[1-9]\d? ({MONTHS}) \d{{4}}\z"), F.col(text))
    return F.try_to_timestamp(written, F.lit("d MMMM yyyy")).cast("date")


def frequent_sequences(
    df: DataFrame, min_support: float, user: str = "reviewer", item: str = "movie", date: str = "review_date"
) -> DataFrame:
    """(pattern, freq): each pattern of item sets that at least ``min_support`` of the users' sequences contain.

    A user's sequence holds the items of each day, the first one on which the user has the item. Rows without a
    readable day do not count.
    """
    dated = df.select(F.col(user).alias("user"), F.col(item).alias("item"), day(date).alias("day")).where("item is not null and day is not null")
    days = dated.groupBy("user", "item").agg(F.min("day").alias("day")).groupBy("user", "day").agg(F.array_sort(F.collect_list("item")).alias("items"))
    ordered = F.array_sort(F.collect_list(F.struct("day", "items")))["items"]
    found = PrefixSpan(minSupport=min_support, maxPatternLength=LONGEST, sequenceCol="sequence").findFrequentSequentialPatterns(
        days.groupBy("user").agg(ordered.alias("sequence")).select("sequence")
    )
    return found.select(F.transform("sequence", lambda items: F.array_sort(items)).alias("pattern"), F.col("freq").cast("long").alias("freq"))
