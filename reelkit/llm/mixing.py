"""Mix sources towards target weights by repeating or thinning whole documents.

Every source gets a target number of words: its share by weight of ``share`` times the corpus, at
most ``limit`` times its own words, with the excess shared again among the others. A source's rate is
its target over its own words. A document is taken floor(rate) times, and once more if a hash of its
id and text falls below the fraction that is left, so reruns take the same copies.

Sources are numbered by code point, null last, and the weights repeat along that order. Only the
totals per source are shuffled or reach the driver (two sums for each resharing).

Nulls and odd rows: a null text has no words, and a null source is a source of its own. Identical
rows share one draw. A corpus without words has targets of 0 and nothing is taken. Columns named like
the added ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators.indexing import with_global_index
from reelkit.sources.workspace import run_folder

WEIGHTS = (3, 1, 2)
SHARE = 1.5
LIMIT = 2.0
SEED = 20_240_611


def _size():
    return F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def targets(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, limit: float = LIMIT) -> DataFrame:
    """(source, source_size, target) for each source."""
    spark = docs.sparkSession
    sums = docs.groupBy("source").agg(F.sum(_size()).alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    numbered = with_global_index(sums, order, "_i", run_folder(spark, "mix-sources"))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("_i", F.lit(len(weights))).cast("int"))
    table = numbered.select("source", "source_size", weight.alias("w"), (F.col("source_size") * limit).alias("most"))
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * share

    level = 0.0  # words for each unit of weight; it only rises, so a source once full stays full
    while total:
        full = F.col("most") < F.col("w") * level
        used, left = table.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("w")))
        ).first()
        risen = (total - used) / left if left else level
        if risen <= level:
            break
        level = risen
    return table.select("source", "source_size", F.least("most", F.col("w") * level).alias("target"))


def plan(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, limit: float = LIMIT) -> DataFrame:
    """Add size, source_size, target, ``copies`` and taken (words, repeats counted) to every document."""
    folder = run_folder(docs.sparkSession, "mix-targets")
    # Written, so that Spark knows the size of this table when it chooses how to join it.
    targets(docs, weights, share, limit).withColumnsRenamed({"source": "_source"}).write.parquet(folder)
    goal = docs.sparkSession.read.parquet(folder)
    rest = docs.drop("source_size", "target")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(SEED)), F.lit(1 << 53)) / float(1 << 53)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return (
        rest.join(goal, rest["source"].eqNullSafe(goal["_source"])).drop("_source")
        .withColumns({"size": _size(), "copies": copies})
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, limit: float = LIMIT) -> DataFrame:
    """The mixed corpus: each document as many times as it is taken, with the columns of ``docs``."""
    planned = plan(docs.select(*[F.col(c).alias(c) for c in docs.columns]), weights, share, limit)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return planned.select("*", copies.alias("_copy")).select(*docs.columns)
