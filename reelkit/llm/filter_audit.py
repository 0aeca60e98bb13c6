"""Filter interaction audit: what each filter removes, in every order in which filters can be applied.

Each filter gets a stored table of the ids that fail it. A left-anti join with that table leaves the
survivors of the filter, a left-semi join gives the documents that it removes. What a filter finds depends
only on the *set* of filters applied before it, so the survivors of all sets are built once, one join for each
filter, and every order is read off them.

Nulls and odd rows: a null text is an empty one; a null ``part`` becomes the empty string. Rows that share id
and part, or have no id in the same part, are judged together: they fail a filter if one of them does, and
count as so many documents. An id with several labels has one if any of its rows says so. Without documents
there are no parts and no rows. Other columns are ignored.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.llm.lookup import lookup
from reelkit.llm.quality_rules import words
from reelkit.sources.workspace import checkpoint_root

KEY = ["_id", "part"]
NO_ID = -(1 << 63)
COUNTS = ["n", "good", "toxic"]


def text_filters() -> dict[str, Column]:
    """Failure conditions on ``text``: short, repetitive, shouting, or holding symbols of markup and code."""
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size("_words") < 100,
        "B": 100 * F.size(F.array_distinct("_words")) < 80 * F.size("_words"),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def later_copies(rows: DataFrame) -> DataFrame:
    """Add ``E``: whether a smaller ``doc_id`` has the same text, known by two hashes in ``_text``."""
    firsts = rows.groupBy("_text").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("_first")).checkpoint()
    return lookup(rows, firsts, "_text").withColumn("E", F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False)))


def judge(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """(_id, part, n, good, toxic) and a boolean for each filter: the documents behind the audit, stored."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "text", F.coalesce(F.col(part), F.lit("")).alias("part")).withColumn("_words", words("text")).select(
        "doc_id", "part", F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).alias("_text"),
        *[failed.alias(name) for name, failed in text_filters().items()],
    ).checkpoint()
    marked = later_copies(rows)
    names = [*text_filters(), "E"]
    units = marked.groupBy(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), "part").agg(
        F.count(F.lit(1)).alias("n"), *[F.max(name).alias(name) for name in names]
    )
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(
        *[F.max(F.coalesce((F.col(column) == 1).cast("int"), F.lit(0))).alias(f"_{column}") for column in ("quality", "toxic")]
    )
    flag = lambda column: F.col("n") * F.coalesce(column, F.lit(0))
    return units.join(known, "_id", "left").select(*KEY, "n", flag("_quality").alias("good"), flag("_toxic").alias("toxic"), *names).checkpoint()


def failing_ids(judged: DataFrame, names: list[str]) -> dict[str, DataFrame]:
    """One stored table of ids for each filter."""
    return {name: judged.where(name).select(*KEY).checkpoint() for name in names}


def survivors(documents: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``documents`` that survive each set of filters; bit i of ``applied`` stands for the i-th filter."""
    left = documents.select(*KEY, *COUNTS, F.lit(0).alias("applied"))
    for i, ids in enumerate(failing.values()):
        after = left.join(ids, KEY, "left_anti").withColumn("applied", F.col("applied") + (1 << i))
        left = left.unionByName(after).checkpoint()
    return left


def removals(left: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """(part, applied, filter, n, good, toxic): what each filter removes after each set of others."""
    found = []
    for i, ids in enumerate(failing.values()):
        before = left.where(F.col("applied").bitwiseAND(F.lit(1 << i)) == 0)
        found.append(_count(before.join(ids, KEY, "left_semi")).withColumn("filter", F.lit(i)))
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    return everything


def _count(rows: DataFrame) -> DataFrame:
    return rows.groupBy("part", "applied").agg(*[F.sum(c).alias(c) for c in COUNTS])


def _steps(names: list[str]) -> Column:
    """An array with every step of every order: its filter and the sets applied before and after it."""
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[k] for k in order), "step": step, "i": i, "bit": 1 << i, "before": before})
            before |= 1 << i
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,i:int,bit:int,before:int>>")


def audit(documents: DataFrame, names: list[str]) -> DataFrame:
    """One row for each part, order of the filters and step, from documents that ``judge`` returned.

    ``kept`` and ``removed`` count documents after and in the step, ``redundant`` those that fail its filter but
    were removed earlier, ``unique_fails`` those that fail no other filter, ``good_lost`` and ``toxic_lost`` the
    removed ones with that label. ``shapley`` adds up what the filter removes over all orders.
    """
    failing = failing_ids(documents, names)
    left = survivors(documents, failing)
    kept = _count(left).select("part", F.struct("applied", "n").alias("kept"), F.lit(None).alias("gone"))
    gone = removals(left, failing).select(
        "part", F.lit(None).alias("kept"), F.struct((F.col("filter") * (1 << len(names)) + F.col("applied")).alias("at"), F.struct(*COUNTS)).alias("gone")
    )
    # a part has at most 2^k + k * 2^(k - 1) counts for k filters
    parts = kept.unionByName(gone).groupBy("part").agg(
        F.map_from_entries(F.collect_list("kept")).alias("kept"), F.map_from_entries(F.collect_list("gone")).alias("gone")
    )
    every, k = (1 << len(names)) - 1, len(names)
    zero = F.lit(0).cast("long")
    i, bit, before = F.col("s.i"), F.col("s.bit"), F.col("s.before")
    removed = lambda i, before, count="n": F.coalesce(F.try_element_at("gone", i * (every + 1) + before)[count], zero)
    weighted = [
        F.when(F.lit(s).bitwiseAND(bit) == 0, removed(i, F.lit(s)) * factorial(s.bit_count()) * factorial(k - 1 - s.bit_count())).otherwise(0)
        for s in range(every) if s.bit_count() < k
    ]
    return parts.select("part", "kept", "gone", F.explode(_steps(names)).alias("s")).select(
        "part", "s.filter_order", "s.step",
        F.coalesce(F.try_element_at("kept", before + bit), zero).alias("kept"),
        removed(i, before).alias("removed"),
        (removed(i, F.lit(0)) - removed(i, before)).alias("redundant"),
        removed(i, every - bit).alias("unique_fails"),
        removed(i, before, "good").alias("good_lost"),
        removed(i, before, "toxic").alias("toxic_lost"),
        sum(weighted, zero).alias("shapley"),
    )
