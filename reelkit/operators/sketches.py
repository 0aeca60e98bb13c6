"""Approximate summaries that avoid exact work over the whole review history.

* ``distinct_per_group``: HyperLogLog estimates, made exact for small groups.
* ``quantiles_per_group``: Greenwald-Khanna percentiles with a bounded rank error.
* ``frequent_pairs``: support of item pairs estimated on a uniform sample of
  baskets whose size follows from a Bernstein bound and the target error.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.sources.workspace import run_folder


def distinct_per_group(
    df: DataFrame, group: str, value: str, lg_k: int = 12, exact_below: int = 1000, out: str = "est"
) -> DataFrame:
    """Estimated distinct non-null ``value`` per non-null ``group``; exact where the estimate is small.

    One partial aggregation builds a HyperLogLog sketch per group with
    2^``lg_k`` buckets (4096 by default: a 1.6% standard error, so a 5% error
    is three standard errors away). The sketches are compact while a group is
    small, so a task ships a few bytes for a group it saw a few times rather
    than a full register array; large groups cost at most one full sketch per
    task. Groups whose estimate is under ``exact_below`` are recounted exactly
    from their own rows only (a semi-join keeps large groups out of that
    shuffle), so small groups come out exact.
    """
    rows = df.where(F.col(group).isNotNull())
    sketch = F.hll_sketch_agg(F.col(value), lg_k)
    est = rows.groupBy(group).agg(F.hll_sketch_estimate(sketch).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(group)
    exact = (
        rows.join(small, group, "left_semi")
        .groupBy(group)
        .agg(F.count_distinct(value).alias("_exact"))
    )
    return est.join(exact, group, "left").select(
        group, F.coalesce("_exact", "_est").cast("long").alias(out)
    )


def quantiles_per_group(
    df: DataFrame, group: str, value: str, probs: list[float], names: list[str], accuracy: int = 1_000
) -> DataFrame:
    """Row count and approximate percentiles of ``value`` per group (rank error about 1/accuracy).

    The per-group summary a task ships grows with ``accuracy``; 1000 keeps the
    rank error near 0.1%, ten times inside a 1% tolerance.
    """
    q = F.percentile_approx(F.col(value), probs, accuracy)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sample_size(error: float, confidence: float, candidates: int = 1_000_000) -> int:
    """Baskets needed so that every one of ``candidates`` supports is within ``error``.

    Bernstein's inequality for a share p <= 1/2 with a union bound over candidates:
    n >= (2 p (1 - p) + 2 error / 3) ln(2 candidates / (1 - confidence)) / error^2.
    """
    return int(math.ceil((0.5 + 2 * error / 3) * math.log(2 * candidates / (1 - confidence)) / error**2))


def frequent_pairs(
    rows: DataFrame,
    key: str,
    item: str,
    threshold: float = 0.01,
    error: float = 0.001,
    confidence: float = 0.99,
    seed: int = 42,
) -> DataFrame:
    """Pairs of ``item`` held by at least about ``threshold`` of all keys, with their estimated share.

    Keys are sampled by a hash before anything is shuffled. The sample is sized so that with
    probability ``confidence`` every pair's estimate is within ``error`` (a union bound over all pairs
    of items); a table with fewer keys than that is used whole. Only items that are frequent themselves
    are paired: there are at most (mean basket size / threshold) of them, so one key's pairs are bounded
    however many rows it has. Pairs estimated at ``threshold - error`` or more are returned.
    """
    least = threshold - error
    held = rows.where(F.col(key).isNotNull()).select(key, item)
    n_keys, n_items = held.agg(F.approx_count_distinct(key, 0.02), F.approx_count_distinct(item, 0.02)).first()
    # both counts may be off by a few percent: ask for more rather than less
    wanted = 1.1 * sample_size(error, confidence, max(1, round(0.6 * n_items * n_items)))
    if wanted < n_keys:
        held = held.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000)) < round(1_000_000 * wanted / n_keys))
    stored = run_folder(rows.sparkSession, "pair-sample")
    held.distinct().write.parquet(stored)
    sample = rows.sparkSession.read.parquet(stored)
    m = sample.select(key).distinct().count()
    common = sample.where(F.col(item).isNotNull()).groupBy(item).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least * m)
    baskets = sample.join(common.select(item), item).groupBy(key).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    later = lambda a, i: F.transform(
        F.slice("_items", i + 2, F.size("_items")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))
    )
    pairs = baskets.select(F.inline(F.flatten(F.transform("_items", later))))
    return (
        pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least * m)
        .select("item_a", "item_b", (F.col("_n") / float(max(m, 1))).alias("est_support"))
    )
