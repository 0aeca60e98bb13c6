"""Pack documents into shards of equal capacity by best-fit decreasing.

Documents with equal texts form a group that stays together. Groups go by falling size, each into the
shard with the least room that still holds it, found in a balanced search tree. For a given number of
shards the smallest capacity that needs no more than these is found by bisection, so all end up
nearly equal in bytes.

Best fit puts groups of one size into the same shard until it is full, so a whole run of them is placed
in one step. The driver packs the counts of the different sizes, of which there are fewer than the square
root of twice the total bytes; the groups are put in order and find their shard in Spark.

A group larger than a shard cannot stay whole; it is cut into pieces of whole documents.

Nulls and odd rows: a null text has size 1, like an empty one, and null texts form a group. Repeated
rows are rows of their own. An empty table gives an empty result. Columns named like the added ones
are replaced.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.operators.indexing import with_global_index
from reelkit.sources.workspace import checkpoint_root, run_folder

SHARDS = 16
#: A group with more than this part of all rows is looked up by several tasks.
HOT = 256
#: A group larger than a shard is cut into pieces of about this part of all bytes.
PIECE = 4096
#: Rows that are numbered together when slots are given out.
RUN_ROWS = 50_000


class RoomTree:
    """Treap of (free room, shard): finds the shard with the least room that is enough."""

    def __init__(self):
        self._root = None
        self._random = random.Random(7)

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        rest, node[2] = self._split(node[2], key)
        return rest, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high

    def put(self, room: int, shard: int) -> None:
        low, high = self._split(self._root, (room, shard))
        new = [(room, shard), self._random.random(), None, None]
        self._root = self._merge(self._merge(low, new), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest (room, shard) with room >= size."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        first = high
        while first[2] is not None:
            first = first[2]
        _, rest = self._split(high, (first[0][0], first[0][1] + 1))
        self._root = self._merge(low, rest)
        return first[0]


def pack(runs: list[tuple[int, int]], capacity: int, limit: int | None = None) -> list[list[tuple[int, int]]] | None:
    """For each run (size, number of groups), how many groups go to which shard, in order of the groups.

    Sizes must fall, and none may exceed the capacity. None if more than ``limit`` shards would be needed.
    """
    tree, opened, placed = RoomTree(), 0, []
    for size, left in runs:
        parts = []
        while left:
            found = tree.take(size)
            if found is None:
                if opened == limit:
                    return None
                found, opened = (capacity, opened), opened + 1
            n = min(left, found[0] // size)
            tree.put(found[0] - n * size, found[1])
            parts.append((n, found[1]))
            left -= n
        placed.append(parts)
    return placed


def pack_into(runs: list[tuple[int, int]], shards: int) -> list[list[tuple[int, int]]]:
    """Pack runs of falling sizes into at most ``shards`` shards of the smallest capacity found by bisection."""
    if not runs:
        return []
    low = max(runs[0][0], -(-sum(size * n for size, n in runs) // shards))
    high = low + runs[0][0]  # always enough: a group is turned away only where less than its size is left
    best = None
    while low < high:
        middle = (low + high) // 2
        tried = pack(runs, middle, shards)
        if tried:
            best, high = tried, middle
        else:
            low = middle + 1
    return best or pack(runs, high, shards)


def assign(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1) and ``shard`` to every document."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    group = F.coalesce(F.md5("text"), F.lit("null"))
    sums = docs.select(group.alias("_group"), size.alias("_size")).groupBy("_group")
    sums = sums.agg(F.sum("_size").alias("_size"), F.count(F.lit(1)).alias("_rows")).checkpoint()
    total, rows = sums.agg(F.sum("_size"), F.sum("_rows")).first()

    # fewer than ``shards`` groups are larger than a shard, and fewer than HOT hold many rows
    cut = F.col("_size") * shards > F.lit(total or 0)
    hot = sums.where(cut | (F.col("_rows") * HOT > F.lit(rows or 0))).select(
        "_group", cut.alias("_cut"),
        F.ceil(F.greatest(F.col("_rows") * HOT / (rows or 1), F.when(cut, F.col("_size") * PIECE / (total or 1)))).alias("_parts"),
    ).checkpoint()
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(5)), "_parts"), F.lit(0))
    marked = docs.withColumns({"size": size, "_group": group}).join(F.broadcast(hot), "_group", "left").withColumn("_piece", piece)

    whole = sums.join(F.broadcast(hot.where("_cut")), "_group", "left_anti").select("_group", F.lit(-1).cast("long").alias("_piece"), "_size")
    pieces = marked.where("_cut").groupBy("_group", "_piece").agg(F.sum("size").alias("_size"))
    order = [F.col("_size").desc(), F.col("_group"), F.col("_piece")]
    items = with_global_index(whole.unionByName(pieces), order, "_at", run_folder(spark, "shards"))
    counted = items.groupBy("_size").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("_size").desc()).collect()

    table, at = [], 0
    for run in pack_into([tuple(r) for r in counted], shards):
        ends = []
        for n, shard in run:
            at += n
            ends.append((at, shard))
        table.append((counted[len(table)]["_size"], ends))
    runs = spark.createDataFrame(table, "_size long, _ends array<struct<at: long, shard: int>>")
    own = F.filter("_ends", lambda e: e["at"] > F.col("_at"))[0]["shard"]
    placed = items.join(F.broadcast(runs), "_size").select("_group", "_piece", own.alias("shard"))  # one row for each size

    # a hot group that stays whole is listed once for each of its pieces
    each = F.when(F.col("_piece") >= 0, F.array("_piece")).otherwise(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1))
    listed = placed.join(F.broadcast(hot.drop("_cut")), "_group", "left").select("_group", F.explode(each).alias("_piece"), "shard")
    return marked.drop("shard", "_cut", "_parts").join(listed, ["_group", "_piece"]).drop("_group", "_piece")


def with_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps as ``slot``; no task holds a whole shard.

    ``order`` names columns that tell rows apart; rows equal in all of them are interchangeable.
    """
    checkpoint_root(rows.sparkSession)
    runs = max(1, -(-rows.count() // RUN_ROWS))
    dealt = rows.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    counts = dealt.groupBy("shard", "_run").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_run").orderBy(*order))
    return (
        dealt.withColumn("_i", within - 1).join(starts, ["shard", "_run"])
        .withColumn("slot", F.col("_start") + F.col("_i")).drop("_run", "_i", "_start")
    )


def layout(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document; the checksum of a null text is null."""
    checkpoint_root(docs.sparkSession)
    summed = docs.select("doc_id", "text", F.crc32("text").alias("text_crc32"))  # before the join, which then needs no texts
    rows = assign(summed, shards).select("doc_id", "size", "text_crc32", "shard").checkpoint()
    return with_slots(rows, ["doc_id", "text_crc32", "size"])
