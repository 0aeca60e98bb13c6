"""Near-duplicate documents by SimHash: fingerprints, a trie self-join, and connected groups.

1. *Fingerprint*: each bit is 1 if it is set in over half of the 64-bit hashes of a text's shingles.
2. *Links*: two fingerprints that differ in at most ``max_bits`` bits are linked. The 64 bits form
   ``max_bits + 2`` blocks; two linked fingerprints agree in at least two of them, so every link
   shows up among the rows that share some pair of blocks. Those rows form a binary trie, which is
   joined with itself: pairs of nodes descend together, add up the bits in which they differ, and
   stop as soon as they exceed ``max_bits``.
3. *Groups*: the joins return one link from each fingerprint to the smallest one it reaches, not all
   pairs, and the links are contracted to connected groups with joins and aggregations.

Copies collapse into one fingerprint before the join, so a text that fills a third of the table costs
one row. Nulls and texts without words have fingerprint 0 and are linked like any other. Groups take
the smallest non-null ``doc_id`` as their id; a group that has none gets null. Repeated rows are all
kept by ``groups`` and reduced to one by ``keep_one``. Added columns replace ones of the same name.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.sources.workspace import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Rows that one trie holds on average.
TRIE_ROWS = 50_000
#: Node pairs that descend together; larger frontiers are split and finished one after the other.
FRONTIER = 1 << 20


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: ASCII letters lower-cased, words separated by ASCII white space."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    n = max(len(tokens) - shingle_words + 1, 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), ">u8", n)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, n, 65_536):  # bits take eight times the space of the hashes
        part = hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(set_bits * 2 > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, column: str = "_fp") -> DataFrame:
    """Add the fingerprint of ``text`` as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.withColumn(column, simhash("text"))


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """(shift, width) of each of ``max_bits + 2`` blocks that make up 64 bits."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _find(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[nodes], nodes):
        nodes = up
    return nodes


def _unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked nodes a common root, the smallest position among them."""
    while left.size:
        left, right = _find(parent, left), _find(parent, right)
        apart = left != right
        left, right = left[apart], right[apart]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def trie_self_join(keys: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each position, the smallest position it is connected to by links between rows of equal key.

    Rows are sorted by (key, fingerprint); no (key, fingerprint) repeats. A trie node is a range of
    rows that agree in the bits above its level.
    """
    parent = np.arange(len(prints))
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    first, last = edges[:-1], edges[1:]
    more = last - first > 1
    stack = [(63, first[more], last[more], first[more], last[more], np.zeros(more.sum(), np.int8))]
    ones = {}
    while stack:
        bit, a, b, c, d, apart = stack.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(bit, *(x[:half] for x in (a, b, c, d, apart))), (bit, *(x[half:] for x in (a, b, c, d, apart)))]
            continue
        leaves = (b - a == 1) & (d - c == 1)
        if leaves.any():  # one row on each side: compare the bits that are left at once
            x, y = a[leaves], c[leaves]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
            _unite(parent, x[near], y[near])
            a, b, c, d, apart = (v[~leaves] for v in (a, b, c, d, apart))
        if not len(a):
            continue
        if bit < 0:
            raise ValueError("a fingerprint repeats under one key")
        if bit not in ones:
            ones[bit] = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        count = ones[bit]
        ab, cd = b - (count[b] - count[a]), d - (count[d] - count[c])
        same = a == c
        children = [
            (a, ab, c, cd, apart), (ab, b, cd, d, apart), (a, ab, cd, d, apart + 1),
            tuple(v[~same] for v in (ab, b, c, cd, apart + 1)),  # a node with itself meets its halves once
        ]
        a, b, c, d, apart = (np.concatenate(v) for v in zip(*children))
        alive = (b > a) & (d > c) & (apart <= max_bits) & ~((a == c) & (b - a == 1))
        stack.append((bit - 1, *(v[alive] for v in (a, b, c, d, apart))))
    return _find(parent, np.arange(len(prints)))


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b), b the smaller side, that connect all near fingerprints of the distinct column ``_fp``."""
    blocks = _blocks(max_bits)
    keys = F.array(*[
        F.struct(
            F.lit(i).alias("pair"),
            *[F.shiftrightunsigned("_fp", s).bitwiseAND(F.lit((1 << w) - 1)).alias(n) for n, (s, w) in zip("xy", pair)],
        )
        for i, pair in enumerate(combinations(blocks, 2))
    ])
    width = max(w for _, w in blocks)
    tries = max(1, -(-prints.count() * len(list(combinations(blocks, 2))) // TRIE_ROWS))
    rows = prints.select("_fp", F.explode(keys).alias("k")).select(
        "_fp",
        ((F.col("k.pair") * (1 << width) + F.col("k.x")) * (1 << width) + F.col("k.y")).alias("key"),
    )

    def join(table: pa.Table) -> pa.Table:
        key, fp = table["key"].to_numpy(), table["_fp"].to_numpy().view(np.uint64)
        order = np.lexsort((fp, key))
        key, fp = key[order], fp[order]
        root = trie_self_join(key, fp, max_bits)
        linked = root != np.arange(len(root))
        return pa.table({"a": fp[linked].view(np.int64), "b": fp[root[linked]].view(np.int64)})

    return (
        rows.withColumn("_trie", F.pmod(F.xxhash64("key"), F.lit(tries)))
        .groupBy("_trie").applyInArrow(join, "a long, b long").distinct()
    )


def connect(pairs: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the smallest node it reaches.

    Every round hangs the larger, then the smaller neighbours of each node on the smallest one, until
    nothing moves. Each round is stored in the shared checkpoint folder.
    """
    checkpoint_root(pairs.sparkSession)

    def hang(edges: DataFrame, keep_larger: bool) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        moved = edges.join(least, "a").where((F.col("b") > F.col("a")) if keep_larger else (F.col("b") != F.col("m")))
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not keep_larger:
            moved = moved.union(least.select("a", F.col("m").alias("b")))
        return moved.where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = hang(hang(both, True), False).checkpoint()
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _roots(prints: DataFrame, max_bits: int) -> DataFrame:
    """Add ``_root``, one fingerprint for all of a group, to a table of distinct ``_fp``."""
    tree = connect(links(prints.select("_fp"), max_bits))
    return prints.join(tree, F.col("_fp") == F.col("node"), "left").withColumn("_root", F.coalesce("root", "_fp")).drop("node", "root")


def _by_print(docs: DataFrame, shingle_words: int) -> DataFrame:
    """One row for each fingerprint with its smallest doc_id, stored so that texts are read once."""
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    return prints.groupBy("_fp").agg(F.min("doc_id").alias("_first")).checkpoint()


def groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row: 16 hex digits and the smallest doc_id of the group."""
    checkpoint_root(docs.sparkSession)
    rows = with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text").checkpoint()
    prints = rows.groupBy("_fp").agg(F.min("doc_id").alias("_first"))
    rooted = _roots(prints, max_bits)
    ids = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = rooted.join(ids, "_root").select("_fp", "component_id")
    return rows.join(named, "_fp").select("doc_id", F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, one row with the smallest doc_id stays."""
    rooted = _roots(_by_print(docs, shingle_words), max_bits)
    # nulls sort last, so a group has a null id only if all its documents do
    best = rooted.groupBy("_root").agg(F.min(F.struct(F.col("_first").isNull(), "_first", "_fp")).alias("k"))
    chosen = best.select(F.col("k._fp").alias("_fp"), F.col("k._first").alias("_first"))
    marked = with_fingerprint(docs, shingle_words)
    kept = marked.join(chosen, (marked["_fp"] == chosen["_fp"]) & marked["doc_id"].eqNullSafe(chosen["_first"]), "left_semi")
    return kept.dropDuplicates(["_fp"]).select(*docs.columns)
