"""Remove passages that occur more than once in a corpus, byte by byte.

Every byte covered by a string of ``length`` bytes that also starts anywhere else is removed; strings
never cross documents, and all are judged on the input.

1. *Stretches*: each string of ``length`` bytes is filed under the smallest hash among its 64-byte
   grams. Neighbouring strings share it for a while, which cuts a text into stretches of at most
   ``length`` - 63 strings. Equal strings always lie in stretches with the same hash.
2. *Counting*: hashes seen once have no repeats, and stretches with an equal one repeat as a whole.
3. *Run-length index*: where the stretches of a hash differ, as they do where copies begin and end, one
   of each content is gathered by hash. Their Burrows-Wheeler transform is cut into runs of equal letters. Only at the ends of runs is the match
   with the neighbouring suffix measured; every other matching statistic follows by streaming through
   the text, one less at each step. Strings whose statistic reaches ``length`` repeat.

A hash whose stretches would overfill one index is settled string by string, by counting.
Memory is bounded by ``INDEX_ROWS`` stretches for an index, and by the length of a text.

Nulls and odd rows: a null text is empty. Equal texts, repeated rows included, repeat each other and
lose all bytes if they have at least ``length``. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.sources.workspace import checkpoint_root

LENGTH = 200
GRAM = 64
INDEX_ROWS = 4000
#: Strings of a long text that are filed at a time.
BLOCK = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    found = left * _A
    found ^= found >> np.uint64(32)
    found += right
    found *= _B
    found ^= found >> np.uint64(29)
    return found


def stretches(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(first string, number of strings, shared hash, content hash) of each stretch of a text."""
    parts = []
    for begin in range(0, len(text) - length + 1, BLOCK):
        size = min(BLOCK + length - 1, len(text) - begin)
        grams = np.ndarray(size - 7, "<u8", text, begin, (1,))  # eight bytes from each place on
        for step in (8, 16, 32):
            grams = _mix(grams[:-step], grams[step:])
        # the place in the low bits makes the leftmost of equal hashes the smallest
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        width, covered = length - GRAM + 1, 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        count = np.diff(np.append(first, len(place)))
        last = first + count - 1 + length - GRAM
        content = count.astype(np.uint64)
        for at in range(0, 2 * length, GRAM):  # grams from the front that cover the stretch
            content = _mix(content, grams[np.minimum(first + at, last)])
        parts.append((first + begin, count, grams[place[first]].view(np.int64), content.view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 4


def _depths(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffix order by the first ``longest`` letters, and the rank of each suffix by 7, 14, 28, ... letters."""
    n = len(symbols)
    padded = np.concatenate((symbols, np.zeros(7, np.int64)))
    key = np.zeros(n, np.int64)
    for i in range(7):
        key = (key << 9) | padded[i : i + n]
    depth, ranks = 7, []
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        ranks.append((depth, rank))
        if depth >= longest:
            return order, ranks
        later = np.concatenate((rank[depth:], np.zeros(min(depth, n), np.int64)))[:n]
        key, depth = rank * (n + 1) + later, 2 * depth


def matching_statistics(parts: list[bytes]) -> np.ndarray:
    """For each byte of the parts, joined by one separator each: the longest match that starts elsewhere.

    Matches end with their part. Statistics are right wherever the match is the longest that covers it.
    """
    sizes = np.array([len(p) + 1 for p in parts])
    symbols = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes) - 1
    symbols[ends] = 0
    left = np.repeat(ends, sizes) - np.arange(len(symbols))  # letters up to the end of the part
    order, ranks = _depths(symbols, int(sizes.max()))
    before = symbols[order - 1]  # the transform; the first suffix is preceded by a separator
    cut = (before[1:] != before[:-1]) | (before[1:] == 0)
    a, b = order[:-1][cut], order[1:][cut]  # where one run ends and the next begins
    size = np.zeros(len(a), np.int64)
    n = len(symbols)
    for depth, rank in reversed(ranks):
        x, y = np.minimum(a + size, n - 1), np.minimum(b + size, n - 1)
        size += depth * (rank[x] == rank[y])
    open_ = np.ones(len(a), bool)
    for _ in range(6):
        x, y = np.minimum(a + size, n - 1), np.minimum(b + size, n - 1)
        open_ &= symbols[x] == symbols[y]
        size += open_
    size = np.minimum(size, np.minimum(left[a], left[b]))
    found = np.zeros(n, np.int64)
    np.maximum.at(found, a, size)
    np.maximum.at(found, b, size)
    place = np.arange(n)
    return np.minimum(np.maximum.accumulate(found + place) - place, left)


def _file(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, texts = batch.columns
            for i in range(0, len(texts), 512):
                found = [stretches(t, length) for t in texts[i : i + 512].to_pylist()]
                count = [len(f[0]) for f in found]
                first, n, shared, content = (np.concatenate(x) for x in zip(*found))
                repeat = lambda column: np.repeat(column[i : i + 512].to_numpy(), count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (repeat(keys), repeat(sizes), first * 1024 + n, shared, content)],
                    ["key", "size", "place", "shared", "content"],
                )

    return run


def _index(length: int):
    def run(table: pa.Table) -> pa.Table:
        parts = table["part"].to_pylist()
        distinct = {p: i for i, p in enumerate(dict.fromkeys(parts))}
        which = np.array([distinct[p] for p in parts])
        copies = np.bincount(which)
        stats = matching_statistics(list(distinct))
        starts = np.concatenate(([0], np.cumsum([len(p) + 1 for p in distinct])))
        out = []
        for row, k in enumerate(which.tolist()):
            n = int(starts[k + 1] - starts[k]) - length
            hit = np.ones(n, bool) if copies[k] > 1 else stats[starts[k] : starts[k] + n] >= length
            edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
            out += [(row, a, b - 1 + length) for a, b in edges.reshape(-1, 2).tolist()]
        rows = np.array([r for r, _, _ in out], np.int64)
        begin = table["begin"].to_numpy()[rows] if out else rows
        column = lambda k: np.array([x[k] for x in out], np.int64) + begin
        return pa.table({"key": table["key"].take(rows), "size": table["size"].take(rows), "a": column(1), "b": column(2)})

    return run


def repeated_spans(texts: DataFrame, length: int = LENGTH, index_rows: int = INDEX_ROWS) -> DataFrame:
    """(key, size, spans): repeated byte ranges [a, b), overlaps included, for texts given as (key, size, text)."""
    checkpoint_root(texts.sparkSession)
    columns = "key long, size int, place long, shared long, content long"
    filed = texts.where(F.col("size") >= length).mapInArrow(_file(length), columns)
    seen = filed.groupBy("shared").agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
    places = filed.join(seen.where("n > 1").drop("n"), "shared").distinct().checkpoint()  # equal texts have equal places
    mixed = places.where("mixed")
    contents = mixed.groupBy("shared", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "size", "place")).alias("first")
    )
    equal = mixed.join(contents.where("n > 1").select("shared", "content"), ["shared", "content"])
    begin, count = F.floor(F.col("place") / 1024).alias("a"), F.col("place") % 1024
    whole = places.where("not mixed").unionByName(equal)
    whole = whole.select("key", "size", begin, (begin + count - 1 + length).alias("b"))

    wanted = contents.select("first.*", "shared").groupBy("key", "size").agg(F.collect_list(F.struct("place", "shared")).alias("wanted"))
    cut = texts.join(wanted, ["key", "size"]).select("key", "size", "text", F.explode("wanted").alias("w"))
    begin = F.floor(F.col("w.place") / 1024)
    part = F.substring("text", (begin + 1).cast("int"), (F.col("w.place") % 1024 + length - 1).cast("int"))
    cut = cut.select("key", "size", begin.alias("begin"), F.col("w.shared").alias("shared"), part.alias("part")).distinct().checkpoint()
    load = cut.groupBy("shared").agg(F.count(F.lit(1)).alias("n"))
    cut = cut.join(load, "shared")
    indexes = max(1, -(-cut.count() // index_rows))
    indexed = (
        cut.where(F.col("n") <= index_rows).drop("n").withColumn("_index", F.pmod(F.xxhash64("shared"), F.lit(indexes)))
        .groupBy("_index").applyInArrow(_index(length), "key long, size int, a long, b long")
    )
    offset = F.explode(F.sequence(F.lit(0), F.octet_length("part") - length)).alias("i")
    single = cut.where(F.col("n") > index_rows).select("key", "size", "begin", "part", offset)
    string = F.substring("part", F.col("i") + 1, F.lit(length))
    single = single.select("key", "size", (F.col("begin") + F.col("i")).alias("a"), F.md5(string).alias("s"))
    often = single.groupBy("s").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("s")
    counted = single.join(often, "s").select("key", "size", "a", (F.col("a") + length).alias("b"))
    copies = texts.where(F.col("size") >= length).groupBy("key", "size").agg(F.count(F.lit(1)).alias("n"))
    copies = copies.where("n > 1").select("key", "size", F.lit(0).alias("a"), F.col("size").alias("b"))
    spans = whole.union(indexed).union(counted).union(copies)
    return spans.groupBy("key", "size").agg(F.collect_list(F.struct("a", "b")).alias("spans"))


def merged(spans) -> list[tuple[int, int]]:
    """Overlapping and touching ranges put together."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [tuple(x) for x in out]


def with_spans(docs: DataFrame, length: int = LENGTH, index_rows: int = INDEX_ROWS) -> DataFrame:
    """Add the text as bytes (``raw``) and its repeated ranges (``spans``, null if none) to every document."""
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    key, size = F.xxhash64(raw), F.octet_length(raw)
    texts = docs.select(key.alias("key"), size.alias("size"), raw.alias("text"))
    found = repeated_spans(texts, length, index_rows)
    found = found.withColumnsRenamed({"key": "_key", "size": "_size"})
    rows = docs.withColumns({"raw": raw, "_k": key, "_s": size}).drop("spans")
    joined = rows.join(found, (F.col("_k") == F.col("_key")) & (F.col("_s") == F.col("_size")), "left")
    return joined.drop("_k", "_s", "_key", "_size")


def summarize(docs: DataFrame, length: int = LENGTH, index_rows: int = INDEX_ROWS) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document."""

    @F.pandas_udf("struct<n_removed: long, n_spans: long, kept_sha256: string>")
    def cut(raw: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(raw, spans):
            gone = merged((s["a"], s["b"]) for s in found) if found is not None else []
            digest, at = hashlib.sha256(), 0
            for a, b in gone:
                digest.update(text[at:a])
                at = b
            digest.update(text[at:])
            rows.append((sum(b - a for a, b in gone), len(gone), digest.hexdigest()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256"])

    rows = with_spans(docs.select("doc_id", "text"), length, index_rows)
    return rows.select("doc_id", F.octet_length("raw").cast("long").alias("n_bytes"), cut("raw", "spans").alias("c")).select("doc_id", "n_bytes", "c.*")
