"""Find passages of benchmark items in documents.

A window as long as an item (in words) slides over each document. Windows and items carry a SimHash of
their five-word shingles. Its 64 bits form eight blocks; fingerprints within ``RADIUS`` bits differ by
at most two bits in some block, and an index of the items by block value, with all values up to two
bits away, finds every such pair. Each pair is then verified by the weighted Jaccard similarity of the
shingles (weight: how often a shingle occurs), which must reach ``threshold``.

A window that shares no shingle with any item has similarity 0, so only windows around shared shingles
are fingerprinted. Windows at exactly 0.8 differ from their item by about ten bits; the radius is 23.

The items are read in blocks of at most ``BLOCK_ITEMS`` items and ``BLOCK_BYTES`` bytes on average, each
sent to all tasks for one pass over the documents and released after it, so benchmarks of any number of
items work.

Words are runs of characters other than ASCII white space, in lower case and without punctuation around
them. An item or text of fewer than five words is a single shingle. Nulls and texts without words match
nothing. Repeated items are reported under each of their ids. Added columns replace ones of the same name.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.sources.workspace import run_folder

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RADIUS = 23
BLOCK_ITEMS = 8192
BLOCK_BYTES = 32 << 20
MATCHES = "array<struct<item_id: bigint, start_word: int, n_words: int, similarity: double>>"
_EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”‘’…"
_NEAR = [np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8) ^ np.uint8(v)) <= 2) for v in range(256)]


def tokens(text: str | None) -> list[str]:
    """Words as they are compared."""
    return [w for w in (x.strip(_EDGES) for x in (text or "").lower().split()) if w]


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard: shared weight over the larger weight of each shingle."""
    shared = sum((a & b).values())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


class ItemIndex:
    """A block of benchmark items, ready to be matched with texts."""

    def __init__(self, items: list[tuple[int, str]], threshold: float = THRESHOLD):
        self.threshold = threshold
        self.ids, self.sizes, self.bags, prints = [], [], [], []
        self.vocabulary: dict[str, int] = {}
        self.lengths = defaultdict(set)  # shingle -> lengths of the items that hold it
        for item_id, text in items:
            found = tokens(text)
            if not found:
                continue
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in found]
            bag = Counter(self._shingles(ids))
            for s in bag:
                self.lengths[s].add(len(found))
            self.ids.append(item_id)
            self.sizes.append(len(found))
            self.bags.append(bag)
            prints.append(self._bits(list(bag.elements())).sum(axis=0) > 0)
        self.short = {n for n in self.sizes if n < SHINGLE_WORDS}
        self.prints = np.packbits(np.array(prints, bool).reshape(-1, 64), axis=1)
        self.blocks = [defaultdict(list) for _ in range(8)]
        for i, row in enumerate(self.prints):
            for block, value in zip(self.blocks, row):
                for near in _NEAR[value]:
                    block[int(near), self.sizes[i]].append(i)

    @staticmethod
    def _shingles(ids: list[int], n: int = SHINGLE_WORDS) -> list[tuple[int, ...]]:
        return [tuple(ids[i : i + n]) for i in range(max(1, len(ids) - n + 1))]

    @staticmethod
    def _bits(shingles: list[tuple[int, ...]]) -> np.ndarray:
        """+1 and -1 for the bits of each shingle's hash."""
        hashes = np.array([xxhash.xxh64_intdigest(np.array(s, np.int32).tobytes()) for s in shingles], ">u8")
        return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1

    def match(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """(item_id, first word, words, similarity) of the best window for each item found."""
        known = self.vocabulary.get
        ids = [known(w, 0) for w in tokens(text)]
        array = np.array(ids, np.int32)
        spans = defaultdict(set)  # item length -> first words of the windows around shared shingles
        last = len(ids) - SHINGLE_WORDS + 1
        if last > 0:
            run = np.cumsum(np.concatenate(([0], array == 0)))
            for at in np.flatnonzero(run[SHINGLE_WORDS:] == run[:last]).tolist():
                for n in self.lengths.get(tuple(ids[at : at + SHINGLE_WORDS]), ()):
                    spans[n].update(range(max(0, at - n + SHINGLE_WORDS), min(at, max(0, len(ids) - n)) + 1))
        for n in self.short:
            spans[n].update(i for i in range(len(ids) - n + 1) if tuple(ids[i : i + n]) in self.lengths)
        best: dict[int, tuple[float, int, int]] = {}
        for n, starts in spans.items():
            for start, candidates in self._near(ids, n, sorted(starts)):
                bag = Counter(self._shingles(ids[start : start + n]))
                for i in candidates:
                    score = similarity(bag, self.bags[i])
                    if score >= self.threshold and score > best.get(i, (0.0,))[0]:
                        best[i] = (score, start, min(n, len(ids) - start))
        return [(self.ids[i], start, n, score) for i, (score, start, n) in sorted(best.items())]

    def _near(self, ids: list[int], n: int, starts: list[int]):
        """(start, items of n words whose fingerprint is within the radius) for each window."""
        width = max(1, n - SHINGLE_WORDS + 1)
        for group in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
            if not len(group):
                continue
            first, end = int(group[0]), int(group[-1]) + n
            # shingles of no item are told apart by place, so that a run of equal ones cannot outweigh the rest
            shingles = [
                s if s in self.lengths else (-1 - i,)
                for i, s in enumerate(self._shingles(ids[first:end], min(n, SHINGLE_WORDS)), first)
            ]
            sums = np.cumsum(self._bits(shingles), axis=0)
            sums = np.concatenate((np.zeros((1, 64), sums.dtype), sums))
            rows = group - first
            prints = np.packbits(sums[np.minimum(rows + width, len(sums) - 1)] - sums[rows] > 0, axis=1)
            for start, fingerprint in zip(group.tolist(), prints):
                found = {i for block, v in zip(self.blocks, fingerprint.tolist()) for i in block.get((v, n), ())}
                close = [i for i in found if np.bitwise_count(self.prints[i] ^ fingerprint).sum() <= RADIUS]
                if close:
                    yield start, close


def _indexes(benchmark: DataFrame, threshold: float):
    """The benchmark in blocks; one block is held by the driver at a time."""
    sized = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    n, size = sized.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    blocks = max(1, -(-n // BLOCK_ITEMS), -(-(size or 0) // BLOCK_BYTES))
    for b in range(blocks):
        part = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        yield ItemIndex([tuple(r) for r in part.orderBy("item_id", "text").collect()], threshold)


def _stored(docs: DataFrame, benchmark: DataFrame, threshold: float, pick: Callable[[DataFrame, Column], DataFrame]) -> DataFrame:
    """What ``pick`` makes of the documents and the matches of their texts, stored block by block.

    The items of a block leave the executors before those of the next one are sent.
    """
    spark = docs.sparkSession
    folder, paths = run_folder(spark, "leaks"), []
    for index in _indexes(benchmark, threshold):
        shared = spark.sparkContext.broadcast(index)
        del index
        paths.append(f"{folder}/{len(paths)}")
        pick(docs, _matches(shared)).write.parquet(paths[-1])
        shared.destroy()
    return spark.read.parquet(*paths)


def _matches(shared: Broadcast) -> Column:
    @F.pandas_udf(MATCHES)
    def match(texts: pd.Series) -> pd.Series:
        names = ("item_id", "start_word", "n_words", "similarity")
        return pd.Series([[dict(zip(names, m)) for m in shared.value.match(t)] for t in texts], dtype=object)

    return match("text")


def find(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity): the best window for each document and item it holds."""
    return _stored(docs, benchmark, threshold, lambda rows, found: rows.select("doc_id", F.inline(found)))


def clean(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    text = F.md5("text").alias("_text")
    leaks = _stored(docs, benchmark, threshold, lambda rows, found: rows.where(F.size(found) > 0).select(text))
    return docs.withColumn("_text", text).join(leaks, "_text", "left_anti").drop("_text")
