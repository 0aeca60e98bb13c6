"""Vector code compression: product quantisation whose codebooks are fitted with metric trees.

Vectors of integers are cut into equal parts. Every part position has a codebook, and a vector is stored as the
index of the nearest entry for each of its parts.

*Trees.* Vectors are kept in blocks, in whatever order their partitions hold them. For each block and part, an
anchors hierarchy is built from the middle out: anchors are placed one after the other at the point farthest from
its anchor and take over the points that are nearer to them; balls around the anchors are then split further in
the same way. A ball keeps the number and the sum of its points. The trees are stored and used by every round.

*Rounds.* A ball inherits the list of entries that its parent could not rule out and drops those that are farther
than the nearest one for every point in the ball. Once one entry is left, the ball is wholly owned by it, and its
stored sum and number are added to that entry at once. Only balls without children compare points one by one.
Tasks return one sum and number for each entry, so what meets is bounded by the codebooks and not by the vectors.

Results are exact: sums are whole numbers, and a list only loses entries that can own no point. Ties go to the
lower index.

Nulls and odd rows: vectors that are null, hold null or non-finite components, or components of 131072 or more in
size (whose squared distances would not fit), have no code and are left out; so are vectors whose length differs
from that of the kept row with the smallest id. Repeated rows are all kept and coded alike. Labels may be null;
null labels count as equal. Without a usable vector there are no rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.lookup import lookup
from reelkit.sources.workspace import checkpoint_root

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 17
#: Vectors in one tree.
BLOCK = 16_384
#: Balls of at most so many points are not split.
LEAF = 64
#: Below this size, products of integers are exact in floating point, which multiplies faster.
EXACT = 1 << 22


@dataclass
class Balls:
    """The metric tree of one block and part; balls are listed parents first, and each holds a range of points."""

    order: np.ndarray  # point positions, so that every ball is a range
    start: np.ndarray
    stop: np.ndarray
    parent: np.ndarray  # -1 for the outermost ball
    leaf: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    total: np.ndarray


def _anchors(points: np.ndarray) -> np.ndarray:
    """The anchor of each point, for about sqrt(n) anchors; points move only where the triangle inequality allows."""
    wanted = int(np.sqrt(len(points))) + 1
    centers = [points[0]]
    owner = np.zeros(len(points), np.int64)
    away = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(centers) < wanted:
        far = int(away.argmax())
        if away[far] == 0:  # all points lie on anchors
            break
        apart = np.sqrt(((np.array(centers) - points[far]) ** 2).sum(axis=1))
        near = np.flatnonzero(away > apart[owner] / 2)  # others are nearer to their own anchor
        fresh = np.sqrt(((points[near] - points[far]) ** 2).sum(axis=1))
        moved = fresh < away[near]
        owner[near[moved]], away[near[moved]] = len(centers), fresh[moved]
        centers.append(points[far])
    return owner


def build_balls(points: np.ndarray) -> Balls:
    """The anchors hierarchy of integer points."""
    floats = points.astype(np.float64)
    order = np.arange(len(points))
    balls, waiting = [], [(0, len(points), -1)]
    while waiting:
        start, stop, parent = waiting.pop()
        mine = order[start:stop]
        owner = _anchors(floats[mine]) if stop - start > LEAF else np.zeros(1, np.int64)
        split = owner.max() > 0
        balls.append((start, stop, parent, not split))
        if split:
            by_owner = np.argsort(owner, kind="stable")
            order[start:stop] = mine[by_owner]
            edges = start + np.searchsorted(owner[by_owner], np.arange(owner.max() + 2))
            waiting += [(a, b, len(balls) - 1) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()) if b > a]
    start, stop, parent, leaf = (np.array(v) for v in zip(*balls))
    sums = np.concatenate((np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], axis=0)))
    total = sums[stop] - sums[start]
    center = total / (stop - start)[:, None]
    radius = np.array([
        np.sqrt(((floats[order[a:b]] - c) ** 2).sum(axis=1).max()) for a, b, c in zip(start, stop, center)
    ])
    return Balls(order, start, stop, parent, leaf, center, radius, total)


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ entries.T + (entries**2).sum(axis=1)


def own(points: np.ndarray, balls: Balls, entries: np.ndarray, each: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum and number of the points of every entry and, if ``each`` is set, the entry of each point."""
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    chosen = np.zeros(len(points), np.int64)
    kind = np.float64 if max(np.abs(points).max(), np.abs(entries).max()) < EXACT else np.int64
    exact, sites, floats = points[balls.order].astype(kind), entries.astype(kind), entries.astype(np.float64)
    gaps = np.sqrt(np.maximum(_squares(floats, floats), 0))
    away = ((balls.center[:, None] - floats[None]) ** 2).sum(axis=2) if len(balls.center) * entries.size < 1 << 22 else None
    first = np.zeros(len(entries), bool)
    first[np.unique(entries, axis=0, return_index=True)[1]] = True  # a repeated entry never wins against its first copy
    lists = {-1: np.flatnonzero(first)}
    settled = np.zeros(len(balls.start), bool)
    for i, parent in enumerate(balls.parent.tolist()):
        if parent >= 0 and settled[parent]:
            settled[i] = True
            continue
        names = lists[parent]
        d = away[i, names] if away is not None else ((floats[names] - balls.center[i]) ** 2).sum(axis=1)
        best = int(d.argmin())
        # An entry is out if the whole ball lies on the nearest one's side of the plane between the two.
        slack = 1e-6 * (1 + d + d[best])
        names = names[d - d[best] <= 2 * balls.radius[i] * gaps[names[best], names] + slack]
        a, b = balls.start[i], balls.stop[i]
        if len(names) == 1:
            settled[i] = True
            sums[names[0]] += balls.total[i]
            counts[names[0]] += b - a
            chosen[a:b] = names[0]
        elif balls.leaf[i]:
            nearest = names[_squares(exact[a:b], sites[names]).argmin(axis=1)]
            np.add.at(sums, nearest, points[balls.order[a:b]])
            np.add.at(counts, nearest, 1)
            chosen[a:b] = nearest
        else:
            lists[i] = names
    if each:
        chosen[balls.order] = chosen.copy()
    return sums, counts, chosen


def to_integers(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, label, _v): usable vectors as whole numbers, each component floor(1024 * x)."""
    usable = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    return vectors.where(F.col(column).isNotNull() & usable).select(
        "vec_id", "label", F.transform(column, lambda x: F.floor(x.cast("double") * SCALE)).alias("_v")
    )


def grow(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Stored blocks of vectors, each with its points and the tree of every part."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            flat = table["_v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            points = np.split(flat.reshape(-1, dimensions), PARTS, axis=1)
            trees = [(np.ascontiguousarray(p), build_balls(p)) for p in points]
            return pa.RecordBatch.from_pydict({
                "ids": [table["vec_id"].to_pylist()], "labels": [table["label"].to_pylist()], "trees": [pickle.dumps(trees, protocol=5)],
            }, schema=pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())), ("trees", pa.binary())]))

        for batch in batches:
            while batch.num_rows:
                piece = batch.slice(0, BLOCK - rows)
                held.append(piece)
                rows, batch = rows + piece.num_rows, batch.slice(piece.num_rows)
                if rows == BLOCK:
                    yield block()
                    held, rows = [], 0
        if rows:
            yield block()

    checkpoint_root(vectors.sparkSession)
    same = vectors.where(F.size("_v") == dimensions).select("vec_id", F.to_json(F.struct("label")).alias("label"), "_v")
    return same.mapInArrow(blocks, "ids array<long>, labels array<string>, trees binary").checkpoint()


def update(forest: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one more round: every entry is the floor of the mean of its parts, unused ones stay."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros(b.shape, np.int64) for b in books], [np.zeros(len(b), np.int64) for b in books]
        for batch in batches:
            for tree in batch["trees"]:
                for part, (points, balls) in enumerate(pickle.loads(tree.as_buffer())):
                    s, c, _ = own(points, balls, books[part], each=False)
                    sums[part] += s
                    counts[part] += c
        rows = [(p, e, int(counts[p][e]), sums[p][e]) for p in range(PARTS) for e in np.flatnonzero(counts[p]).tolist()]
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([r[0] for r in rows], pa.int32()), "entry": pa.array([r[1] for r in rows], pa.int32()),
            "n": pa.array([r[2] for r in rows], pa.int64()), "total": pa.array([r[3] for r in rows], pa.list_(pa.int64())),
        })

    width = books[0].shape[1]
    found = forest.mapInArrow(totals, "part int, entry int, n long, total array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")
    )
    new = [b.copy() for b in books]
    for row in found.collect():  # at most one row for each entry
        new[row["part"]][row["entry"]] = np.array(row["total"], np.int64) // row["n"]
    return new


def assign(forest: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """(vec_id, _label, code, error) of every vector."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, tree in zip(batch["ids"], batch["labels"], batch["trees"]):
                code, error = [], 0
                for part, (points, balls) in enumerate(pickle.loads(tree.as_buffer())):
                    chosen = own(points, balls, books[part], each=True)[2]
                    code.append(chosen.astype(np.uint8))
                    error = error + ((points - books[part][chosen]) ** 2).sum(axis=1)
                text = np.stack(code, axis=1).tobytes().hex()
                width = 2 * PARTS
                yield pa.RecordBatch.from_arrays([
                    ids.values, labels.values, pa.array([text[i : i + width] for i in range(0, len(text), width)], pa.string()), pa.array(error, pa.int64()),
                ], ["vec_id", "_label", "code", "error"])

    return forest.mapInArrow(codes, "vec_id long, _label string, code string, error long")


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def fit(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """The stored blocks and the codebooks fitted on all of them. ``vectors`` come from ``to_integers``.

    Codebooks start as the parts of the vectors with the smallest ids.
    """
    seeds = vectors.orderBy(F.col("vec_id").asc_nulls_last()).select("_v").limit(1).collect()
    dimensions = len(seeds[0]["_v"]) if seeds else PARTS
    if dimensions % PARTS or not dimensions:
        raise ValueError(f"vectors of {dimensions} components cannot be cut into {PARTS} equal parts")
    same = vectors.where(F.size("_v") == dimensions)
    seeds = same.orderBy(F.col("vec_id").asc_nulls_last(), "_v").select("_v").limit(entries).collect()
    first = np.array([r["_v"] for r in seeds], np.int64).reshape(-1, dimensions)
    books = [np.ascontiguousarray(b) for b in np.split(first, PARTS, axis=1)]
    forest = grow(vectors, dimensions)
    for _ in range(rounds if seeds else 0):
        books = update(forest, books)
    return forest, books


def compress(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of every usable vector.

    ``error`` is the squared distance to the coded vector, ``label_error`` its sum over equal labels.
    """
    forest, books = fit(to_integers(vectors, column))
    coded = assign(forest, books).checkpoint()
    labels = coded.groupBy("_label").agg(F.count(F.lit(1)).alias("n"), F.sum("error").alias("label_error")).checkpoint()
    return lookup(coded, labels, "_label").select("vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
