"""JSON files that each hold one array of objects, read by many tasks however large a file is.

Files are read in splits and cut at closing braces. Which braces end a record depends on what stands before them:
whether the split starts inside a string, and how deep in nested objects. So the splits are read twice. The first
pass sums each split up in one row, for a start inside and outside a string; these rows, taken in order, tell every
split where it starts. The second pass puts records together and writes them as JSON Lines. Records that reach over
the edge of a split are joined from their parts; only if a file has several splits are records stored for that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.sources.workspace import run_folder

_ESCAPES = re.compile(r"\\.", re.DOTALL)
_STRINGS = re.compile(r'"[^"]*(?:"|$)')
#: May stand before an array.
_BLANKS = "\ufeff \t\r\n"


def _after(piece: str, inside: bool, depth: int) -> tuple[bool, int]:
    """Whether a string is open, and the depth, behind the brace that ends ``piece``."""
    bare = ('"' if inside else "") + _ESCAPES.sub("", piece)
    depth += _STRINGS.sub("", bare).count("{")
    inside = bare.count('"') % 2 == 1
    return inside, depth if inside else depth - 1


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in batch.schema.names))


def _to_sum_up() -> Column:
    """What the first pass needs of a piece: its first character only, if no split of its file follows to be told where it starts."""
    last = F.expr("_metadata.file_block_start + _metadata.file_block_length >= _metadata.file_size")
    return F.when(last, F.left(F.ltrim("value", F.lit(_BLANKS)), F.lit(1))).otherwise(F.col("value"))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split: whether its quotes open or close a string, its change of depth for both starts, and its first character."""
    states, heads = {}, {}
    for path, block, piece in _rows(batches):
        outside, within = states.get((path, block), ((False, 0), (True, 0)))
        states[path, block] = _after(piece, *outside), _after(piece, *within)
        heads[path, block] = heads.get((path, block)) or piece.lstrip(_BLANKS)[:1]
    rows = [(*key, int(o[0]), o[1], i[1], heads[key]) for key, (o, i) in states.items()]
    types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    names = ["path", "block", "flips", "outside", "within", "head"]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records, and those cut off by the edge of a split; ``begins`` tells whether such a part begins its record."""
    types = {"path": pa.string(), "block": pa.int64(), "begins": pa.int32(), "value": pa.string()}
    split, inside, depth, held, continued, out = None, False, 0, [], False, []

    def take(begins: int | None) -> None:
        # line ends stand between values only, never inside a string
        out.append((*split, begins, "".join(held).replace("\r", " ").replace("\n", " ")))

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types.values())], list(types))
        out.clear()
        return batch

    for path, block, piece, start_inside, start_depth in _rows(batches):
        if (path, block) != split:
            if held:
                take(int(not continued))
            split, inside, depth, held = (path, block), start_inside, start_depth, []
            continued = inside or depth > 0
        fresh = not held and not continued
        inside, depth = _after(piece, inside, depth)
        held.append((piece[piece.find("{") :] if fresh else piece) + "}")
        if depth <= 0 and not inside:
            if depth == 0:  # else this is what follows the last record
                take(0 if continued else None)
            held, continued, depth = [], False, 0
        if len(out) >= 1000:
            yield flush()
    if held:
        take(int(not continued))
    yield flush()


def to_lines(spark: SparkSession, paths: list[str], folder: str | None = None) -> str:
    """Write the records of all files as JSON Lines and return their folder.

    Raises ``ValueError`` for a file that does not start with an array.
    """
    folder = folder or run_folder(spark, "json-arrays")
    text = spark.read.option("lineSep", "}").text(paths)
    split = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block")]
    pieces = text.select(*split, "value")
    needed = text.select(*split, _to_sum_up().alias("value"))
    needed.mapInArrow(_summaries, "path string, block long, flips int, outside long, within long, head string").write.parquet(f"{folder}/splits")
    splits = spark.read.parquet(f"{folder}/splits")
    first = splits.where((F.col("head") != "")).groupBy("path").agg(F.min_by("head", "block").alias("head"))
    wrong = first.where("head != '['").select("path").orderBy("path").first()
    if wrong:
        raise ValueError(f"{wrong['path']} is not a JSON array; read it with read_review_lines")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.withColumn("inside", F.coalesce(F.sum("flips").over(earlier) % 2 == 1, F.lit(False)))
    starts = starts.withColumn("change", F.when(F.col("inside"), F.col("within")).otherwise(F.col("outside")))
    starts = starts.select("path", "block", "inside", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("depth"))
    found = pieces.join(F.broadcast(starts), ["path", "block"]).select("path", "block", "value", "inside", "depth")  # one row for each split
    records = found.mapInArrow(_records, "path string, block long, begins int, value string")
    if splits.where("block > 0").isEmpty():  # every file was read by one task, so no record has parts to be joined
        records.select("value").write.text(f"{folder}/lines")
        return f"{folder}/lines"
    records.write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    in_order = Window.partitionBy("path").orderBy("block", "begins")
    parts = records.where("begins is not null").withColumn("record", F.sum("begins").over(in_order))  # two for each split at most
    joined = parts.groupBy("path", "record").agg(F.array_sort(F.collect_list(F.struct("block", "begins", "value"))).alias("parts"))
    whole = records.where("begins is null").select("value")
    whole.union(joined.select(F.array_join("parts.value", "").alias("value"))).write.text(f"{folder}/lines")
    return f"{folder}/lines"
