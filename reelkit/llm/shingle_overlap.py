"""Near-duplicate documents by the overlap of their word shingles, found with HyperMinHash sketches.

1. *Sketch*: hashes of a text's distinct shingles are dealt to registers, and each register keeps the smallest
   one in 16 bits: its number of leading zeros and the ten bits after them. Short texts deal every shingle several
   times, with another hash each time, so that hardly any register stays empty. Two texts can only be compared at
   equal numbers of repeats; a text whose partners may lie in the next class of sizes has a sketch for both.
2. *Bands*: texts that agree in all registers of a band are candidates. At a similarity of 0.85 a pair is missed by
   every band about once in a million.
3. *Estimate*: the share of equal registers, less those expected to be equal by chance, must come near the wanted
   similarity. Both sets are then compared in full.
4. *Links*: every text is first compared with one other, the likeliest first text of its bands, and links are joined
   to groups. Only where a band holds several groups are their texts compared across groups, large bands in blocks.
   What is passed on is one link for each two groups that meet, so a big group of near copies does not give rise to
   all its pairs, and no two groups with a link between them stay apart.

Equal sets are one row from the start, whatever the number of copies.

Nulls and odd rows: a text without words has no shingles and is linked with nothing, nor are its copies. Groups
are named by their smallest ``doc_id``; a group without ids gets null. Repeated rows are all kept and share their
group; no columns but ``doc_id`` and ``text`` are used.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.lookup import lookup
from reelkit.llm.simhash import connect
from reelkit.sources.workspace import checkpoint_root

SHINGLE_WORDS = 3
PERCENT = 85
BANDS = 36
BAND_REGISTERS = 7
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
EMPTY = 0xFFFF
#: Shingles dealt to a register on average, at least.
LOAD = 4
#: Estimates may fall short of the wanted similarity by this many standard errors.
ERRORS = 4
#: Texts of one band that are compared in one piece, and texts in a task.
BLOCK = 2048
TASK_ROWS = 20_000


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; ASCII letters are lower-cased, ASCII white space separates."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    n = max(len(tokens) - words + 1, 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    digest = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in zip(starts, (ends[-n:] - 1).tolist())), np.uint64, n))


def repeats_for(n: int) -> int:
    """How often each of ``n`` shingles is dealt: the least power of two that fills the registers."""
    return 1 << max(0, (-(-LOAD * REGISTERS // max(n, 1)) - 1).bit_length())


def registers(hashes: np.ndarray, repeats: int) -> np.ndarray:
    """The HyperMinHash registers of a set of hashes."""
    mixed = hashes[None] + np.arange(1, repeats + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    mixed = (mixed ^ (mixed >> np.uint64(31))).ravel()
    least = np.full(REGISTERS, 1 << 32, np.int64)
    slot = ((mixed >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    np.minimum.at(least, slot.astype(np.int64), (mixed & np.uint64(0xFFFFFFFF)).astype(np.int64))
    bits = np.frexp(np.maximum(least, 1).astype(np.float64))[1]  # position of the leading one
    after = least << np.maximum(MANTISSA_BITS + 1 - bits, 0) >> np.maximum(bits - MANTISSA_BITS - 1, 0)
    packed = (32 - bits << MANTISSA_BITS) | (after & ((1 << MANTISSA_BITS) - 1))
    return np.where(least == 1 << 32, EMPTY, packed).astype(np.uint16)


def chance_equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Chance that registers of unrelated sets agree, given the hashes dealt to each register."""
    high = 0.5 ** np.arange(32)  # a register with k leading zeros holds a value between high / 2 and high
    a, b = np.asarray(a, float)[..., None], np.asarray(b, float)[..., None]
    both = a + b
    inside = np.exp(-both * high / 2) - np.exp(-both * high)
    return (a * b / both * inside * high / 2).sum(axis=-1) / (1 << MANTISSA_BITS)


def similarity(left: np.ndarray, right: np.ndarray, dealt_left: np.ndarray, dealt_right: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sets from rows of registers, corrected for chance agreement."""
    used = ((left != EMPTY) | (right != EMPTY)).sum(axis=-1)
    equal = ((left == right) & (left != EMPTY)).sum(axis=-1) / np.maximum(used, 1)
    chance = chance_equal(dealt_left / REGISTERS, dealt_right / REGISTERS)
    return (equal - chance) / (1 - chance)


def _least_estimate(percent: int) -> float:
    wanted = percent / 100
    return wanted - ERRORS * (wanted * (1 - wanted) / REGISTERS) ** 0.5


def sketch(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n, _set, _text, sketches) of each row; ``_set`` is one number for equal sets."""

    @F.pandas_udf("n long, _set long, sketches array<struct<repeats:int,registers:binary>>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingles(text, words)
            n = len(hashes)
            classes = {repeats_for(n), repeats_for(-(-n * percent // 100))} if n else ()
            name = xxhash.xxh64_intdigest(hashes.tobytes()) - (1 << 63)
            rows.append((n, name, [{"repeats": r, "registers": registers(hashes, r).tobytes()} for r in sorted(classes)]))
        return pd.DataFrame(rows, columns=["n", "_set", "sketches"])

    return docs.select("doc_id", F.xxhash64("text").alias("_text"), sketched("text").alias("s")).select("doc_id", "_text", "s.*")


def _close(a: str, b: str, percent: int):
    """Whether two sizes allow the wanted similarity."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def verify(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    side = lambda name: full.select(F.col("_set").alias(name), F.col("shingles").alias(f"s{name}"))
    both = F.size(F.array_intersect("sa", "sb"))
    return pairs.select("a", "b").distinct().join(side("a"), "a").join(side("b"), "b").where(
        100 * both >= percent * (F.size("sa") + F.size("sb") - both)
    ).select("a", "b")


def _star_pairs(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Candidates (a, b): each text b with the most similar one among the first texts of its bands, by estimate."""
    side = lambda name: sketches.select(F.col("_set").alias(name), "repeats", F.col("n").alias(f"n{name}"), F.col("registers").alias(f"r{name}"))
    least = _least_estimate(percent)

    @F.pandas_udf("double")
    def estimate(ra: pd.Series, rb: pd.Series, da: pd.Series, db: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(r), np.uint16).reshape(-1, REGISTERS) for r in (ra, rb))
        return pd.Series(similarity(left, right, da.to_numpy(), db.to_numpy()))

    pairs = members.where("_set != root").select(F.col("root").alias("a"), F.col("_set").alias("b"), "repeats").distinct()
    sized = pairs.join(side("a"), ["a", "repeats"]).join(side("b"), ["b", "repeats"]).where(_close("na", "nb", percent))
    judged = sized.select("a", "b", estimate("ra", "rb", F.col("na") * F.col("repeats"), F.col("nb") * F.col("repeats")).alias("e"))
    return judged.where(F.col("e") >= least).groupBy("b").agg(F.max_by("a", F.struct("e", "a")).alias("a")).select("a", "b")


def _links_across(members: DataFrame, sketches: DataFrame, full: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all groups which share a band and hold similar texts.

    Texts of one band, or of two pieces of a large one, are compared in one task, which has the whole set of each of
    its texts once. Groups that a link has connected there are not compared again.
    """
    grouped = members.withColumnRenamed("root", "first").join(groups.withColumnRenamed("node", "_set"), "_set", "left").select(
        "band", "first", "_set", "repeats", F.coalesce("root", "_set").alias("group")
    ).checkpoint()
    open_bands = grouped.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high")
    ).where("low != high").select("band", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("pieces")).checkpoint()
    tasks = (open_bands.agg(F.sum(F.col("n") * F.col("pieces"))).first()[0] or 0) // TASK_ROWS + 1
    rows = lookup(grouped, open_bands, "band").withColumn("mine", F.pmod(F.xxhash64("_set"), "pieces").cast("int"))
    pieces = F.least("mine", "other"), F.greatest("mine", "other")
    # Bands with the same first text hold much the same texts, so they go to one task; a text is in a few bands only.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).select(
        F.pmod(F.xxhash64("first", *pieces), F.lit(tasks)).alias("task"), F.xxhash64("band", *pieces).alias("block"),
        (F.col("mine") != F.col("other")).alias("cross"), "mine", "group", "_set", "repeats",
    ).checkpoint()
    texts = rows.select("task", "_set", "repeats").distinct().join(sketches, ["_set", "repeats"]).join(full, "_set")
    texts = texts.toDF(*texts.columns)  # columns of their own, to tell them from those of the rows
    least = _least_estimate(percent)

    def compare(rows: pa.Table, texts: pa.Table) -> pa.Table:
        places = {key: i for i, key in enumerate(zip(texts["_set"].to_pylist(), texts["repeats"].to_pylist()))}
        regs = np.frombuffer(b"".join(texts["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        lists = texts["shingles"].combine_chunks()
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        whole = lambda i: values[offsets[i] : offsets[i + 1]]

        rows = rows.sort_by([("block", "ascending"), ("_set", "ascending")])
        block, cross, mine, group, name, repeats = (
            rows[c].to_numpy().copy() for c in ("block", "cross", "mine", "group", "_set", "repeats")
        )
        at = np.array([places[key] for key in zip(name.tolist(), repeats.tolist())], np.int64)
        n = np.diff(offsets)[at]
        links, apart = [], set()
        edges = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True])))
        for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
            for i in range(start, stop - 1):
                j = np.arange(i + 1, stop)
                sized = 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
                j = j[sized & (group[j] != group[i]) & (~cross[i] | (mine[j] != mine[i]))]
                if not len(j):
                    continue
                near = similarity(regs[at[i]][None], regs[at[j]], n[i] * repeats[i], n[j] * repeats[j])
                for k in j[np.argsort(-near, kind="stable")][: (near >= least).sum()].tolist():
                    pair = (name[i], name[k])
                    if group[k] == group[i] or pair in apart:
                        continue
                    if _similar(whole(at[i]), whole(at[k]), percent):
                        links.append(pair)
                        group[group == group[k]] = group[i]
                    else:
                        apart.add(pair)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return rows.groupBy("task").cogroup(texts.groupBy("task")).applyInArrow(compare, "a long, b long")


def groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row; ``kept`` marks the document that names its group."""
    checkpoint_root(docs.sparkSession)
    rows = sketch(docs, words, percent).checkpoint()
    sets = rows.where("n > 0").groupBy("_set").agg(F.min("_text").alias("_text"), F.first("n").alias("n"), F.first("sketches").alias("sketches"))
    sketches = sets.select("_set", "_text", "n", F.inline("sketches")).checkpoint()
    width = 2 * BAND_REGISTERS
    bands = [F.xxhash64("repeats", F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)]
    banded = sketches.select("_set", "repeats", F.explode(F.array(*bands)).alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("_set").alias("root")).where("n > 1").checkpoint()
    members = lookup(banded, shared, "band").checkpoint()

    @F.pandas_udf("array<long>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, words).view(np.int64) for t in texts])

    wanted = sketches.select("_set", "_text").distinct().join(members.select("_set").distinct(), "_set", "left_semi")
    # copies meet in their task first, so a text that fills a third of the table crosses the network a few times only
    texts = docs.select(F.xxhash64("text").alias("_text"), "text").dropDuplicates(["_text"]).join(wanted, "_text")
    full = texts.select("_set", hashed("text").alias("shingles")).checkpoint()
    sketches = sketches.drop("_text")

    links = verify(_star_pairs(members, sketches, percent), full, percent).checkpoint()
    across = _links_across(members, sketches.drop("n"), full, connect(links), percent)
    tree = connect(links.union(across))
    return _name_groups(rows, tree)


def _name_groups(rows: DataFrame, tree: DataFrame) -> DataFrame:
    sets = rows.where("n > 0").groupBy("_set").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("_first"))
    rooted = sets.join(tree, F.col("_set") == F.col("node"), "left").select("_set", "copies", "_first", F.coalesce("root", "_set").alias("_root"))
    firsts = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = rooted.join(firsts, "_root").select("_set", "copies", "component_id").checkpoint()
    linked = lookup(rows.where("n > 0"), named, "_set", "copies").select("doc_id", "n", "component_id")
    alone = rows.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return linked.union(alone).select("doc_id", F.col("n").alias("n_shingles"), "component_id", kept.alias("kept"))
