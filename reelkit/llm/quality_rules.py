"""Quality rules: repetition and length rules, then an n-gram log-likelihood ratio.

A document is first measured with plain counts (words, symbols, repeated lines, words in
repeated five-word windows). Documents that pass are judged by how much more often their n-grams
(single words and pairs) occur in trusted texts than chance would have it:

    score = sum over n-grams of log((trusted + PRIOR) / (expected + PRIOR)), divided by the number of n-grams

``trusted`` counts an n-gram in trusted texts. ``expected`` is that count if the trusted texts of each
language and source were drawn from it at random, so it does not matter how many of a group are trusted.
Equal texts count once, and are trusted if one of them is. Texts are halved by hash, and each half is
judged by the counts of the other, so no text vouches for its own words. N-grams that the other half
does not hold add 0.

Every text and every n-gram counts. N-grams are hashed into buckets, whose number grows with the corpus, and a bucket
has one weight; the table of weights is small enough for each row to look up its own n-grams.
Everything is built-in column expressions, so the work stays in the JVM.

Nulls and odd rows: a null text has no words and fails the length rule. Repeated rows are judged
alike. A trusted id that is null or occurs in no document is ignored; with no trusted document at
all, every score is 0 and only the counts decide. Columns whose names clash with the added ones are
replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.sources.workspace import checkpoint_root

#: ASCII white space separates words; every other character belongs to one.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Trusted texts are compared with the other texts of the same values in these columns, where present.
GROUPS = ["lang", "source"]
#: Added to both counts, so that rare n-grams weigh little.
PRIOR = 10
#: Documents that score below this, in nats per n-gram, are unlike the trusted set.
THRESHOLD = -0.075
#: N-grams are hashed into the power of two at or above ``SPREAD * sqrt(bytes of text)`` buckets, since
#: vocabularies grow about that fast. The bounds keep the table of weights useful at first and, at 8 MB, small
#: enough to travel with every task; past it more n-grams share a bucket, but each still counts.
SPREAD = 4
MIN_BUCKETS = 1 << 16
MAX_BUCKETS = 1 << 20
#: Shares and weights are summed as whole multiples of these, so that no sum depends on the order.
SHARE_UNIT = 1_000_000
WEIGHT_UNIT = 10_000

HASHED = ["_words", "_hashes", "_pairs"]
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def words(text: Column | str) -> Column:
    """The words of a text, in order; none for a null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(text, SPACES), "")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _with_later(left: Column, right: Column, step: int) -> Column:
    """Hash each entry of ``left`` with the entry of ``right`` that stands ``step`` places later, if any."""
    later = F.slice(right, step + 1, F.greatest(F.size(right), F.lit(1)))
    return F.zip_with(left, later, lambda a, b: F.xxhash64(a, b))


def _window_hashes(hashes: Column, pairs: Column) -> Column:
    """One hash for each window of five words, put together from hashes of one, two and four words."""
    fives = _let(_with_later(pairs, pairs, 2), lambda fours: _with_later(fours, hashes, 4))
    return F.slice(fives, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))


def _covered(hashes: Column) -> Column:
    """Words inside windows that occur at least twice: sort by hash, keep equal neighbours, add up the gaps."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twice(pairs: Column) -> Column:
        same = lambda p, i: F.coalesce(F.get(pairs, i)["h"] == p["h"], F.lit(False))
        kept = F.filter(pairs, lambda p, i: same(p, i + 1) | ((i > 0) & same(p, F.greatest(i - 1, F.lit(0)))))
        return F.sort_array(F.transform(kept, lambda p: p["i"]))

    def total(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, i: F.struct(
                (acc["n"] + F.least(i - acc["last"], F.lit(WINDOW))).alias("n"), i.alias("last")
            ),
            lambda acc: acc["n"],
        )

    return _let(_let(ordered, twice), total)


def _with_hashes(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("_words", words("text"))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_pairs", _with_later(F.col("_hashes"), F.col("_hashes"), 1))
    )


def _grams() -> Column:
    """The hash of each word and of each pair of neighbouring words."""
    return F.concat("_hashes", F.slice("_pairs", F.lit(1), F.greatest(F.size("_pairs") - 1, F.lit(0))))  # the last word has no neighbour


def _bucket(gram: Column, n_buckets: int) -> Column:
    return gram.bitwiseAND(F.lit(n_buckets - 1)).cast("int")


def measure(docs: DataFrame) -> DataFrame:
    """Add the plain counts and ``base_failed``."""
    return _measure(_with_hashes(docs)).drop(*HASHED)


def _measure(hashed: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        hashed.withColumn("_windows", _window_hashes(F.col("_hashes"), F.col("_pairs")))
        .withColumn("_lines", lines)
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), 0)
            .otherwise(_covered(F.col("_windows"))).cast("long"),
        })
        .drop("_windows", "_lines")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return counted.withColumn("base_failed", failed)


def trusted(labels: DataFrame) -> DataFrame:
    """Labels of documents that are good and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0")


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _half() -> Column:
    return F.pmod("_text", F.lit(2))


def distinct_texts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """(_text, n_bytes, trusted, share) of each different text.

    ``share`` is the trusted part of the bytes in the text's half of its language and source, in ``SHARE_UNIT`` parts.
    """
    trusted = trusted_ids.select("doc_id").where(F.col("doc_id").isNotNull()).distinct().withColumn("_trusted", F.lit(1))
    present = [c for c in GROUPS if c in docs.columns]
    rows = docs.select(
        "doc_id", _text_key().alias("_text"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
        (F.to_json(F.struct(*present)) if present else F.lit("")).alias("_group"),
    )
    texts = rows.join(trusted, "doc_id", "left").groupBy("_text").agg(
        F.max("n_bytes").alias("n_bytes"), F.min("_group").alias("_group"), F.coalesce(F.max("_trusted"), F.lit(0)).alias("trusted"),
    ).withColumn("_half", _half())
    checkpoint_root(docs.sparkSession)
    texts = texts.checkpoint()  # read twice below
    shares = texts.groupBy("_half", "_group").agg(
        F.coalesce(F.try_divide(F.sum(F.col("n_bytes") * F.col("trusted")), F.sum("n_bytes")), F.lit(0.0)).alias("share")
    )
    whole = F.round(SHARE_UNIT * F.col("share")).cast("long").alias("share")
    return texts.join(shares, ["_half", "_group"]).select("_text", "n_bytes", F.col("trusted").cast("long").alias("trusted"), whole)


def bucket_count(n_bytes: int) -> int:
    """Buckets for a corpus of different texts with this many bytes in all."""
    wanted = max(1, math.ceil(SPREAD * math.sqrt(n_bytes)))
    return min(max(1 << (wanted - 1).bit_length(), MIN_BUCKETS), MAX_BUCKETS)


def fit_weights(docs: DataFrame, texts: DataFrame, n_buckets: int) -> DataFrame:
    """One row with the arrays ``w0`` and ``w1``: the weight of every bucket for texts of each half."""
    # Copies meet in their task first, so a text that fills a third of the table crosses the network a few times only.
    once = docs.select(_text_key().alias("_text"), "text").dropDuplicates(["_text"]).join(texts, "_text")
    # Only plain columns go along with the n-grams; anything else would be computed again for each of them.
    hashed = _with_hashes(once.withColumn("first", _half() == 0))
    grams = hashed.select("first", "trusted", "share", F.explode(_grams()).alias("gram")).withColumn("bucket", _bucket(F.col("gram"), n_buckets))
    part = lambda column, first: F.sum(F.when(F.col("first") == first, F.col(column)).otherwise(0))
    counts = grams.groupBy("bucket").agg(
        part("trusted", True).alias("t0"), part("share", True).alias("e0"), part("trusted", False).alias("t1"), part("share", False).alias("e1")
    )
    weight = lambda t, e: F.round(WEIGHT_UNIT * F.log((F.col(t) + PRIOR) / (F.col(e) / SHARE_UNIT + PRIOR))).cast("int")
    weights = counts.select("bucket", weight("t1", "e1").alias("w0"), weight("t0", "e0").alias("w1"))
    every = docs.sparkSession.range(n_buckets).select(F.col("id").cast("int").alias("bucket")).join(weights, "bucket", "left")
    rows = F.sort_array(F.collect_list(F.struct("bucket", *[F.coalesce(w, F.lit(0)).alias(w) for w in ("w0", "w1")])))
    return every.agg(rows.alias("rows")).select(F.col("rows.w0").alias("w0"), F.col("rows.w1").alias("w1"))


def _score(docs: DataFrame, hashed: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Add ``score`` to ``hashed`` rows. Each looks its n-grams up by itself, so no text is shuffled for it."""
    texts = distinct_texts(docs, trusted_ids).checkpoint()
    n_buckets = bucket_count(texts.agg(F.sum("n_bytes")).first()[0] or 0)
    weights = fit_weights(docs, texts, n_buckets).checkpoint()
    total = lambda w: F.aggregate(_grams(), F.lit(0).cast("long"), lambda acc, gram: acc + F.get(w, _bucket(gram, n_buckets)))
    by_half = F.when(F.pmod(_text_key(), F.lit(2)) == 0, total("_w0")).otherwise(total("_w1"))
    n_grams = F.greatest(2 * F.size("_words") - 1, F.lit(1))
    return (
        hashed.withColumns({f"_{w}": weights.select(w).scalar() for w in ("w0", "w1")})
        .withColumn("score", by_half / WEIGHT_UNIT / n_grams).drop("_w0", "_w1")
    )


def judge(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add the counts, ``score`` (0 without words), and ``kept`` to every document.

    ``trusted_ids`` holds a ``doc_id`` column.
    """
    judged = _measure(_score(docs, _with_hashes(docs), trusted_ids)).drop(*HASHED)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def keep(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that pass, with its columns."""
    # A filter on the verdict would be moved below its parts and compute them many times over.
    once = F.explode(F.array_repeat(F.lit(0), F.col("kept").cast("int")))
    return judge(docs, trusted_ids, threshold).select("*", once.alias("_once")).select(*docs.columns)
