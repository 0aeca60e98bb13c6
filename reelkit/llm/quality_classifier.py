"""Quality classifier by co-training two views of a document.

One logistic model sees the text (hashed three-byte grams), the other the page's metadata (source,
language, length). Both start from labelled documents. In each round both models score every unlabelled
document, and each hands those it is surest of to the other as further examples: up to ``HANDED`` of each
source, good and bad ones in the proportion of the labels, so that sources which no labelled document has
get a weight too. (Sources are hashed into 64 values, which bounds the examples of a round.) In the end each view is calibrated on labelled documents
that neither was fitted on, and their log-odds are added up.

The first models are fitted on at most ``LABELLED`` labelled documents, chosen by hash. The result scores
every document over its whole text.

Nulls and odd rows: a null text has no grams, null metadata are values of their own, and labels without
a document or a value are ignored. Documents labelled more than once count once for each label. Without
labels of both kinds every score is the share of good labels, or 0.5. Added columns replace ones of the
same name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.sources.workspace import checkpoint_root

LABELLED = 6000
ROUNDS = 4
#: Documents of each source that each model hands over in a round.
HANDED = 32
#: A model hands over a label only if it makes it this many times as likely, in odds, as among labelled documents.
SURE = 4.0
GRAMS = 1024
META = 160


def text_features(text: bytes) -> np.ndarray:
    """Log counts of hashed three-byte grams, scaled to length one."""
    counts = np.zeros(GRAMS)
    for i in range(0, len(text), 1 << 20):
        data = np.frombuffer(text[i : i + (1 << 20) + 2], np.uint8).astype(np.uint32)
        code = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
        counts += np.bincount(code >> np.uint32(22), minlength=GRAMS)
    found = np.log1p(counts)
    return (found / max(1e-9, np.sqrt(found @ found))).astype(np.float32)


def meta_features() -> Column:
    """Numbers of the three metadata features that are present, each in its own range below ``META``."""
    size = F.floor(2 * F.log2(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)) + 1)).cast("int")
    return F.array(
        F.pmod(F.xxhash64("source"), F.lit(64)).cast("int"),
        (64 + F.pmod(F.xxhash64("lang"), F.lit(32))).cast("int"),
        96 + F.least(size, F.lit(META - 97)),
    )


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 200, rate: float = 2.0, decay: float = 1e-5) -> np.ndarray:
    """Weights and, last, the intercept, by gradient descent with momentum."""
    weights, speed = np.zeros(x.shape[1] + 1, np.float32), np.zeros(x.shape[1] + 1, np.float32)
    for _ in range(steps):
        error = (_sigmoid(x @ weights[:-1] + weights[-1]) - y).astype(np.float32) / len(y)
        slope = np.append(x.T @ error + decay * weights[:-1], error.sum())
        speed = 0.9 * speed - rate * slope
        weights += speed
    return weights


def _odds(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def text_odds(model: np.ndarray) -> Column:
    """Log-odds of a text by the model of texts."""

    @F.arrow_udf("double")
    def odds(texts: pa.Array) -> pa.Array:
        return pa.array([float(_odds(text_features(t.encode("utf-8", "surrogatepass")), model)) for t in texts.to_pylist()], pa.float64())

    return odds(F.coalesce("text", F.lit("")))


def meta_odds(model: np.ndarray) -> Column:
    """Log-odds of a document by the model of metadata."""
    table = F.array(*[F.lit(float(w)) for w in model[:-1]])
    return F.aggregate(meta_features(), F.lit(float(model[-1])), lambda acc, i: acc + F.get(table, i))


def examples(docs: DataFrame, picked: DataFrame) -> tuple[list, list[np.ndarray]]:
    """The rows of ``picked``, joined to their documents, and the features of these in both views."""

    @F.arrow_udf("binary")
    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.encode("utf-8", "surrogatepass")).tobytes() for t in texts.to_pylist()], pa.binary())

    found = docs.select("doc_id", "text", "source", "lang", "n_chars").join(F.broadcast(picked), "doc_id")
    rows = found.select(*picked.columns, grams(F.coalesce("text", F.lit(""))).alias("t"), meta_features().alias("m")).collect()
    rows.sort()
    meta = np.zeros((len(rows), META), np.float32)
    if rows:
        meta[np.arange(len(rows))[:, None], [r["m"] for r in rows]] = 1
    return rows, [np.frombuffer(b"".join(r["t"] for r in rows), np.float32).reshape(-1, GRAMS), meta]


def surest(free: DataFrame, labelled: DataFrame, models: list[np.ndarray], share: float, handed: list[tuple[int, int]]) -> DataFrame:
    """(doc_id, view, y): the documents that each view is surest of, for each source, and the label it gives them.

    ``share`` is that of good documents. Labelled documents and those that a view has ``handed`` over before, as (doc_id, view), are left out.
    """
    odds = free.select("doc_id", meta_features()[0].alias("source"), F.array(text_odds(models[0]), meta_odds(models[1])).alias("odds"))
    each = odds.join(labelled, "doc_id", "left_anti").select("doc_id", "source", F.posexplode("odds").alias("view", "odds"))
    proof = F.col("odds") - float(np.log(share / (1 - share)))
    each = each.withColumns({"proof": F.abs(proof), "y": (proof > 0).cast("int")}).where(F.col("proof") >= float(np.log(SURE)))
    before = free.sparkSession.createDataFrame(handed, "doc_id long, view int")  # at most 128 * HANDED for each round
    sure = Window.partitionBy("view", "source", "y").orderBy(F.desc("proof"), F.xxhash64("doc_id"), "doc_id")
    ranked = each.join(F.broadcast(before), ["doc_id", "view"], "left_anti").withColumn("rank", F.row_number().over(sure))
    good = round(HANDED * share)
    ranked = ranked.where(F.col("rank") <= HANDED).where(F.col("rank") <= F.when(F.col("y") == 1, good).otherwise(HANDED - good))
    return ranked.select("doc_id", "view", "y").distinct()


def fit(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> dict:
    """Co-trained and calibrated models from documents and (doc_id, quality) labels."""
    checkpoint_root(docs.sparkSession)
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("y"))
    chosen = usable.orderBy(F.xxhash64("doc_id", "y"), "doc_id").limit(LABELLED)
    rows, views = examples(docs, chosen.checkpoint())
    y = np.array([r["y"] for r in rows], int)
    if len({*y}) < 2:
        return {"share": float(y.mean()) if len(y) else 0.5}
    held = np.arange(len(rows)) % 3 == 0
    train = ~held
    if len({*y[held]}) < 2 or len({*y[train]}) < 2:
        held = train = np.ones(len(rows), bool)

    known = [(x[train], y[train]) for x in views]
    free, handed = docs.where("doc_id is not null"), []
    models, share = [fit_logistic(*k) for k in known], float(y[train].mean())
    for _ in range(rounds):
        found, features = examples(docs, surest(free, usable.select("doc_id"), models, share, handed))
        if not found:
            break
        handed += sorted({(r["doc_id"], r["view"]) for r in found})
        view, given = np.array([r["view"] for r in found]), np.array([r["y"] for r in found])
        for i, (x, labels_of) in enumerate(known):
            new = view != i  # each view learns from what the other is sure of
            known[i] = np.concatenate((x, features[i][new])), np.concatenate((labels_of, given[new]))
        models = [fit_logistic(*k) for k in known]
    scales = [fit_logistic(_odds(x[held], m)[:, None] / 10, y[held], steps=500) for x, m in zip(views, models)]
    share = float(y[held].mean())
    return {"share": share, "models": models, "scales": scales, "prior": float(np.log(share / (1 - share)))}


def score(docs: DataFrame, fitted: dict, threshold: float = 0.5) -> DataFrame:
    """Add text_score, meta_score, score (chance of good quality) and kept to every document."""
    if "models" not in fitted:
        same = F.lit(fitted["share"])
        return docs.withColumns({"text_score": same, "meta_score": same, "score": same, "kept": same >= threshold})
    (text_model, meta_model), (text_scale, meta_scale) = fitted["models"], fitted["scales"]
    chance = lambda x: 1 / (1 + F.exp(-x))
    return docs.withColumns({
        "_text": text_odds(text_model) / 10 * float(text_scale[0]) + float(text_scale[1]),
        "_meta": meta_odds(meta_model) / 10 * float(meta_scale[0]) + float(meta_scale[1]),
    }).withColumns({
        "text_score": chance(F.col("_text")),
        "meta_score": chance(F.col("_meta")),
        # both views hold the share of good documents; it counts once
        "score": chance(F.col("_text") + F.col("_meta") - fitted["prior"]),
    }).withColumn("kept", F.col("score") >= threshold).drop("_text", "_meta")
