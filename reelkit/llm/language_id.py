"""Language identification with a bidirectional gated recurrent network over bytes.

One recurrent network reads a text forwards and one backwards; from both states every byte gets a
probability for each language, and a document's probabilities are the mean over its bytes. The
network is written and trained in numpy by backpropagation through time. It reads texts in stretches
of ``STRETCH`` bytes, each from a fresh state, so memory stays bounded and long texts are read whole.

It is fitted on a bounded sample: about ``PER_LANGUAGE`` labelled documents of each language, and one
passage of each.

Nulls and odd rows: a null text, or one without a letter, is ``und`` with score 0, and so is every text
if there is nothing to learn from. Repeated rows get the same answer. Added columns replace ones of
the same name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRETCH = 128
HIDDEN = 8
PER_LANGUAGE = 400
PASSAGE = 1000
STEPS = 350
BATCH = 256
TRAIN_BYTES = 64
#: Stretches that are read side by side.
WIDTH = 2048


class ByteNetwork:
    """Two gated recurrent layers over bytes and a softmax over languages. Arrays are (units, texts)."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.weights = {"b": np.zeros((len(languages), 1), np.float32)}
        for side in "fr":
            # rows: update gate, reset gate, candidate
            self.weights |= {"x" + side: draw(3 * hidden, 256), "h" + side: draw(3 * hidden, hidden), "o" + side: draw(len(languages), hidden)}

    def _step(self, side: str, column: np.ndarray, state: np.ndarray):
        h = self.hidden
        seen = np.take(self.weights["x" + side], column, axis=1)
        back = self.weights["h" + side] @ state
        gates = seen[: 2 * h] + back[: 2 * h]
        gates *= 0.5
        np.tanh(gates, out=gates)  # the logistic function by way of tanh
        gates += 1
        gates *= 0.5
        new = gates[h:] * back[2 * h :]
        new += seen[2 * h :]
        np.tanh(new, out=new)
        after = state - new
        after *= gates[:h]
        after += new
        return after, gates, back, new

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """(languages, bytes, texts): the probability of each language at every byte of ``data`` (bytes, texts)."""
        length, width = data.shape
        scores = np.empty((len(self.languages), length, width), np.float32)
        for side, order in (("f", range(length)), ("r", range(length - 1, -1, -1))):
            state = np.zeros((self.hidden, width), np.float32)
            for t in order:
                state, *_ = self._step(side, data[t], state)
                if side == "f":
                    scores[:, t] = self.weights["of"] @ state
                else:
                    scores[:, t] += self.weights["or"] @ state
        scores += self.weights["b"][:, :, None]
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all bytes."""
        length, width = data.shape
        h = self.hidden
        error = self.probabilities(data)
        error[labels, :, np.arange(width)] -= 1
        error /= length * width
        found = {"b": error.sum(axis=(1, 2))[:, None]}
        for side, order in (("f", list(range(length))), ("r", list(range(length - 1, -1, -1)))):
            recurrent, out = self.weights["h" + side], self.weights["o" + side]
            g_x, g_h, g_o = (np.zeros_like(self.weights[k + side]) for k in "xho")
            states, kept = [np.zeros((h, width), np.float32)], []
            for t in order:
                after, *rest = self._step(side, data[t], states[-1])
                states.append(after)
                kept.append(rest)
            d_state = np.zeros((h, width), np.float32)
            for i in range(length - 1, -1, -1):
                t, before, (gates, back, new) = order[i], states[i], kept[i]
                g_o += error[:, t] @ states[i + 1].T
                d_state = d_state + out.T @ error[:, t]
                update, reset = gates[:h], gates[h:]
                d_new = d_state * (1 - update) * (1 - new**2)
                d_update = d_state * (before - new) * update * (1 - update)
                d_reset = d_new * back[2 * h :] * reset * (1 - reset)
                d_back = np.concatenate((d_update, d_reset, d_new * reset))
                g_h += d_back @ before.T
                np.add.at(g_x.T, data[t], np.concatenate((d_update, d_reset, d_new)).T)
                d_state = d_state * update + recurrent.T @ d_back
            found |= {"x" + side: g_x, "h" + side: g_h, "o" + side: g_o}
        return found

    def fit(self, passages: list[tuple[bytes, int]], steps: int = STEPS, rate: float = 0.02, seed: int = 6) -> ByteNetwork:
        """Train on random stretches of labelled passages, languages in equal parts, by Adam."""
        rng = np.random.default_rng(seed)
        by_label = [[np.frombuffer(p, np.uint8) for p, label in passages if label == k] for k in range(len(self.languages))]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            labels = rng.integers(len(self.languages), size=BATCH)
            data = np.zeros((TRAIN_BYTES, BATCH), np.uint8)
            for i, k in enumerate(labels):
                text = by_label[k][rng.integers(len(by_label[k]))]
                start = rng.integers(max(1, len(text) - TRAIN_BYTES + 1))
                data[: len(text) - start, i] = text[start : start + TRAIN_BYTES]
            for k, g in self.gradients(data, labels).items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                size = rate * min(1, 2 * (1 - step / (steps + 1)))
                self.weights[k] -= size * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """(texts, languages): mean probabilities over all bytes of each text; texts may not be empty."""
        sizes = np.array([len(t) for t in texts])
        parts = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), parts)
        padded = b"".join(t.ljust(p * STRETCH, b"\0") for t, p in zip(texts, parts.tolist()))
        data = np.frombuffer(padded, np.uint8).reshape(-1, STRETCH)
        ends = np.full(len(data), STRETCH)
        ends[np.cumsum(parts) - 1] = sizes - (parts - 1) * STRETCH
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(data), WIDTH):
            seen = self.probabilities(np.ascontiguousarray(data[i : i + WIDTH].T))
            seen *= np.arange(STRETCH)[:, None] < ends[i : i + WIDTH]
            np.add.at(total, owner[i : i + WIDTH], seen.sum(axis=1).T)
        return total / sizes[:, None]

    def label_positions(self, text: str) -> list[str]:
        """The likeliest language at every byte of a text."""
        raw = text.encode("utf-8", "surrogatepass")
        labels = []
        for i in range(0, len(raw), STRETCH):
            part = np.frombuffer(raw[i : i + STRETCH], np.uint8)[:, None]
            labels += [self.languages[k] for k in self.probabilities(part).argmax(axis=0)[:, 0]]
        return labels


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> ByteNetwork | None:
    """Fit a network on (doc_id, text, lang); None if no row has both a language and a letter."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - PASSAGE, F.lit(1)))
    passage = F.col("text").substr(start.cast("int"), F.lit(PASSAGE))
    rows = usable.where(draw < F.get(F.transform(F.array("lang"), lambda k: shares[k]), F.lit(0)))
    sample = rows.select("lang", passage.alias("p")).where("p != ''").orderBy("lang", "p").collect()
    languages = sorted({r["lang"] for r in sample})
    if not languages:
        return None
    number = {k: i for i, k in enumerate(languages)}
    return ByteNetwork(languages).fit([(r["p"].encode(), number[r["lang"]]) for r in sample])


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document."""
    if network is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})

    @F.arrow_udf("struct<lang: string, p: double>")
    def guess(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for i in range(0, len(texts), 256):  # a few documents at a time, since probabilities take more room than text
            raw = [t.encode("utf-8", "surrogatepass") or b"\0" for t in texts[i : i + 256].to_pylist()]
            found = network.pool(raw)
            best = found.argmax(axis=1)
            langs += [network.languages[k] for k in best]
            scores += np.clip(found[np.arange(len(raw)), best], 0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "p"])

    text = F.coalesce("text", F.lit(""))
    readable = text.rlike(r"\p{L}")
    return docs.withColumn("_guess", guess(text)).withColumns({
        "lang_pred": F.when(readable, F.col("_guess.lang")).otherwise("und"),
        "score": F.when(readable, F.col("_guess.p")).otherwise(0.0),
    }).drop("_guess")
