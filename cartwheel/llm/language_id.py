"""Language identification by a bidirectional gated recurrent network over bytes.

Two recurrent layers read each stretch of bytes forwards and backwards; together they label
every byte with a language, and the probabilities of all bytes of a document are pooled.
The network is trained here, in numpy, by backpropagation through time on stretches of
labelled documents.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import remainder, scan

#: Bytes the network reads at a stretch, and cells per direction.
STRETCH, CELLS = 64, 8
#: Labelled stretches that train it at most, training steps, stretches per step.
TRAINING_ROWS, STEPS, BATCH = 12_000, 500, 128
#: Stretches labelled at once when predicting.
BLOCK = 4096
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def initial_weights(languages: int, seed: int = 7) -> Weights:
    """Random weights: per direction a table of inputs by byte and a recurrent matrix."""
    rng = np.random.default_rng(seed)
    w = {"bias": np.zeros(languages)}
    for side in "fb":
        w[f"in_{side}"] = rng.normal(0, 0.3, (256, 3 * CELLS))
        w[f"rec_{side}"] = rng.normal(0, 1 / np.sqrt(CELLS), (CELLS, 3 * CELLS))
        w[f"out_{side}"] = rng.normal(0, 1 / np.sqrt(CELLS), (CELLS, languages))
    return w


def _forward(table: np.ndarray, rec: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each of ``steps`` (time x rows of bytes), and what the way back needs."""
    h, c, kept = np.zeros((steps.shape[1], CELLS)), CELLS, []
    states = np.empty((*steps.shape, c))
    for t, x in enumerate(steps):
        a, g = table[x], h @ rec
        z, r = _sigmoid(a[:, :c] + g[:, :c]), _sigmoid(a[:, c : 2 * c] + g[:, c : 2 * c])
        n = np.tanh(a[:, 2 * c :] + r * g[:, 2 * c :])
        kept.append((h, z, r, n, g[:, 2 * c :]))
        states[t] = h = n + z * (h - n)
    return states, kept


def _backward(rec: np.ndarray, steps: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the recurrent matrix, through all steps."""
    d_table, d_rec = np.zeros((256, 3 * CELLS)), np.zeros_like(rec)
    d_h = np.zeros(d_states.shape[1:])
    inputs = np.empty((*steps.shape, 3 * CELLS))
    for t in range(len(steps) - 1, -1, -1):
        h, z, r, n, g = kept[t]
        d_h = d_h + d_states[t]
        d_n = d_h * (1 - z) * (1 - n * n)
        d_z = d_h * (h - n) * z * (1 - z)
        d_r = d_n * g * r * (1 - r)
        inputs[t] = np.hstack([d_z, d_r, d_n])
        d_g = np.hstack([d_z, d_r, d_n * r])
        d_rec += h.T @ d_g
        d_h = d_h * z + d_g @ rec.T
    np.add.at(d_table, steps.ravel(), inputs.reshape(-1, 3 * CELLS))
    return d_table, d_rec


def loss_and_gradients(w: Weights, stretches: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all bytes of ``stretches`` (rows x bytes), and its gradients."""
    steps = stretches.T
    (f, kept_f), (b, kept_b) = _forward(w["in_f"], w["rec_f"], steps), _forward(w["in_b"], w["rec_b"], steps[::-1])
    b = b[::-1]
    scores = f @ w["out_f"] + b @ w["out_b"] + w["bias"]
    scores -= scores.max(axis=2, keepdims=True)
    p = np.exp(scores)
    p /= p.sum(axis=2, keepdims=True)
    rows = np.arange(len(labels))
    share = importance / (importance.sum() * len(steps))
    loss = -float((np.log(p[:, rows, labels] + 1e-12) * share).sum())
    p[:, rows, labels] -= 1
    d = p * share[:, None]
    flat = d.reshape(-1, d.shape[2])
    grads = {"bias": flat.sum(0), "out_f": f.reshape(-1, CELLS).T @ flat, "out_b": b.reshape(-1, CELLS).T @ flat}
    grads["in_f"], grads["rec_f"] = _backward(w["rec_f"], steps, kept_f, d @ w["out_f"].T)
    grads["in_b"], grads["rec_b"] = _backward(w["rec_b"], steps[::-1], kept_b, (d @ w["out_b"].T)[::-1])
    return loss, grads


def fit(stretches: np.ndarray, labels: np.ndarray, languages: int, steps: int = STEPS, seed: int = 7) -> Weights:
    """Weights after ``steps`` steps of gradient descent with momentum and scaling (Adam)."""
    rng, w = np.random.default_rng(seed), initial_weights(languages, seed)
    importance = 1 / np.sqrt(np.bincount(labels, minlength=languages).clip(1))[labels]
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for i in range(1, steps + 1):
        at = rng.integers(0, len(labels), BATCH)
        _, grads = loss_and_gradients(w, stretches[at], labels[at], importance[at])
        rate = 0.02 * min(1, 4 * (1 - (i - 1) / steps))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= rate * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8)
    return w


class Labeller:
    """Labels texts with trained weights, many stretches of bytes at a time."""

    def __init__(self, w: Weights):
        c, w = CELLS, {k: v.astype(np.float32) for k, v in w.items()}
        half = np.float32(0.5)  # sigmoid(x) = (1 + tanh(x / 2)) / 2
        part = lambda m, i, scale: np.ascontiguousarray(m[:, i * c : (i + 1) * c] * scale)
        self.sides = [[part(w[f"{kind}_{s}"], i, (half, half, half if kind == "rec" else 1)[i]) for kind in ("in", "rec") for i in range(3)] for s in "fb"]
        self.out = w["out_f"], w["out_b"], w["bias"]

    @staticmethod
    def _steps(side: list[np.ndarray], steps: np.ndarray):
        in_z, in_r, in_n, rec_z, rec_r, rec_n = side
        h = np.zeros((steps.shape[1], CELLS), np.float32)
        for x in steps:
            z = in_z[x]
            z += h @ rec_z
            np.tanh(z, out=z)
            r = in_r[x]
            r += h @ rec_r
            np.tanh(r, out=r)
            r += 1
            r *= h @ rec_n
            r += in_n[x]
            n = np.tanh(r, out=r)
            h = h - n
            z += 1
            z *= np.float32(0.5)
            h *= z
            h += n
            yield h

    def pooled(self, stretches: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sum of the language probabilities over the first ``lengths`` bytes of each row."""
        steps = np.ascontiguousarray(stretches.T)
        forward, back, bias = self.out
        total = np.zeros((len(stretches), len(bias)), np.float32)
        ahead = [h @ forward + bias for h in self._steps(self.sides[0], steps)]
        for t, h in zip(range(len(steps) - 1, -1, -1), self._steps(self.sides[1], steps[::-1]), strict=True):
            p = ahead[t]
            p += h @ back
            np.exp(np.minimum(p, 60, out=p), out=p)
            p *= ((lengths > t) / p.sum(axis=1))[:, None].astype(np.float32)
            total += p
        return total

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """Mean language probabilities over all bytes of each text; none may be empty."""
        counts = np.array([-(-len(t) // STRETCH) for t in texts])
        data = np.frombuffer(b"".join(t.ljust(n * STRETCH, b" ") for t, n in zip(texts, counts, strict=True)), np.uint8).reshape(-1, STRETCH)
        ends = np.cumsum(counts)
        lengths = np.full(len(data), STRETCH)
        lengths[ends - 1] = [len(t) - (n - 1) * STRETCH for t, n in zip(texts, counts, strict=True)]
        total = np.vstack([self.pooled(data[i : i + BLOCK], lengths[i : i + BLOCK]) for i in range(0, len(data), BLOCK)])
        return np.add.reduceat(total, ends - counts, axis=0) / np.array([len(t) for t in texts])[:, None]


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], Weights | None]:
    """Languages and weights learned from ``text`` and ``lang`` of ``docs``.

    Trains on at most ``rows`` stretches, two from each chosen document at places that its key
    decides. The languages share that number evenly, so rare ones are learned too; each has one
    document at least. Without labelled texts there are no languages.
    """
    usable = docs.filter("lang is not null and length(text) > 0").select("doc_id", "lang", "text")
    key = lambda seed: F.xxhash64("doc_id", F.lit(seed))
    place = lambda seed: F.pmod(key(seed), F.greatest(F.length("text") - STRETCH, F.lit(1))).cast("int") + 1
    cuts = F.array(*(F.substring(F.col("text"), place(i), F.lit(STRETCH)) for i in (1, 2)))
    usable = usable.withColumn("k", F.xxhash64("doc_id", "text"))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"), F.min("k").alias("low")).collect()
    if not sizes:
        return [], None
    languages = sorted(r.lang for r in sizes)
    share = max(1, rows // 2 // len(languages))
    # hashes are spread evenly, so a limit on them leaves about the share; the rest is cut here
    limits = {r.lang: max(r.low, (1 << 64) * min(r.n, share) // r.n - (1 << 63) - 1) for r in sizes}
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("lang")]
    some = sorted(usable.filter(F.col("k") <= limit).select("k", "lang", cuts.alias("cuts")).collect())
    taken = Counter()
    found = [r for r in some if not taken.update([r.lang]) and taken[r.lang] <= share]
    pairs = [(cut.encode(), languages.index(r.lang)) for r in found for cut in r.cuts]
    data = np.frombuffer(b"".join((t * (STRETCH // len(t) + 1))[:STRETCH] for t, _ in pairs), np.uint8).reshape(-1, STRETCH)
    return languages, fit(data, np.array([n for _, n in pairs]), len(languages))


def identified(docs: DataFrame, languages: list[str], weights: Weights | None) -> DataFrame:
    """``docs`` with ``language``: a struct of the likeliest language and its mean probability.

    Texts that are null or have no letter are ``und`` with a score of 0.
    """

    def label(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        at = [i for i, t in enumerate(values) if t and languages and LETTER.search(t)]
        names, scores = [UNKNOWN] * len(values), np.zeros(len(values))
        if at:
            p = Labeller(weights)([values[i].encode() for i in at])
            scores[at] = p.max(axis=1).clip(0, 1)
            for i, best in zip(at, p.argmax(axis=1), strict=True):
                names[i] = languages[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["name", "score"])

    return docs.withColumn("language", F.arrow_udf(label, "struct<name:string,score:double>")("text"))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the keys is held out from training."""
    docs = scan(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    found = identified(docs.select("doc_id", "text"), *train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"))
