"""Toxicity classifier that does not react to who is mentioned.

A plain classifier learns that texts naming a group are often toxic and then rejects neutral
mentions. Here every labelled text that names a group is repeated with the name swapped for
another, and training penalises any change of the score between the two, so the weight of a
text rests on its other words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import remainder, scan
from cartwheel.session import materialized

#: Names of groups of people; each is swapped for the others of its line.
IDENTITIES = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "atheists"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("frauen", "männer"),
    ("mujeres", "hombres"),
    ("femmes", "hommes"),
)

#: Labelled texts that train the model at most, and the words it weighs.
TRAINING_ROWS, FEATURES = 20_000, 512
#: Strengths of the penalties on large weights, shared by all texts, and on score changes under a swap.
RIDGE, COUNTERFACTUAL = 0.05, 5.0

#: Lower-cases ASCII letters and turns every other ASCII character into a space.
LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 128 else 32 for i in range(256))


def words_of(text: bytes | None) -> set[bytes]:
    """The distinct words of a UTF-8 text."""
    return set(text.translate(LETTERS).split()) if text else set()


def _words(texts: pa.Array) -> pa.Array:
    return pa.array([[w.decode(errors="replace") for w in words_of(t)] for t in texts.cast(pa.large_binary()).to_pylist()], pa.list_(pa.string()))


def labelled_words(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Distinct words and label of at most ``rows`` labelled documents, spread by key."""
    chosen = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.select("toxic", F.arrow_udf(_words, "array<string>")("text").alias("words"))


def telling_words(sample: DataFrame, features: int = FEATURES) -> list[str]:
    """Words whose share of texts differs most between the two labels, in standard errors."""
    n = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not n.toxic or n.toxic == n.n:
        return []
    seen = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    share = F.col("n") / n.n
    apart = F.abs(F.col("toxic") / n.toxic - (F.col("n") - F.col("toxic")) / (n.n - n.toxic))
    error = F.sqrt(share * (1 - share) * (1 / n.toxic + 1 / (n.n - n.toxic)) + F.lit(1e-12))
    return [r.word for r in seen.filter("n >= 3").orderBy(F.desc(apart / error), "word").limit(features).collect()]


def fit(x: np.ndarray, y: np.ndarray, swaps: np.ndarray, ridge: float = RIDGE, counterfactual: float = COUNTERFACTUAL) -> np.ndarray:
    """Weights of a logistic model, the last one constant, by Newton's method.

    ``x`` marks the words of each text and ``swaps`` holds the difference of each text that
    names a group to its counterpart; the penalty is the mean squared score change.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    swaps = np.hstack([swaps, np.zeros((len(swaps), 1))])
    still = np.eye(x.shape[1]) * ridge / len(x)
    still[-1, -1] = 1e-9
    still += 2 * counterfactual * swaps.T @ swaps / max(1, len(swaps))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + still, x.T @ (p - y) / len(x) + still @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Word weights learned from labelled documents; the constant has the key ``""``."""
    sample = materialized(labelled_words(docs, labels), "toxicity-sample")
    names = [n for line in IDENTITIES for n in line]
    vocabulary = list(dict.fromkeys([*telling_words(sample), *names]))
    at = {w: i for i, w in enumerate(vocabulary)}
    known = F.array(*map(F.lit, vocabulary))
    rows = sample.select("toxic", F.array_intersect("words", known).alias("words")).collect()
    if not rows:
        return {"": -2.0}
    x = np.zeros((len(rows), len(at)), np.float32)
    swaps = []
    for i, r in enumerate(rows):
        x[i, [at[w] for w in r.words]] = 1
        for line in IDENTITIES:
            for name in (n for n in line if n in r.words):
                for other in (n for n in line if n != name):
                    swap = np.zeros(len(at), np.float32)
                    swap[at[name]], swap[at[other]] = 1, -1
                    swaps.append(swap)
    changed = np.unique(np.array(swaps), axis=0, return_counts=True) if swaps else (np.zeros((0, len(at))), np.ones(0))
    weighted = changed[0] * np.sqrt(changed[1] * len(changed[1]) / max(1, changed[1].sum()))[:, None]
    w = fit(x, np.array([r.toxic for r in rows], float), weighted)
    return {"": float(w[-1])} | {v: float(w[i]) for v, i in at.items()}


def scored(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, from the whole text; a null text counts as empty."""
    base, known = weights[""], {w.encode(): x for w, x in weights.items() if w}

    def score(texts: pa.Array) -> pa.Array:
        total = [base + sum(known[w] for w in sorted(known.keys() & words_of(t.as_py()))) for t in texts.cast(pa.large_binary())]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(total, float), -500, 500))))

    return docs.withColumn("score", F.arrow_udf(score, "double")("text"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the keys is held out from training."""
    docs = scan(spark, data_dir, "documents").select("doc_id", "text")
    labels = scan(spark, data_dir, "labels").select("doc_id", "toxic")
    weights = train(docs, labels.filter(remainder("doc_id", 5) != 0))
    out = scored(docs, weights)
    return out.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
