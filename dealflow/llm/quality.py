"""Text quality by positive-unlabelled learning.

Trusted good texts and unlabelled ones train a logistic model. The unlabelled
texts mix good and bad; with an estimate of the share of good ones, the risk on
bad texts is what remains of the unlabelled risk. That remainder is kept from
falling below zero, which would mean that the model has learned single texts
by heart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from dealflow.llm.labels import held_out
from dealflow.llm.sampling import hashed_sample

# Classes of UTF-8 bytes: lower-case and non-ASCII letters, upper case, digits,
# white space, ends of sentences and clauses, quotes and brackets, other signs.
_CLASSES = np.full(256, 6, np.int64)
for _class, _bytes in enumerate([[*range(97, 123), *range(128, 256)], range(65, 91), range(48, 58), [32, *range(9, 14)], b".,;:", b"'\"()-"]):
    _CLASSES[list(_bytes)] = _class


def text_features(text: str | None) -> np.ndarray:
    """How often which class of character follows which, and how much repeats.
    An empty text has zeros."""
    content = (text or "").encode()
    words = content.split()
    out = np.zeros(54)
    if not words:
        return out
    pairs = np.zeros(49)
    for i in range(0, len(content), 1 << 20):
        kinds = _CLASSES[np.frombuffer(content[i:i + (1 << 20) + 1], np.uint8)]
        pairs += np.bincount(kinds[:-1] * 7 + kinds[1:], minlength=49)
    out[:49] = np.sqrt(pairs / max(1, pairs.sum()))
    lines = [line for line in content.split(b"\n") if line]
    out[49:] = [
        np.log1p(len(words)) / 10,
        len(set(words)) / len(words),
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        len(set(lines)) / max(1, len(lines)),
        min(len(content) / len(words), 50) / 50,
    ]
    return out


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        g = (features - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(g, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 1500,
                            rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk estimate with logistic loss.

    risk = prior * E_p[loss(g)] + max(0, E_u[loss(-g)] - prior * E_p[loss(-g)])

    While the second term is below zero, steps go against it instead."""
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = ((np.column_stack([(x - mean) / scale, np.ones(len(x))])) for x in (positive, unlabelled))
    w = np.zeros(p.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        gp, gu = np.clip(p @ w, -30, 30), np.clip(u @ w, -30, 30)
        sp, su = 1 / (1 + np.exp(-gp)), 1 / (1 + np.exp(-gu))
        bad_risk = np.log1p(np.exp(gu)).mean() - prior * np.log1p(np.exp(gp)).mean()
        bad_slope = su @ u / len(u) - prior * (sp @ p) / len(p)
        slope = prior * ((sp - 1) @ p) / len(p) + bad_slope if bad_risk >= 0 else -bad_slope
        slope[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


@F.arrow_udf(ArrayType(DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> QualityModel | None:
    """Learn from about ``sample`` documents labelled 1 and as many without a
    label, chosen by a hash of their id. The labels also give the prior: the
    share of 1 among them. A document with several labels counts once as each.
    None if either kind is missing."""
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    good, all_ = known.agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    kind = F.when(F.col("quality").isNull(), 1).when(F.col("quality") == 1, 0)
    marked = docs.select("doc_id").join(known, "doc_id", "left").select("doc_id", kind.alias("kind")).distinct()
    # Little more than twice the sample, so it can be broadcast.
    chosen = hashed_sample(marked, sample, F.xxhash64("doc_id"), "kind")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("kind", _features("text").alias("x"))
    found = rows.toArrow()
    kind, x = np.asarray(found["kind"]), np.array(found["x"].to_pylist())
    if not (kind == 0).any() or not (kind == 1).any():
        return None
    return fit_positive_unlabelled(x[kind == 0], x[kind == 1], min(good / all_, 0.99))


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text"):
    """``docs`` with ``score`` from 0 to 1, from the whole text alone. Null and
    empty texts get the score of no features; without a model all get 0.5. A
    column named score is replaced."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model is None or not len(texts):
            return pa.array([0.5] * len(texts), pa.float64())
        return pa.array(model.score(np.array([text_features(t.as_py()) for t in texts])))

    return docs.withColumn("score", score(text_col))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = learn_quality(docs.where(~held_out()), labels.where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
