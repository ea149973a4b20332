"""Severity of toxic language by cumulative-link ordinal regression on sparse word features.

One weight for each hashed word is shared by all severity grades; ordered thresholds on the weighted sum separate the grades.
A document's score is its expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.texts import table, utf8

GRADES = 4
WORD_BITS = 18
#: Labelled documents used for training at most, chosen by a hash of their id.
TRAINING_DOCS = 8000

#: ASCII letters in lower case; other ASCII signs part words.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def word_ids(text: bytes) -> np.ndarray:
    """Hashes of the distinct words of a whole text."""
    words = set(text.translate(_LETTERS).split())
    return np.unique(np.fromiter(map(crc32, words), np.int64, len(words)) & ((1 << WORD_BITS) - 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Word weights, the thresholds between grades, and the expected grade from which a text counts as toxic."""

    weights: np.ndarray
    thresholds: np.ndarray
    toxic_from: float = 0.5

    def chances(self, ids: np.ndarray) -> np.ndarray:
        """The chance that the grade is at least 1, 2, ..."""
        return _sigmoid(self.weights[ids].sum() - self.thresholds)


def fit_severity(docs: list[np.ndarray], grades: np.ndarray, rounds: int = 300, sparsity: float = 2.0) -> SeverityModel:
    """Maximum likelihood of the cumulative logit model, with an L1 penalty that leaves most words without weight."""
    lengths = np.array([len(ids) for ids in docs])
    ids, row = np.concatenate([*docs, np.empty(0, np.int64)]), np.repeat(np.arange(len(docs)), lengths)
    known, ids = np.unique(ids, return_inverse=True)
    levels = int(grades.max(initial=0))
    above = np.array([max(1, (grades >= k).sum()) for k in range(1, levels + 1)])
    cuts = np.log(len(grades) / above)  # the grades' shares, without any word
    weights, w_sum, c_sum = np.zeros(len(known)), np.full(len(known), 1e-6), np.full(levels, 1e-6)
    for _ in range(rounds if levels else 0):
        total = np.bincount(row, weights[ids], len(docs))
        bounds = np.concatenate([[-np.inf], cuts, [np.inf]])
        low, high = _sigmoid(bounds[grades] - total), _sigmoid(bounds[grades + 1] - total)
        chance = np.maximum(high - low, 1e-9)
        g = np.bincount(ids, (1 - high - low)[row] * -1.0, len(known)) * -1.0
        g_high, g_low = -high * (1 - high) / chance, low * (1 - low) / chance
        g_cuts = np.array([g_high[grades == k].sum() + g_low[grades == k + 1].sum() for k in range(levels)])
        w_sum += g**2
        c_sum += g_cuts**2
        step = 0.3 / np.sqrt(w_sum)
        moved = weights + step * -g
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        cuts = np.sort(cuts - 0.3 / np.sqrt(c_sum) * g_cuts)
    full = np.zeros(1 << WORD_BITS, np.float32)
    full[known] = weights
    return SeverityModel(full, cuts)


def severity_grades(docs: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades for documents that are only labelled toxic or not.

    Clean is 0. A toxic text's grade grows with how many of its distinct words are much more frequent in toxic texts: up to two
    give 1, up to four 2, more 3.
    """
    size = 1 << WORD_BITS
    in_toxic, in_clean = (np.bincount(np.concatenate([*(d for d, t in zip(docs, toxic, strict=True) if t == label), np.empty(0, np.int64)]),
                                      minlength=size) for label in (1, 0))
    rates = (in_toxic + 0.5) / (toxic.sum() + 1), (in_clean + 0.5) / ((1 - toxic).sum() + 1)
    strong = (rates[0] > 10 * rates[1]) & (in_toxic >= max(3, 0.02 * toxic.sum()))
    marked = np.array([strong[ids].sum() for ids in docs], int)
    return np.where(toxic == 1, 1 + (marked > 2) + (marked > 4), 0)


def train_severity(docs: DataFrame, labels: DataFrame, n: int = TRAINING_DOCS) -> SeverityModel:
    """A severity model from ``labels`` (doc_id, toxic) of ``docs``, at most ``n`` documents.

    Two thirds fit the weights; the rest sets the expected grade from which a text counts as toxic. A document labelled twice is
    toxic if any label says so. Without labels every text has severity 0.
    """

    @F.arrow_udf("array<int>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([word_ids(t) for t in utf8(batch)], pa.list_(pa.int32()))

    known = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    one_each = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("ids", hashed(F.col("text")))
    rows = one_each.groupBy("doc_id").agg(F.min(F.struct("ids", "toxic")).alias("row")).select("doc_id", "row.*").orderBy("doc_id").toArrow()
    if not rows.num_rows:
        return SeverityModel(np.zeros(1 << WORD_BITS, np.float32), np.full(GRADES - 1, 40.0))
    ids = [np.asarray(x, np.int64) for x in rows.column("ids").to_pylist()]
    toxic = rows.column("toxic").to_numpy().astype(int)
    held = np.arange(len(ids)) % 3 == 0
    fit = [x for x, h in zip(ids, held, strict=True) if not h]
    model = fit_severity(fit, severity_grades(fit, toxic[~held]))
    scores = np.array([model.chances(x).sum() for x, h in zip(ids, held, strict=True) if h])
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(toxic[held][order])
    f1 = 2 * right / (np.arange(1, len(order) + 1) + max(1, toxic[held].sum()))
    best = int(np.argmax(f1))
    following = scores[order][best + 1] if best + 1 < len(order) else 0.0
    model.toxic_from = float((scores[order][best] + following) / 2)
    return model


def with_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``severity`` (expected grade from 0), ``grade`` (the largest that is more likely reached than not) and ``toxic``.

    A NULL or empty text has no words, so its severity is the model's lowest base rate and it is never toxic.
    """
    kind = pa.struct([("severity", pa.float64()), ("grade", pa.int32()), ("toxic", pa.bool_())])

    @F.arrow_udf("struct<severity:double,grade:int,toxic:boolean>")
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for t in utf8(batch):
                ids = word_ids(t)
                chances = model.chances(ids)
                severity = float(chances.sum())
                rows.append({"severity": severity, "grade": int((chances > 0.5).sum()), "toxic": bool(len(ids)) and severity >= model.toxic_from})
            yield pa.array(rows, kind)

    rest = [c for c in docs.columns if c not in ("severity", "grade", "toxic")]
    return docs.withColumn("_graded", grade.asNondeterministic()(F.col(text))).select(*rest, "_graded.*")


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected toxicity grade of every document, by a model trained on the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return with_severity(docs, train_severity(docs, table(spark, root, "labels"))).select("doc_id", "severity", "grade", "toxic")
