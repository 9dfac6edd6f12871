"""A quality classifier: naive Bayes log-count ratios under a linear support vector machine."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsketch.llm.tables import map_rows

BUCKETS = 1 << 18


def ngrams(text: str | None) -> np.ndarray:
    """The buckets of the n-grams a text has: its bytes, its byte trigrams, and words said 2, 3 and 4 times in a row."""
    data = np.frombuffer(f" {text or ''} ".encode(), "u1").astype("u4")
    codes = [data, data[:-2] << 16 | data[1:-1] << 8 | data[2:] | 1 << 24]
    words = (text or "").split()
    again = bytes(map(eq, words, words[1:]))
    codes.append(np.array([2 << 24 | n for n in (1, 2, 3) if b"\1" * n in again], "u4"))
    return np.unique(np.concatenate(codes) * np.uint32(2654435761) >> np.uint32(14))


@dataclass
class QualityModel:
    """Bucket weights, the offset, and the line that turns a margin into log odds."""

    weights: np.ndarray
    offset: float
    slope: float
    intercept: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(max(len(found), 1)) + self.offset)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngrams(text)) + self.intercept, -30, 30))))


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float, rounds: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for a linear hinge-loss model over ratio-scaled indicators."""
    weights, offset, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    values = [(ratios[r] / np.sqrt(max(len(r), 1))).astype("f4") for r in rows]
    lengths = [float(v @ v) + 1 for v in values]
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + offset) - 1
            new = min(max(dual[i] - slope / lengths[i], 0.0), cost)
            step = (new - dual[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                offset += step
                dual[i] = new
    return weights * ratios, offset


def fit_odds(margins: np.ndarray, good: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """A logistic fit of the label on the margin, by Newton's method with a small ridge."""
    x, line = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (importance * (p - good)) + 1e-3 * line
        line = line - np.linalg.solve((x * (importance * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(line[0]), float(line[1])


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000, cost: float = 1.0, rounds: int = 10) -> QualityModel:
    """Learn from the ``quality`` of ``labels`` (1 good, 0 bad) and the texts of the same ``doc_id``.

    The log-count ratios count every labelled text.  The support vector
    machine is fitted on at most ``sample`` texts of each class, those with
    the smallest hashes of their ids.  Labels that are null or belong to no
    document are passed over.  With no labels of one class every text gets
    the same score: the share of good labels, or one half without any.
    """
    def count(source: Iterator[tuple]) -> Iterator[tuple]:
        counts = {0: np.zeros(BUCKETS, "i8"), 1: np.zeros(BUCKETS, "i8")}
        for quality, text in source:
            counts[quality][ngrams(text)] += 1
        for quality, n in counts.items():
            yield from ((quality, int(b), int(n[b])) for b in np.flatnonzero(n))

    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    # Labels grow with the corpus: a merge join at every size.
    texts = docs.select("doc_id", "text").join(known.hint("merge"), "doc_id")
    counted = map_rows(texts.select("quality", "text"), count, "quality int, bucket int, n long", batch=50000)
    counted = counted.groupBy("quality", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.ones((2, BUCKETS))
    table[counted.quality, counted.bucket] += counted.n
    ratios = np.log(table[1] / table[1].sum()) - np.log(table[0] / table[0].sum())

    few = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    chosen = docs.select("doc_id", "text").join(few[0].unionByName(few[1]), "doc_id")
    features = map_rows(chosen.select("doc_id", "quality", "text"),
                        lambda source: ((i, q, ngrams(t)) for i, q, t in source), "doc_id long, quality int, found array<int>", batch=500)
    rows = sorted(features.collect(), key=lambda r: (r.doc_id, r.quality, len(r.found)))
    sizes = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    good = np.array([r.quality for r in rows], "f8")
    if len(set(good)) < 2:
        share = float(good.mean()) if len(good) else 0.5
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    found = [np.array(r.found, "i4") for r in rows]
    weights, offset = fit_hinge(found, 2 * good - 1, ratios, cost, rounds)
    model = QualityModel(weights.astype("f4"), offset, 1.0, 0.0)
    importance = np.where(good == 1, sizes[1] / good.sum(), sizes[0] / (len(good) - good.sum()))
    model.slope, model.intercept = fit_odds(np.array([model.margin(f) for f in found]), good, importance / importance.mean())
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every row: how likely its text is good.  A null text is scored as the empty one."""
    return map_rows(docs.select("doc_id", "text"), lambda source: ((i, model.score(t)) for i, t in source),
                    "doc_id long, score double", batch=5000)
