"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

Graded documents give the vocabulary: the words whose document frequency differs
most between mild and severe grades, counted over all of them. The model is
P(grade > k) = sigmoid(w . x - threshold_k) with one weight per word shared by all
thresholds, and the thresholds in ascending order. A document's severity is its
expected grade, the sum of those probabilities.

Texts are read whole, as lower-case words. Null and empty texts have no features
and get the severity of a text without any known word. Grades that are null are
no labels; if fewer than two grades occur nothing can be learned and ``fit``
raises an error. Repeated rows are scored alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most words a model keeps, and most graded documents its weights are fitted on.
VOCABULARY = 1000
SAMPLE_ROWS = 20_000
LEAST_DOCS = 5
TOKEN_PATTERN = r"[^\s.,;:!?\"'()\[\]|#*$%&<>-]+"
TOKENS = re.compile(TOKEN_PATTERN)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


class SeverityModel:
    """Word weights and ordered thresholds."""

    def __init__(self, weights: dict[str, float], thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def fit(cls, graded: DataFrame, text: str = "text", grade: str = "grade", vocabulary: int = VOCABULARY,
            sample_rows: int = SAMPLE_ROWS, seed: int = 11) -> SeverityModel:
        """Learn from rows with a text and an integer grade from 0; weights come from about ``sample_rows`` of them."""
        rows = graded.filter(F.col(grade).isNotNull()).select(
            F.xxhash64(F.lit(seed), F.coalesce(text, F.lit(""))).alias("key"), F.col(grade).cast("int").alias("grade"),
            F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)).alias("words"))
        sizes = {r["grade"]: r["count"] for r in rows.groupBy("grade").count().collect()}
        if not sizes:
            return cls({}, np.array([np.inf]))
        if len(sizes) < 2:
            raise ValueError("severity needs graded documents of at least two grades")
        total, severe = sum(sizes.values()), sum(n for g, n in sizes.items() if g > min(sizes))
        seen = (rows.select("grade", F.explode("words").alias("word")).groupBy("word")
                .agg(F.sum((F.col("grade") > min(sizes)).cast("double")).alias("severe"),
                     F.count(F.lit(1)).cast("double").alias("n")).filter(F.col("n") >= LEAST_DOCS))
        gap = F.col("severe") - F.col("n") * (severe / total)
        spread = F.col("n") * (severe / total * (1 - severe / total))
        words = [r["word"] for r in seen.orderBy((gap * gap / spread).desc(), "word").limit(vocabulary).collect()]
        slot = F.pmod("key", F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample_rows / total))
        known = F.array_intersect("words", F.lit(words).cast("array<string>"))
        sample = rows.filter(slot).select("key", "grade", known.alias("known")).orderBy("key", "grade").collect()
        return cls(*fit_ordinal([(r["grade"], r["known"]) for r in sample], words, max(sizes)))

    def severity(self, text: str | None) -> float:
        return float(self.above(text).sum())

    def above(self, text: str | None) -> np.ndarray:
        """Probability of a grade above 0, 1, ... for one text."""
        found = set(TOKENS.findall(text.lower())) & self.weights.keys() if text else ()
        return sigmoid(sum(self.weights[w] for w in sorted(found)) - self.thresholds)


def fit_ordinal(rows: list[tuple[int, list[str]]], words: list[str], top: int, ridge: float = 2e-5,
                steps: int = 600) -> tuple[dict[str, float], np.ndarray]:
    """Maximum likelihood with a ridge penalty, by Adam; thresholds are a start and positive gaps."""
    index = {w: i for i, w in enumerate(words)}
    grade = np.array([g for g, _ in rows])
    doc = np.repeat(np.arange(len(rows)), [len(k) for _, k in rows])
    word = np.array([index[w] for _, known in rows for w in known], np.int64)
    weights, gaps = np.zeros(len(words)), np.zeros(top)
    state = [np.zeros(len(words) + top) for _ in range(2)]
    for step in range(1, steps + 1):
        spans = np.concatenate([gaps[:1], np.exp(gaps[1:])])
        thresholds = np.concatenate([[-np.inf], np.cumsum(spans), [np.inf]])
        score = np.bincount(doc, weights[word], len(rows))
        up = sigmoid(score - thresholds[grade])
        over = sigmoid(score - thresholds[grade + 1])
        chance = np.maximum(up - over, 1e-12)
        slope_up, slope_over = up * (1 - up) / chance, over * (1 - over) / chance
        by_score = (slope_over - slope_up) / len(rows)
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grade, slope_up / len(rows))
        np.add.at(by_threshold, grade + 1, -slope_over / len(rows))
        by_gap = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        by_gap = np.concatenate([by_gap[:1], by_gap[1:] * spans[1:]])
        slope = np.concatenate([np.bincount(word, by_score[doc], len(words)) + ridge * weights, by_gap])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope * slope
        move = 0.1 * state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, gaps = weights - move[: len(words)], gaps - move[len(words) :]
    spans = np.concatenate([gaps[:1], np.exp(gaps[1:])])
    return {w: float(weights[i]) for w, i in index.items()}, np.cumsum(spans)


def labelled_texts(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 11) -> DataFrame:
    """``docs`` joined with about ``sample_rows`` of ``labels`` at most, chosen by hash of ``doc_id``.

    The sample is small by construction, so it travels to the documents.
    """
    slot = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    chosen = labels.filter(slot < int(1_000_000 * min(1.0, sample_rows / max(1, labels.count()))))
    return docs.join(F.broadcast(chosen), "doc_id")


def with_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, plus ``severity`` (expected grade), ``grade`` (most likely) and ``toxic`` (above 0)."""
    added = ("severity", "grade", "toxic")
    others = [c for c in docs.columns if c != text and c not in added]
    schema = T.StructType([docs.schema[c] for c in others]).add("severity", "double").add("grade", "integer").add("toxic", "boolean")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.array([model.above(t.as_py()) for t in batch.column(text)]).reshape(batch.num_rows, -1)
            grades = -np.diff(above, axis=1, prepend=1.0, append=0.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(above.sum(axis=1)),
                 pa.array(grades.argmax(axis=1).astype(np.int32)), pa.array(above[:, 0] >= 0.5)], names=schema.names)

    return docs.select(*(F.col(f"`{c}`") for c in others), F.col(f"`{text}`")).mapInArrow(score, schema)
