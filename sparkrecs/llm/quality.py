"""Text quality from a factorisation machine over words, structure and sizes.

The features of a text are its hashed words, statistics of its structure and
its sizes, the latter two cut into steps. The machine gives every feature a
weight and a short vector; the product of two vectors is the weight of the
pair. The sum over all pairs is half of the squared sum of the vectors less the
sum of their squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecs.llm.components import checked_side
from sparkrecs.llm.samples import labelled_sample
from sparkrecs.llm.words import text_blocks, text_bytes, word_hashes
from sparkrecs.session import materialize

SAMPLE_ROWS = 6_000
WORD_BUCKETS = 1 << 14
STEPS = 16
STATISTICS = 10
FEATURES = WORD_BUCKETS + STATISTICS * STEPS
RANK = 8
EPOCHS = 8
RATE = 0.05


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and values of each text of a block; each kind of feature has length one."""
    data, at = text_bytes(texts)
    words, first = word_hashes(texts)
    kinds = np.zeros((256, 5))
    kinds[65:91, 0] = 1  # capitals
    kinds[48:58, 1] = 1  # digits
    kinds[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], 2] = 1  # signs
    kinds[10, 3] = 1  # lines
    kinds[[33, 46, 63], 4] = 1  # sentence ends
    sums = [np.concatenate([[0], np.cumsum(k[data])]) for k in kinds.T]
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        start, end = at[i], at[i + 1]
        size, own = max(1, end - start), words[a:b]
        n = max(1, len(own))
        capitals, digits, signs, lines, ends = (s[end] - s[start] for s in sums)
        buckets, counts = np.unique(own & np.uint64(WORD_BUCKETS - 1), return_counts=True)
        repeats = np.count_nonzero(own[1:] == own[:-1]) if len(own) else 0
        statistics = np.array([
            np.log1p(size) / 12, np.log1p(len(own)) / 10, size / n / 20, len(buckets) / n, 8 * capitals / size, 8 * digits / size,
            4 * signs / size, 20 * lines / n, 4 * ends / n, 2 * repeats / n,
        ])
        steps = np.minimum((statistics * STEPS).astype(np.int64), STEPS - 1) + WORD_BUCKETS + STEPS * np.arange(STATISTICS)
        share = np.sqrt(counts) / max(1.0, np.sqrt(counts.sum()))
        yield np.concatenate([buckets.astype(np.int64), steps]), np.concatenate([share, np.full(STATISTICS, STATISTICS**-0.5)])


@dataclass
class FactorisationMachine:
    """Bias, weight of each feature, and vector of each feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logit(self, ids: np.ndarray, values: np.ndarray) -> float:
        own = values[:, None] * self.vectors[ids]
        total = own.sum(0)
        return float(self.bias + values @ self.weights[ids] + (total @ total - (own * own).sum()) / 2)


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 1) -> FactorisationMachine:
    """Train by stochastic gradient descent with a step size for each feature."""
    rng = np.random.default_rng(seed)
    mean = min(max(np.mean([r[0] for r in rows] or [0.5]), 0.01), 0.99)
    m = FactorisationMachine(float(np.log(mean / (1 - mean))), np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, RANK)))
    seen_w, seen_v = np.full(FEATURES, 1e-3), np.full((FEATURES, RANK), 1e-3)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            label, ids, values = rows[i]
            own = values[:, None] * m.vectors[ids]
            total = own.sum(0)
            slope = 1 / (1 + np.exp(-np.clip(m.logit(ids, values), -30, 30))) - label
            by_weight = slope * values + 1e-5 * m.weights[ids]
            by_vector = slope * values[:, None] * (total - own) + 1e-4 * m.vectors[ids]
            seen_w[ids] += by_weight**2
            seen_v[ids] += by_vector**2
            m.weights[ids] -= RATE * by_weight / np.sqrt(seen_w[ids])
            m.vectors[ids] -= RATE * by_vector / np.sqrt(seen_v[ids])
            m.bias -= 0.01 * slope
    return m


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Learn from about ``sample_rows`` labelled texts; ``labels`` needs doc_id and label (0 or 1).

    Null labels and texts are left out. The driver gets the features of the
    sampled texts only, at most one number for each feature and text.
    """
    chosen = materialize(labelled_sample(labels.where("label is not null and doc_id is not null"), sample_rows).dropDuplicates(["doc_id"]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_blocks(batch.column("text")):
                found = list(features(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), batch.column("label").slice(row, end - row),
                     pa.array([i.astype(np.int32).tobytes() for i, _ in found], pa.binary()),
                     pa.array([v.astype(np.float32).tobytes() for _, v in found], pa.binary())],
                    ["doc_id", "label", "ids", "shares"],
                )

    texts = docs.select("doc_id", "text").where("text is not null").join(checked_side(chosen), "doc_id")
    rows = texts.select("doc_id", F.col("label").cast("int").alias("label"), "text")
    rows = rows.mapInArrow(describe, "doc_id long, label int, ids binary, shares binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.ids))
    return fit([(r.label, np.frombuffer(r.ids, np.int32).astype(np.int64), np.frombuffer(r.shares, np.float32).astype(float)) for r in rows])


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Score every text: (doc_id, score), the probability that its label is 1.

    ``docs`` needs doc_id and text; other columns are ignored. A null text
    counts as empty, and an empty text is scored by its sizes. Repeated rows get
    equal scores, and a null doc_id passes through. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_blocks(batch.column("text")):
                logits = np.array([shared.value.logit(*f) for f in features(texts)])
                scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
