"""Language of whole texts from averaged embeddings of hashed subwords.

Subwords are the runs of two, three and four bytes of a text, hashed into a
fixed number of rows. A text is the mean of their embeddings, and a linear
softmax turns it into probabilities. Both layers are trained by stochastic
gradient descent in numpy on a bounded sample of labelled texts. Part of that
sample calibrates the probabilities and two limits below which a prediction is
rejected: on its probability, and on the share of the text's runs of four bytes
that are known from the predicted language. The second one catches texts in
languages that were not taught; it is set between the shares of texts in
their own language and in the best of the other languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecs.llm.samples import labelled_sample
from sparkrecs.llm.words import text_blocks, text_bytes

SAMPLE_ROWS = 4_000
BUCKET_BITS = 16
SIZE = 16
EPOCHS = 4
RATE = 0.5
UNKNOWN = "und"


def subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the run of 2, 3 and 4 bytes that starts at each byte; A to Z count as a to z."""
    lower = np.arange(256, dtype=np.uint32)
    lower[65:91] += 32
    key = np.append(lower[data], np.zeros(3, np.uint32))
    run = key[: len(data)].copy()
    for n in (1, 2, 3):
        run = (run << np.uint32(8)) | key[n : len(data) + n]
        yield (((run + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Score of each bucket for each language (embedding times output layer), bias and calibration."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    known: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0
    least_known: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row of probabilities for each text of a block."""
        data, at = text_bytes(texts)
        sums, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for n, found in enumerate(subwords(data), start=2):
            ends = np.maximum(at[1:] - n + 1, at[:-1])  # the last bytes of a text start no run
            for k in range(len(self.languages)):
                total = np.concatenate([[0.0], np.cumsum(self.weights[found, k], dtype=np.float64)])
                sums[:, k] += total[ends] - total[at[:-1]]
            count += ends - at[:-1]
        return _softmax((sums / np.maximum(count, 1)[:, None] + self.bias) * self.sharpness)

    def known_share(self, texts: pa.Array, language: np.ndarray) -> np.ndarray:
        """Share of the runs of four bytes of each text that are known from its ``language``."""
        data, at = text_bytes(texts)
        *_, runs = subwords(data)
        total = np.concatenate([[0], np.cumsum(self.known[np.repeat(language, np.diff(at)), runs])])
        ends = np.maximum(at[1:] - 3, at[:-1])
        return _smooth(total[ends] - total[at[:-1]], ends - at[:-1])


def _smooth(known: np.ndarray, all_runs: np.ndarray) -> np.ndarray:
    """Share of known runs, near 1 for texts too short to tell."""
    return (known + 5) / (all_runs + 5)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _subword_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, texts in text_blocks(batch.column("text")):
            ids, counts, runs = [], [], []
            for text in texts:
                data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_py()) else np.zeros(0, np.uint8)
                found = [f[: max(0, len(data) - n)] for n, f in enumerate(subwords(data), start=1)]
                some, many = np.unique(np.concatenate(found), return_counts=True)
                ids.append(some.astype(np.uint16).tobytes())
                counts.append(np.minimum(many, 65535).astype(np.uint16).tobytes())
                runs.append(np.minimum(np.bincount(found[2], minlength=1 << BUCKET_BITS)[some], 65535).astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(row, end - row), *(pa.array(x, pa.binary()) for x in (ids, counts, runs))],
                ["label", "ids", "counts", "runs"],
            )


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 1) -> LanguageModel:
    """Learn from about ``sample_rows`` texts with a non-null lang, as many of each language as there are.

    The driver gets only the subword counts of the sampled texts, at most one
    number for each bucket and text.
    """
    labelled = docs.select(F.col("doc_id"), F.col("lang").alias("label"), "text").where("lang is not null and text is not null")
    chosen = labelled_sample(labelled.select("doc_id", "label", "text"), sample_rows, even=True)
    found = chosen.select("label", "text").mapInArrow(_subword_counts, "label string, ids binary, counts binary, runs binary")
    rows = [(label.as_py(), *(np.frombuffer(x.as_buffer(), np.uint16) for x in numbers))
            for label, *numbers in zip(*found.toArrow().columns)]
    languages = sorted({r[0] for r in rows}) or [UNKNOWN]
    rows = [(languages.index(label), ids.astype(np.int64), counts / counts.sum(), runs) for label, ids, counts, runs in rows if len(ids)]
    rng = np.random.default_rng(seed)
    rows.sort(key=lambda r: (r[0], len(r[1]), r[1].sum()))
    rows = [rows[i] for i in rng.permutation(len(rows))]
    held, rows = rows[: len(rows) // 5], rows[len(rows) // 5 :]
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, SIZE)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (SIZE, len(languages))), np.zeros(len(languages))
    steps = EPOCHS * len(rows)
    for step in range(steps):
        label, ids, share, _ = rows[step % len(rows)]
        rate = RATE * (1 - step / steps)
        mean = share @ embedding[ids]
        slope = _softmax(mean @ output + bias)
        slope[label] -= 1
        back = output @ slope
        output -= rate * np.outer(mean, slope)
        bias -= rate * 0.1 * slope
        embedding[ids] -= (rate * 10 * share[:, None] * back).astype(np.float32)
    texts_with = np.zeros((len(languages), 1 << BUCKET_BITS), np.int32)
    for label, ids, _, runs in rows:
        texts_with[label, ids[runs > 0]] += 1
    model = LanguageModel(languages, (embedding @ output).astype(np.float32), bias, texts_with > 1)
    if held:
        logits = np.array([share @ model.weights[ids] for _, ids, share, _ in held]) + bias
        labels = np.array([label for label, *_ in held])
        loss = lambda t: -np.log(_softmax(logits * t)[np.arange(len(labels)), labels] + 1e-12).mean()
        model.sharpness = float(min(np.geomspace(0.1, 10, 41), key=loss))
        chances = _softmax(logits * model.sharpness)
        order = np.argsort(chances.max(1))
        # Reject below the highest score under which at least half of the predictions are wrong.
        right = np.cumsum((chances.argmax(1) == labels)[order]) / np.arange(1, len(order) + 1)
        wrong = np.flatnonzero(right <= 0.5)
        model.least = float(min(0.5, chances.max(1)[order][wrong[-1]] + 1e-9)) if len(wrong) else 0.0
        shares = np.array([_smooth(model.known[:, ids] @ runs.astype(np.float64), runs.sum()) for _, ids, _, runs in held])
        own = np.quantile(shares[np.arange(len(labels)), labels], 0.005)
        shares[np.arange(len(labels)), labels] = 0
        model.least_known = float(min(own, (own + np.quantile(shares.max(1), 0.95)) / 2))
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and rejected to the columns of ``docs``, replacing columns of those names.

    score is the probability of lang_pred. A text that is null or has no letter
    gets ``und`` and score 0 and is rejected, as is a prediction below one of the
    model's limits. All rows are returned; only text is read. An empty table
    gives no rows.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "rejected": F.lit(True)}).schema
    for field in schema.fields:
        field.nullable = True

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*shared.value.languages, UNKNOWN])
        for batch in batches:
            for row, end, texts in text_blocks(batch.column("text")):
                chances = shared.value.probabilities(texts)
                best, score = chances.argmax(1), chances.max(1)
                blank = ~pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                best[blank], score[blank] = len(languages) - 1, 0.0
                share = shared.value.known_share(texts, np.minimum(best, len(languages) - 2))
                rejected = blank | (score < shared.value.least) | (share < shared.value.least_known)
                columns = [c.slice(row, end - row) for c in batch.columns]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(languages[best].tolist(), pa.string()), pa.array(score), pa.array(rejected)], schema.names
                )

    return docs.mapInArrow(predict, schema)
