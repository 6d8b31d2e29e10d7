"""Probabilities of texts from a log-bilinear language model and from word counts.

Each of several thousand frequent words has two vectors, one as context and one
as the word that follows; so has the end of a text. The product of the two is
the score of a word after its context, which is the nearest earlier word of
the text that has vectors, or the start of the text. Rarer words share vectors
by their first three bytes; within such a group a word's probability comes from
its count.

All words of all training texts count. Their pairs of context and word are added
up in a table of fixed size, on which one task trains the vectors in numpy by
noise-contrastive estimation. Batched matrix products give the sum over all words
that normalises each context, so a token of a text costs one product of two vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecs.llm.words import mix, text_blocks, text_bytes, word_hashes, word_spans
from sparkrecs.session import materialize

VECTORS = 8192
SHARED = 1024  # vector 0 is the end of a text, those below this number belong to groups of rare words
SLICE = 128  # contexts whose counts travel together
SIZE = 32
NOISE = 20
PASSES = 25
BATCHES = 4
HELD_TOKENS = 4_000_000
KNOWN_WORDS = 300_000


class Vectors(NamedTuple):
    """A trained model: a vector for each context, a vector and a last value for each word, log sums for each context."""

    context: np.ndarray
    word: np.ndarray
    total: np.ndarray

    def log_chances(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Log10 probability of each word after its context."""
        found = np.empty(len(words))
        for i in range(0, len(words), 1 << 16):
            c, w = contexts[i : i + (1 << 16)], self.word[words[i : i + (1 << 16)]]
            found[i : i + len(c)] = np.einsum("ij,ij->i", self.context[c], w[:, :SIZE]) + w[:, SIZE] - self.total[c]
        return found / np.log(10)


def word_buckets(texts: pa.Array) -> np.ndarray:
    """Group of every word of a block, were it a rare one: from its first three bytes."""
    data, at = text_bytes(texts)
    starts, first = word_spans(data, at)
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    lower[[32, 9, 10, 11, 12, 13]] = 0
    ends = np.repeat(at[1:], np.diff(first))  # the next text may follow without a space
    key = lower[data[starts]]
    inside = np.ones(len(starts), bool)
    for i in (1, 2):
        inside &= starts + i < ends
        byte = lower[data[np.where(inside, starts + i, 0)]]
        inside &= byte > 0
        key = key * np.uint64(256) + np.where(inside, byte, np.uint64(0))
    return (mix(key) % np.uint64(SHARED - 1)).astype(np.int64) + 1


def word_pairs(texts: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For a block: context and vector of each token, with an end after each text; first token of each text; words.

    ``frequent`` holds the sorted hashes of the words that have vectors of their own.
    """
    words, first = word_hashes(texts)
    vectors = word_buckets(texts) if len(words) else np.zeros(0, np.int64)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        vectors = np.where(frequent[place] == words, place + SHARED, vectors)
    starts = first + np.arange(len(first))
    tokens = np.zeros(len(words) + len(texts) + 1, np.int64)  # an end stands before the first text, too
    tokens[1 + np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(first))] = vectors
    nearest = np.maximum.accumulate(np.where((tokens == 0) | (tokens >= SHARED), np.arange(len(tokens)), 0))
    return tokens[nearest[:-1]], tokens[1:], starts, words


def count_pairs(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Counts of all pairs of context and word over all texts: (slice, counts), with SLICE contexts in each row.

    Tasks send the pairs that they found, so what is shuffled follows the texts;
    a slice is added up as they stream in and never outgrows its fixed size.
    """
    known = docs.sparkSession.sparkContext.broadcast(frequent)
    cells = SLICE * VECTORS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def merged() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(0, VECTORS * VECTORS + 1, cells))
            parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([k for k, _, _ in parts], pa.int32()),
                 pa.array([(pairs[a:b] - k * cells).astype(np.uint32).tobytes() for k, a, b in parts], pa.binary()),
                 pa.array([counts[a:b].astype(np.uint32).tobytes() for _, a, b in parts], pa.binary())], ["slice", "pairs", "counts"])

        for batch in batches:
            for _, _, texts in text_blocks(batch.column("text")):
                contexts, words, _, _ = word_pairs(texts, known.value)
                held.append(contexts * VECTORS + words)
                if sum(map(len, held)) > HELD_TOKENS:
                    yield merged()
        if held:
            yield merged()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, pairs, counts in zip(batch.column("slice").to_pylist(), batch.column("pairs"), batch.column("counts")):
                table = total.setdefault(k, np.zeros(cells))
                table[np.frombuffer(pairs.as_buffer(), np.uint32)] += np.frombuffer(counts.as_buffer(), np.uint32)
        for k, table in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([table.astype(np.float32).tobytes()], pa.binary())], ["slice", "counts"])

    found = docs.select("text").mapInArrow(count, "slice int, pairs binary, counts binary")
    return found.repartition(VECTORS // SLICE, "slice").mapInArrow(add, "slice int, counts binary")


def train_vectors(slices: dict[int, np.ndarray], seed: int = 1) -> Vectors:
    """Learn vectors from counts of pairs: for each slice, a table of its contexts by all words.

    The loss is that of telling each observed word from NOISE words drawn by
    frequency, in expectation over the draws.
    """
    seen = sum((s.sum(0, dtype=np.float64) for s in slices.values()), np.zeros(VECTORS))
    every = max(seen.sum(), 1.0)
    noise = ((seen + 0.5) / (seen + 0.5).sum()).astype(np.float32)
    shift = np.log(NOISE * noise)
    rng = np.random.default_rng(seed)
    context = rng.normal(0, 0.1, (VECTORS, SIZE)).astype(np.float32)
    word = np.column_stack([rng.normal(0, 0.1, (VECTORS, SIZE)), np.log(noise)]).astype(np.float32)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (context, word)]
    drawn = {k: NOISE * s.sum(1, keepdims=True) for k, s in slices.items()}
    batches = [b for b in (sorted(slices)[i::BATCHES] for i in range(BATCHES)) if b]
    steps = PASSES * len(batches)
    for step in range(steps):
        slopes = np.zeros_like(context), np.zeros_like(word)
        batch = batches[step % len(batches)]
        for k in batch:
            rows = slice(k * SLICE, (k + 1) * SLICE)
            around = np.column_stack([context[rows], np.ones(SLICE, np.float32)])
            chance = 1 / (1 + np.exp(np.clip(shift - around @ word.T, -30, 30)))
            slope = (drawn[k] * noise + slices[k]) * chance - slices[k]
            slopes[0][rows] = slope @ word[:, :SIZE] / every
            slopes[1][:] += slope.T @ around / every
        own = np.concatenate([np.arange(k * SLICE, (k + 1) * SLICE) for k in batch])
        for w, (m, v), g, rows, turn in zip((context, word), moments, slopes, (own, slice(None)), (step // len(batches) + 1, step + 1)):
            m[rows] += 0.1 * (g[rows] - m[rows])
            v[rows] += 0.01 * (g[rows] ** 2 - v[rows])
            w[rows] -= 0.1 * (1 - step / steps) * (m[rows] / (1 - 0.9**turn)) / (np.sqrt(v[rows] / (1 - 0.99**turn)) + 1e-9)
    total = np.empty(VECTORS)
    for i in range(0, VECTORS, SLICE):
        scores = context[i : i + SLICE] @ word[:, :SIZE].T + word[:, SIZE]
        most = scores.max(1)
        total[i : i + SLICE] = most + np.log(np.exp(scores - most[:, None]).sum(1, dtype=np.float64))
    return Vectors(context, word, total)


def fit_vectors(pairs: DataFrame) -> Vectors:
    """Train on the table of ``count_pairs`` in one task, whose work and memory are the same for every corpus."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = {}
        for batch in batches:
            for k, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                slices[k] = np.frombuffer(counts.as_buffer(), np.float32).reshape(SLICE, VECTORS)
        model = train_vectors(slices)
        yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in model], list(Vectors._fields))

    row = pairs.repartition(1).mapInArrow(fit, "context binary, word binary, total binary").first()
    if row is None:
        return train_vectors({})
    return Vectors(np.frombuffer(row.context, np.float32).reshape(VECTORS, SIZE), np.frombuffer(row.word, np.float32).reshape(VECTORS, SIZE + 1),
                   np.frombuffer(row.total))


def count_words(docs: DataFrame) -> DataFrame:
    """Count of every word over all texts: (word, bucket, n), without the ends of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            words, buckets = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*held)) or [[], []]))
            found, at, counts = np.unique(words.astype(np.uint64), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(buckets[at].astype(np.int32), pa.int32()), pa.array(counts)], ["word", "bucket", "n"]
            )

        for batch in batches:
            for _, _, texts in text_blocks(batch.column("text")):
                words, _ = word_hashes(texts)
                held.append((words, word_buckets(texts) if len(words) else np.zeros(0, np.int64)))
                if sum(len(w) for w, _ in held) > 4_000_000:
                    yield merged()
                    held.clear()
        yield merged()

    return docs.select("text").mapInArrow(count, "word long, bucket int, n long").groupBy("word", "bucket").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text by models of all ``training`` texts.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score) with one
    row per row of ``docs``, which needs doc_id and text. The words of a text and
    one end are its tokens. base_score adds up log10((c + 1) / (N + V + 1)) over
    them, where c is the token's count in training, N that of all tokens and V
    that of distinct ones; n_known counts the tokens with c > 0. score is the log10
    probability of the text by the language model. A null text is an empty one
    and has its end only. Repeated rows get equal scores, and a null doc_id
    passes through. Without training texts all counts are 0.

    The most frequent words are sent to every task, up to a fixed number; the
    counts of the others are joined.
    """
    counts = materialize(count_words(training))
    texts = training.count()
    n, v = (x or 0 for x in counts.agg(F.sum("n"), F.count(F.lit(1))).first())
    total, base_size = n + texts, np.log10(n + texts + v + (texts > 0) + 1)
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow().to_pandas()
    own = top[: VECTORS - SHARED]
    frequent = np.sort(own["word"].to_numpy(np.int64).view(np.uint64))
    room = np.ones(SHARED)  # the tokens, words and one unknown word of each group of rare words
    for bucket, tokens, words in counts.groupBy("bucket").agg(F.sum("n"), F.count(F.lit(1))).collect():
        room[bucket] += tokens + words
    np.subtract.at(room, own["bucket"].to_numpy(np.int64), own["n"].to_numpy(np.float64) + 1)
    room = np.log10(room)
    order = np.argsort(top["word"].to_numpy(np.int64).view(np.uint64))
    known = top["word"].to_numpy(np.int64).view(np.uint64)[order]
    logs = np.log10(top["n"].to_numpy(np.float64)[order] + 1)
    model = fit_vectors(count_pairs(training, frequent))
    context = docs.sparkSession.sparkContext.broadcast((frequent, known, logs, room, model))
    end_log = float(np.log10(texts + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known, logs, room, model = context.value
        known, logs = (known, logs) if len(known) else (np.zeros(1, np.uint64), np.zeros(1))
        for batch in batches:
            for row, end, block in text_blocks(batch.column("text")):
                contexts, vectors, starts, words = word_pairs(block, frequent)
                first = starts - np.arange(len(starts))
                place = np.minimum(np.searchsorted(known, words), len(known) - 1)
                found = (known[place] == words) & (logs[place] > 0)
                log = np.where(found, logs[place], 0.0)
                add = lambda values, at: np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[at])
                chances = model.log_chances(contexts, vectors)
                rest = np.where((vectors > 0) & (vectors < SHARED), room[np.minimum(vectors, SHARED - 1)], 0.0)
                own = np.where(np.delete(vectors, starts[1:] - 1) < SHARED, log, 0.0)
                number = batch.column("row").slice(row, end - row)
                rare = np.flatnonzero(~found)
                text = np.searchsorted(first, rare, side="right") - 1
                none = lambda kind: pa.nulls(len(rare), kind)
                yield _scores(
                    number, batch.column("doc_id").slice(row, end - row), pa.array(mix(number.to_numpy().astype(np.uint64)).view(np.int64)),
                    pa.array(np.diff(starts)), pa.array(add(found, first).astype(np.int64) + (end_log > 0)),
                    pa.array(add(log, first) + end_log), pa.array(add(chances - rest, starts) + add(own, first)),
                )
                yield _scores(number.take(pa.array(text)), none(pa.int64()), pa.array(words[rare].view(np.int64)),
                              none(pa.int64()), none(pa.int64()), none(pa.float64()), none(pa.float64()))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", F.monotonically_increasing_id())
    parts = rows.mapInArrow(score, "row long, doc_id long, word long, tokens long, known long, base double, model double")
    log = F.when(F.col("tokens").isNull(), F.log10(F.coalesce("n", F.lit(0)) + 1))
    return (
        parts.join(counts.select("word", "n"), "word", "left").groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("n_tokens"),
            F.sum(F.coalesce("known", (F.col("n") > 0).cast("long"), F.lit(0))).alias("n_known"),
            F.sum(F.coalesce("base", log)).alias("base"), F.sum(F.coalesce("model", log)).alias("score"),
        )
        .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                (F.col("base") - F.col("n_tokens") * F.lit(float(base_size))).alias("base_score"), "score")
    )


def _scores(*columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), ["row", "doc_id", "word", "tokens", "known", "base", "model"])
