"""Removal of lines and passages that repeat across documents, by hashing parts of them.

The occurrence in the smallest doc_id is kept. Three kinds of parts are compared
by digests of their words, without regard to case of A to Z and to white space:

* Lines. Every later copy of a whole line is removed, however short.
* Phrases, which start at a line, after the end of a sentence or at a capital
  letter, so a passage falls into the same phrases wherever it was pasted.
* Samples: runs of 30 words, chosen by their hashes so that any 49 words that
  stand in two places share one. They find passages between edits.

Later phrases and samples are removed where they cover at least 30 words in a
row. Single phrases that happen to recur within a line stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecs.llm.components import checked_side
from sparkrecs.llm.words import mix, text_blocks, text_bytes, word_hashes, word_spans
from sparkrecs.session import materialize

LEAST_WORDS = 30
SAMPLE_WORDS = 30
SAMPLE_WINDOW = 20  # at most SAMPLE_WORDS, so that no window reaches into two texts
_STEP = np.uint64(0x9E3779B97F4A7C15)


def line_begins(data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each word, for words at the bytes ``starts`` of a block, is the first of a line."""
    begins = np.zeros(len(starts) + 1, bool)
    begins[first] = True
    begins = begins[:-1]
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    begins[1:] |= lines[starts[1:]] > lines[starts[:-1]]
    return begins


def phrase_begins(data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each word is the first of a phrase."""
    begins = line_begins(data, starts, first)
    letter, follows = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    begins |= (letter >= 65) & (letter <= 90)
    begins |= (letter == 0xC3) & (follows >= 0x80) & (follows <= 0x9E)  # Latin capitals with accents
    space = np.isin(data, np.array([32, 9, 10, 11, 12, 13], np.uint8))
    last = np.maximum.accumulate(np.where(space, 0, np.arange(len(data))))  # last byte of a word so far
    before = data[last[np.maximum(starts[1:] - 1, 0)]]
    begins[1:] |= np.isin(before, np.frombuffer(b".!?", np.uint8))
    return begins


def _digests(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, first word and end of each part of a block, for parts that follow each other."""
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(words))
    place = (np.arange(len(words)) - np.repeat(starts, ends - starts)).astype(np.uint64)
    return mix(np.add.reduceat(mix(words + place * _STEP), starts)), starts, ends


def word_samples(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, first word and end of the runs of words with the smallest hash in any window of runs."""
    n = len(words) - SAMPLE_WORDS + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    powers, inverse = (np.full(len(words), x, np.uint64) for x in (_STEP, pow(int(_STEP), -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.multiply.accumulate(powers))])
    runs = mix((sums[SAMPLE_WORDS:] - sums[:-SAMPLE_WORDS]) * np.multiply.accumulate(inverse)[:n])
    text_end = np.repeat(first[1:], np.diff(first))[:n]
    none = np.uint64(2**64 - 1)
    edge = np.full(SAMPLE_WINDOW - 1, none)
    padded = np.concatenate([edge, np.where(np.arange(n) + SAMPLE_WORDS <= text_end, runs, none), edge])
    least = np.lib.stride_tricks.sliding_window_view(padded, SAMPLE_WINDOW).argmin(axis=1)
    starts = np.unique(least + np.arange(len(least)))
    starts = starts[padded[starts] != none] - len(edge)
    return runs[starts], starts, starts + SAMPLE_WORDS


def text_parts(docs: DataFrame) -> DataFrame:
    """Every line, phrase and sample of every text: (digest, doc_id, start, end, line), in words of its document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_blocks(batch.column("text")):
                words, first = word_hashes(texts)
                if not len(words):
                    continue
                data, at = text_bytes(texts)
                where = data, word_spans(data, at)[0], first
                lines, phrases = (_digests(words, begins(*where)) for begins in (line_begins, phrase_begins))
                digests, starts, ends = map(np.concatenate, zip((mix(lines[0] + _STEP), *lines[1:]), phrases, word_samples(words, first)))
                doc = np.searchsorted(first, starts, side="right") - 1
                ids = batch.column("doc_id").slice(row, end - row).take(pa.array(doc))
                place = [pa.array((x - first[doc]).astype(np.int32)) for x in (starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests.view(np.int64)), ids, *place, pa.array(np.arange(len(doc)) < len(lines[0]))],
                    ["digest", "doc_id", "start", "end", "line"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return rows.mapInArrow(cut, "digest long, doc_id long, start int, end int, line boolean")


def repeated_runs(parts: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Words that stand earlier elsewhere, as whole lines or ``least_words`` or more in a row: (doc_id, start, end)."""
    # Written out, so that the join can split a part that very many documents share.
    earliest = materialize(
        parts.groupBy("digest").agg(F.min(F.struct("doc_id", "end")).alias("kept"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").select("digest", "kept")
    )
    # A copy within the same document counts from the end of the first one.
    later = parts.join(earliest, "digest").where("doc_id > kept.doc_id or (doc_id = kept.doc_id and start >= kept.end)")
    in_order = Window.partitionBy("doc_id", "line").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.select("doc_id", "line", "start", "end").distinct()
        .withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "line", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .where(F.col("line") | (F.col("end") - F.col("start") >= least_words)).select("doc_id", "start", "end")
    )


def _cut(text: str, runs: list[dict]) -> tuple[str, list[dict]]:
    """The text without the runs of words, which may overlap, and the character offsets removed from it."""
    data, at = text_bytes(next(text_blocks(pa.array([text])))[2])
    begin = np.append(word_spans(data, at)[0], len(data))
    joined: list[list[int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in runs):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    raw, kept, removed, done, chars = data.tobytes(), [], [], 0, 0
    for start, end in joined:
        before, inside = (raw[a:b].decode() for a, b in ((done, begin[start]), (begin[start], begin[end])))
        kept.append(before)
        removed.append({"start": chars + len(before), "end": chars + len(before) + len(inside)})
        chars, done = removed[-1]["end"], begin[end]
    return "".join(kept) + raw[done:].decode(), removed


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove repeated lines and passages: the columns of ``docs`` with the shorter text, and ``removed``.

    ``removed`` lists what was cut as start and end characters in the original
    text; it is empty if nothing was, and replaces a column of that name.
    ``docs`` needs doc_id (a whole number) and text. All rows are returned; a
    text that repeats others from end to end becomes empty. A null text stays
    null. Rows without doc_id are returned as they are and hide nothing. Rows
    that share a doc_id share what is kept. An empty table gives no rows.
    """
    runs = repeated_runs(text_parts(docs), least_words)
    spans = materialize(runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_runs")))
    spans = spans.withColumnRenamed("doc_id", "_doc")
    docs = docs.drop("removed")
    schema = T.StructType([*docs.schema.fields, *T._parse_datatype_string("removed array<struct<start:bigint,end:bigint>>").fields])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("_runs")
            texts, removed = batch.column("text"), [[]] * batch.num_rows
            changed = np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)).tolist()
            if changed:
                texts = texts.to_pylist()
                for i in changed:
                    if texts[i] is not None:
                        texts[i], removed[i] = _cut(texts[i], runs[i].as_py())
                texts = pa.array(texts, batch.schema.field("text").type)
            columns = [texts if name == "text" else batch.column(name) for name in schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, kind)], schema.names)

    joined = docs.join(checked_side(spans, 200_000), docs["doc_id"].cast("long") == spans["_doc"], "left").drop("_doc")
    return joined.mapInArrow(apply, schema)
