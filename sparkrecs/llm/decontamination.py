"""Benchmark items that leaked into training texts, found with a BM25 index.

The items are indexed once: per term a list of items with the term's BM25
weight as a share of the item's own score, cut into blocks with their greatest
weights. Each text is cut into overlapping passages, and every passage queries
the index for all items above a threshold with block-max WAND: it skips items
and blocks whose greatest weights can't add up to the threshold. Beforehand,
a bound from the rare
terms alone is taken for all passages of a block of texts at once. Items
found are verified by the five-word shingles and the answer they share with
the text around the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecs.llm.words import text_blocks, word_hashes
from sparkrecs.session import materialize

SCORE = 0.6
OVERLAP = 0.8
ANSWER_OVERLAP = 0.5
SHARD_ITEMS = 5_000
BLOCK = 32
K1, B = 1.2, 0.75


class ItemIndex:
    """Inverted index of benchmark items with block maxima.

    If the items are a part of a benchmark, ``whole`` has the number of all its
    items, their mean and greatest length, the terms of this part in order, and
    in how many of all items each stands.
    """

    def __init__(self, ids: list[int], texts: list[str | None], whole: tuple[int, float, int, np.ndarray, np.ndarray] | None = None):
        blocks = text_blocks(pa.array(texts, pa.string()))
        self.items = [words[a:b] for _, _, t in blocks for words, first in [word_hashes(t)] for a, b in zip(first[:-1], first[1:])]
        self.answers = [len(a.split()) for a in map(_answer, texts)]
        self.ids = ids
        counts = [np.unique(w, return_counts=True) for w in self.items]
        self.terms, df = np.unique(np.concatenate([t for t, _ in counts] or [np.zeros(0, np.uint64)]), return_counts=True)
        lengths = [len(w) for w in self.items] or [1]
        n, mean, longest, terms, spread = whole or (len(ids), float(np.mean(lengths)), max(lengths), self.terms, df)
        spread = spread[np.searchsorted(terms, self.terms)]
        idf = np.log(1 + (n - spread + 0.5) / (spread + 0.5))
        mean = max(1.0, mean)
        item, term, weight = [], [], []
        for i, (t, tf) in enumerate(counts):
            at = np.searchsorted(self.terms, t)
            w = idf[at] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(self.items[i]) / mean))
            item.append(np.full(len(t), i))
            term.append(at)
            weight.append(w / max(w.sum(), 1e-9))
        item, term, weight = (np.concatenate(x) if x else np.zeros(0) for x in (item, term, weight))
        order = np.lexsort((item, term))
        edges = np.searchsorted(term[order], np.arange(len(self.terms) + 1))
        self.postings = [(item[order[a:b]].tolist(), weight[order[a:b]].tolist()) for a, b in zip(edges[:-1], edges[1:])]
        self.block_max = [[max(w[k : k + BLOCK]) for k in range(0, len(w), BLOCK)] for _, w in self.postings]
        self.greatest = np.array([max(m) for m in self.block_max], np.float64)
        # A prefilter adds up rare terms only; what the others can add is known for each item.
        self.lists = np.diff(edges)
        self.flat_items, self.flat_weights, self.edges = item[order].astype(np.int64), weight[order], edges
        self.most = 0
        for self.most in np.unique(df):
            left = np.bincount(item.astype(np.int64), weight * (df[term.astype(np.int64)] > self.most), minlength=len(ids))
            self.needed = SCORE - left - 1e-9
            if (self.needed >= SCORE / 2).all():
                break
        self.width = longest or 1

    def search(self, query: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items whose weights over the distinct terms of ``query`` sum to ``threshold`` or more."""
        found, cursors = [], [[self.postings[t][0][0], 0, t] for t in query]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for k, (_, _, t) in enumerate(cursors):
                bound += self.greatest[t]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot is None:
                return found
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            inside, skip = 0.0, float("inf")  # greatest weights of the blocks where the item could stand
            for _, at, t in cursors[: pivot + 1]:
                ids, block = self.postings[t][0], at // BLOCK
                while (block + 1) * BLOCK <= len(ids) and ids[(block + 1) * BLOCK - 1] < item:
                    block += 1
                if block < len(self.block_max[t]):
                    inside += self.block_max[t][block]
                    skip = min(skip, ids[min(len(ids), (block + 1) * BLOCK) - 1] + 1)
            if inside < threshold:
                item = min([max(item + 1, skip), *(c[0] for c in cursors[pivot + 1 : pivot + 2])])
            elif cursors[0][0] == item:
                score = sum(self.postings[t][1][at] for _, at, t in cursors[: pivot + 1])
                if score >= threshold:
                    found.append((item, score))
                item += 1
            for c in cursors[: pivot + 1]:
                ids = self.postings[c[2]][0]
                while c[1] < len(ids) and ids[c[1]] < item:
                    c[1] += 1
                c[0] = ids[c[1]] if c[1] < len(ids) else None
            cursors = [c for c in cursors if c[0] is not None]
        return found

    def overlap(self, item: int, words: np.ndarray) -> tuple[float, float]:
        """Share of the item's five-word shingles, and of its answer's words, that stand in ``words``."""
        own, size = self.items[item].tolist(), min(5, len(self.items[item]))
        text = words.tolist()
        there = {tuple(text[k : k + size]) for k in range(len(text) - size + 1)}
        needed = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)}
        answer = set(own[len(own) - self.answers[item] :])
        return len(needed & there) / len(needed), len(answer.intersection(text)) / max(1, len(answer))


def _answer(text: str | None) -> str:
    """The last sentence or line of an item, which holds its answer."""
    for end in ("\n", "? ", ". ", "! "):
        _, mark, last = (text or "").strip().rpartition(end)
        if mark:
            return last
    return text or ""


def _passages(index: ItemIndex, term: np.ndarray, known: np.ndarray, first: np.ndarray) -> dict[int, list[int]]:
    """First words of the passages, by text, in which the rare terms of some item reach what it needs.

    Texts are cut into cells as wide as the longest item; a passage is two cells in a row.
    """
    cells = -(-np.diff(first) // index.width) + 1  # an empty cell keeps texts apart
    start = np.concatenate([[0], np.cumsum(cells)])
    text = np.repeat(np.arange(len(cells)), np.diff(first))
    at = np.flatnonzero(known & (index.lists[term] <= index.most))
    cell = start[text[at]] + (at - first[text[at]]) // index.width
    many = index.lists[term[at]]
    inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    posting = np.repeat(index.edges[term[at]], many) + inside
    n = len(index.ids)
    keys, back = np.unique(np.repeat(cell, many) * n + index.flat_items[posting], return_inverse=True)
    sums = np.append(np.bincount(back, index.flat_weights[posting], minlength=len(keys)), 0.0)
    value = lambda k: sums[np.where(np.append(keys, -1)[p := np.searchsorted(keys, k)] == k, p, len(keys))]
    passages = np.unique(np.concatenate([keys, keys[keys >= n] - n]))
    passages = np.unique(passages[value(passages) + value(passages + n) >= index.needed[passages % n]] // n)
    found: dict[int, list[int]] = {}
    for c in passages.tolist():
        doc = int(np.searchsorted(start, c, side="right")) - 1
        found.setdefault(doc, []).append((c - int(start[doc])) * index.width)
    return found


def _matches(index: ItemIndex, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, float, float]]:
    """Verified items of a block of texts: text, item, score and overlaps."""
    if not len(words) or not len(index.terms):
        return
    term = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = index.terms[term] == words
    for doc, starts in _passages(index, term, known, first).items():
        a, b, found = first[doc], first[doc + 1], {}
        for start in starts:
            passage = slice(a + start, min(b, a + start + 2 * index.width))
            for item, score in index.search(np.unique(term[passage][known[passage]]).tolist(), SCORE):
                if item not in found or found[item][0] < score:
                    around = words[max(a, a + start - index.width) : min(b, a + start + 3 * index.width)]
                    shingles, answer = index.overlap(item, around)
                    if shingles >= OVERLAP and answer >= ANSWER_OVERLAP:
                        found[item] = (score, shingles, answer)
        yield from ((doc, item, *scores) for item, scores in found.items())


def _item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of every item, and a row without term that has its length: (part, term, length)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, texts in text_blocks(batch.column("text")):
                words, first = word_hashes(texts)
                terms = [np.unique(words[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
                at = np.repeat(np.arange(row, row + len(terms)), [len(t) for t in terms])
                for rows, term, length in (
                    (at, pa.array(np.concatenate(terms)), pa.nulls(len(at), pa.int64())),
                    (np.arange(row, row + len(terms)), pa.nulls(len(terms), pa.int64()), pa.array(np.diff(first).astype(np.int64))),
                ):
                    yield pa.RecordBatch.from_arrays([batch.column("part").take(pa.array(rows)), term, length], ["part", "term", "length"])

    return items.select("part", "text").mapInArrow(cut, "part long, term long, length long")


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that stand in documents: (doc_id, item_id, score, overlap, answer_overlap).

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Documents without a leak have no row. Every passage of every
    text is a query. The index is built for at most 5,000 items at a time, so
    what each task holds is bounded; larger benchmarks take more passes, with the
    weights and passages of one index over all items. Null,
    blank and empty texts match nothing, on either side. A repeated row gives
    repeated results; a null doc_id passes through.
    """
    items = materialize(
        benchmark.selectExpr("cast(item_id as long) item_id", "text").where("text is not null and text rlike '[^ \\\\t-\\\\r]'")
    )
    shards = max(1, -(-items.count() // SHARD_ITEMS))
    schema = "doc_id long, item_id long, score double, overlap double, answer_overlap double"
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)).cast("long"))
    if shards > 1:
        terms = materialize(_item_terms(items))
        lengths = terms.where("term is null").agg(F.count(F.lit(1)), F.avg("length"), F.max("length")).first()
        spread = terms.where("term is not null").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
        spread = materialize(terms.select("part", "term").distinct().join(spread, "term"))
    found, whole = None, None
    for shard in range(shards):
        rows = items.where(F.col("part") == shard).collect()
        if shards > 1:
            own = spread.where(F.col("part") == shard).toPandas()
            known = own["term"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(known)
            whole = (*lengths, known[order], own["n"].to_numpy(np.int64)[order])
        index = docs.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows], whole))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            items = ItemIndex(*index.value)
            for batch in batches:
                for row, end, texts in text_blocks(batch.column("text")):
                    words, first = word_hashes(texts)
                    ids = batch.column("doc_id").slice(row, end - row)
                    out = [(doc, items.ids[item], *scores) for doc, item, *scores in _matches(items, words, first)]
                    if out:
                        doc, *rest = zip(*out)
                        kinds = (pa.int64(), pa.float64(), pa.float64(), pa.float64())
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(pa.array(doc)), *(pa.array(c, k) for c, k in zip(rest, kinds))],
                            ["doc_id", "item_id", "score", "overlap", "answer_overlap"],
                        )

        one = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, schema)
        found = one if found is None else found.union(one)
    return found
