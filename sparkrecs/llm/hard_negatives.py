"""Hard negatives of anchor vectors, found by a threshold algorithm over sorted lists.

Components become whole numbers, so scores are exact. The rows are dealt to
blocks, each with one list of its rows per dimension, sorted by that dimension.
An anchor reads all lists in step, from the high end where its own component is
positive and from the low end where it is negative, and scores each row it meets
for the first time by all its components. No row still unread can score above the
threshold, the anchor's product with the values last read, so the search of a
block ends once the threshold is below everything wanted. The best rows of all
blocks are then merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecs.operators.ranking import top_n_per_group
from sparkrecs.session import materialize

ROW_BLOCK = 8192
ANCHOR_BLOCK = 4096
SCALE = 256
LARGEST = 1 << 28
_OPEN = (-(1 << 62), 1 << 62)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of 32-bit whole numbers; null where an element is missing, not finite or too large."""
    for batch in batches:
        vectors = batch.column("embedding")
        lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        x = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        bad = ~(np.abs(x) <= LARGEST)
        before = np.concatenate([[0], np.cumsum(bad)])[ends]
        usable = (before[1:] == before[:-1]) & vectors.is_valid().to_numpy(zero_copy_only=False)
        data = np.where(bad, 0, x).astype(np.int32)
        packed = [data[a:b].tobytes() if ok else None for a, b, ok in zip(ends[:-1], ends[1:], usable)]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(packed, pa.binary())], ["vec_id", "label", "vector"])


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    data = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(data, vectors):
        row[: len(v) // 4] = np.frombuffer(v, np.int32)
    return data


def sorted_access(rows: np.ndarray, order: np.ndarray, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Rows met for the first time, their scores, and the threshold that no unread row exceeds, step by step.

    ``order`` sorts the rows by each of their dimensions. Steps double in length.
    """
    n, depth, step = len(rows), 0, 16
    high, low = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
    seen = np.zeros(n, bool)
    while depth < n:
        end = min(n, depth + step)
        met = np.zeros(n, bool)
        met[order[n - end : n - depth, high]] = True
        met[order[depth:end, low]] = True
        if end == n:
            met[:] = True
        new = np.flatnonzero(met & ~seen)
        seen |= met
        last = rows[order[n - end, high], high] @ anchor[high] + rows[order[end - 1, low], low] @ anchor[low]
        yield new, (rows[new] @ anchor).astype(np.int64), int(last)
        depth, step = end, 2 * step


def best_in_windows(
    steps: Iterator[tuple[np.ndarray, np.ndarray, int]], allowed: np.ndarray, ids: np.ndarray, windows: list[tuple[int, int]], k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """The first ``k`` allowed rows, by score and then id, with a score inside each window: (ids, scores) per window.

    Reading stops once the threshold is strictly below the last of k scores, or
    the low end of a window that isn't full, in every window.
    """
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
    for new, scores, threshold in steps:
        keep = allowed[new]
        new, scores, done = ids[new[keep]], scores[keep], True
        for w, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                found, value = np.concatenate([best[w][0], new[inside]]), np.concatenate([best[w][1], scores[inside]])
                first = np.lexsort((found, -value))[:k]
                best[w] = found[first], value[first]
            done &= threshold < (best[w][1][-1] if len(best[w][1]) == k else low)
        if done:
            break
    return best


def _search(k: int, same_label: bool, window: Callable[[int], tuple[int, int]]) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Search one block of rows for one block of anchors, in the windows around the scores of their positives."""

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            width = max(anchors["vector"].map(len).max(), rows["vector"].map(len).max()) // 4
            queries, data = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
            largest = max(np.abs(queries).max(initial=0), 1) * max(np.abs(data).max(initial=0), 1) * max(width, 1)
            kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64  # all exact
            queries, data, order = queries.astype(kind), data.astype(kind), np.argsort(data, axis=0, kind="stable")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for i, (anchor, label, positives) in enumerate(zip(anchors["vec_id"], anchors["label"], anchors["positives"])):
                allowed = (labels == label) & (ids != anchor) if same_label else labels != label
                windows = [(p["id"], p["score"], *window(p["score"])) for p in positives]
                windows = [w for w in windows if w[2] <= w[3]]
                best = best_in_windows(sorted_access(data, order, queries[i]), allowed, ids, [w[2:] for w in windows], k) if windows else []
                for (positive, score, _, _), (near, value) in zip(windows, best):
                    found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": positive, "positive_score": score, "vec_id": near, "score": value}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    return search


def _in_blocks(anchors: DataFrame, rows: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Let every block of anchors meet every block of rows."""
    n, m = max(1, -(-rows.count() // ROW_BLOCK)), max(1, -(-anchors.count() // ANCHOR_BLOCK))
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = anchors.withColumn("block", own(m)).withColumn("other", every(n))
    named_anew = [F.col(c).alias(c) for c in rows.columns]  # both sides can come from one table
    right = rows.select(*named_anew).withColumn("other", own(n)).withColumn("block", every(m))
    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    return left.groupBy("block", "other").cogroup(right.groupBy("block", "other")).applyInPandas(search, schema)


def mine_hard_negatives(
    rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100
) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels that score a little lower.

    ``rows`` needs vec_id (a whole number), label and embedding (an array of
    numbers); other columns are ignored. ``anchors`` is a condition on vec_id.
    A component x counts as floor(256 * x), and a score is the inner product with
    the anchor. Higher scores come first, then smaller vec_ids. An anchor's positives
    are its first ``positives`` other rows of the same label. Negatives are the
    first ``negatives`` rows of other labels with ``low_percent`` to
    ``high_percent`` of the positive's score; a positive with a negative score has none.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). Rows with a null vec_id, label or vector, or with a null,
    non-finite or very large element (above a million), take no part. Of rows that
    share a vec_id, the one with the smallest label and vector counts. A shorter vector
    is filled up with zeros. Fewer candidates give fewer rows, and an empty table none.
    """
    typed = rows.selectExpr("cast(vec_id as long) vec_id", "cast(label as string) label", "embedding").where("vec_id is not null and label is not null")
    whole = typed.mapInArrow(_whole, "vec_id long, label string, vector binary").where("vector is not null")
    usable = materialize(whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    chosen = usable.where(anchors)
    unknown = F.expr("array(named_struct('id', 0L, 'score', 0L))").alias("positives")
    same = _in_blocks(chosen.select("*", unknown), usable, _search(positives, True, lambda score: _OPEN))
    near = top_n_per_group(same, ["anchor_id"], [F.desc("score"), F.asc("vec_id")], positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    limits = lambda score: (-(-low_percent * score // 100), high_percent * score // 100)
    others = _in_blocks(materialize(chosen.join(near, "vec_id")), usable, _search(negatives, False, limits))
    ranked = top_n_per_group(others, ["anchor_id", "positive_id"], [F.desc("score"), F.asc("vec_id")], negatives, "rank")
    return ranked.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
