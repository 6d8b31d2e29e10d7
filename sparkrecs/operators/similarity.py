"""Exact and approximate vector similarity at scale.

All-pairs scoring is quadratic, so it is never run as a row-level cross join.
Instead rows are hashed into blocks and every pair of blocks meets in exactly
one ``applyInPandas`` task that scores its two matrices with NumPy products, a
slice of left rows at a time. Scoring an input against itself uses unordered
block pairs; two inputs use ``cogroup`` over (left block, right block) pairs. Each task keeps
only what the caller asked for (the best k per left row, pairs above a
threshold, or every pair of a bounded input), so the shuffle after scoring
carries at most ``k`` rows per left row per block. Nothing is collected to the
driver or broadcast; the only driver-side figures are row counts, used to size
the blocks.

Ranking keys are cosines rounded to 12 decimals: unscaled features give many
cosines within 1e-13 of each other, and ranking on the raw double would make
the order depend on floating-point summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecs.functions.vectors import cosine_similarity, is_finite_vector, is_zero_vector
from sparkrecs.session import materialize

DEFAULT_BLOCK_ROWS = 2048
LARGE_BLOCK_ROWS = 32_768
SLICE_SCORES = 4_000_000  # scores held at once: 32 MB a matrix
RANK_DIGITS = 12


def usable_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Rows with a non-null id and a finite, non-zero vector."""
    return df.where(
        F.col(id_col).isNotNull() & is_finite_vector(vec_col) & ~is_zero_vector(vec_col)
    )


def _num_blocks(spark: SparkSession, rows: int, mode: str, block_rows: int | None) -> int:
    """Blocks to cut ``rows`` into: of ``block_rows`` rows, or else as suits the mode.

    Each row is copied once per block, so top-k scoring uses large blocks, but
    enough of them to give every core pairs of blocks. The other modes can
    return most pairs of a task at once and keep to small blocks.
    """
    blocks = max(1, math.ceil(rows / (block_rows or DEFAULT_BLOCK_ROWS)))
    if block_rows or mode != "topk":
        return blocks
    busy = math.ceil(math.sqrt(4 * spark.sparkContext.defaultParallelism))
    return max(min(blocks, busy), math.ceil(rows / LARGE_BLOCK_ROWS))


def _id_order(ids: np.ndarray) -> np.ndarray:
    """Positions that sort the ids (numbers by value, text by code point)."""
    return np.argsort(ids if ids.dtype.kind in "iuf" else ids.astype(str), kind="stable")


def _score(
    lvec: np.ndarray, rvec: np.ndarray, metric: str
) -> np.ndarray:
    dots = lvec @ rvec.T
    if metric == "dot":
        return dots
    ln = np.sqrt(np.einsum("ij,ij->i", lvec, lvec))
    rn = np.sqrt(np.einsum("ij,ij->i", rvec, rvec))
    with np.errstate(divide="ignore", invalid="ignore"):
        return dots / np.outer(ln, rn)


def _pick(score: np.ndarray, mode: str, k: int, threshold: float | None, digits: int | None) -> tuple[np.ndarray, ...]:
    """(rows, columns, ranking keys) to emit from scores whose columns are in id order.

    Keys are rounded scores. Only scores that can matter after rounding are rounded.
    """
    slack = 0.0 if digits is None else 2 * 10.0**-digits
    if mode == "all":
        rows, cols = np.nonzero(np.ones_like(score, dtype=bool))
    elif mode == "threshold":
        rows, cols = np.nonzero(score >= threshold - slack)
    elif k < score.shape[1]:
        # A score that is not a number ranks below all others.
        score = np.where(np.isnan(score), -np.inf, score) if np.isnan(score.sum()) else score
        rows, cols = np.nonzero(score >= np.partition(score, -k, axis=1)[:, [-k]] - slack)
    else:
        rows, cols = np.nonzero(np.ones_like(score, dtype=bool))
    key = score[rows, cols] if digits is None else np.round(score[rows, cols], digits)
    if mode == "all":
        return rows, cols, key
    keep = key >= threshold if mode == "threshold" else np.isfinite(key)
    rows, cols, key = rows[keep], cols[keep], key[keep]
    if mode == "topk":
        order = np.lexsort((cols, -key, rows))
        rows, cols, key = rows[order], cols[order], key[order]
        keep = (np.arange(len(rows)) - np.searchsorted(rows, rows, side="left")) < k
        rows, cols, key = rows[keep], cols[keep], key[keep]
    return rows, cols, key


def _rule_out(key: np.ndarray, rows: np.ndarray, ids: np.ndarray, rids: pd.Series) -> None:
    """Rank the right ids ``ids`` below everything for the left rows ``rows``; right ids may repeat."""
    if len(ids):
        unique = pd.Index(rids.unique())
        if len(unique) == len(rids):
            cols = unique.get_indexer(ids)
            key[rows[cols >= 0], cols[cols >= 0]] = -np.inf
        else:
            asked = pd.DataFrame({"row": rows, "id": ids})
            both = asked.merge(pd.DataFrame({"id": rids, "col": np.arange(len(rids))}), on="id")
            key[both["row"], both["col"]] = -np.inf


def _kernel(
    mode: str,
    metric: str,
    k: int,
    threshold: float | None,
    exclude_self: bool,
    round_digits: int | None,
):
    """Build the scorer of a left block (lid, lvec and perhaps seen) against a right one (rid, rvec)."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            # Object columns: Arrow takes an empty column of numbers neither for text nor for other ids.
            return pd.DataFrame(columns=["lid", "rid", "score", "rank_key"], dtype=object)
        right = right.iloc[_id_order(right["rid"].to_numpy())]
        lids, rids = left["lid"].to_numpy(), right["rid"].to_numpy()
        lvec, rvec = (np.stack(v.to_numpy()).astype(np.float64) for v in (left["lvec"], right["rvec"]))
        step, parts = max(1, SLICE_SCORES // len(rids)), []
        for at in range(0, len(lids), step):
            own = slice(at, at + step)
            score = _score(lvec[own], rvec, metric)
            if exclude_self:
                _rule_out(score, np.arange(len(score)), lids[own], right["rid"])
            if "seen" in left:
                lists = [() if s is None else s for s in left["seen"].iloc[own]]
                rows = np.repeat(np.arange(len(lists)), [len(s) for s in lists])
                _rule_out(score, rows, np.concatenate([s for s in lists if len(s)] or [[]]), right["rid"])
            rows, cols, key = _pick(score, mode, k, threshold, round_digits)
            parts.append(pd.DataFrame({"lid": lids[own][rows], "rid": rids[cols], "score": score[rows, cols], "rank_key": key}))
        return pd.concat(parts, ignore_index=True)

    return run


def _symmetric_kernel(*options):
    """Scorer of one unordered block pair {x, y} of a single input, in both directions."""
    score = _kernel(*options)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = int(pdf["bx"].iloc[0]), int(pdf["by"].iloc[0])
        a, b = (pdf[pdf["blk"] == block] for block in (x, y))
        pairs = [(a, b)] if x == y else [(a, b), (b, a)]
        return pd.concat(
            [score(u.rename(columns={"id": "lid", "v": "lvec"}), w.rename(columns={"id": "rid", "v": "rvec"}))
             for u, w in pairs if len(u) and len(w)] or [pd.DataFrame()], ignore_index=True)

    return run


def _near_pairs(threshold: float, exclude_self: bool, digits: int | None):
    """Scorer of one unordered block pair that keeps cosines of at least ``threshold``, in both directions.

    Single precision finds the pairs that can reach the threshold; only those
    are scored in double precision. Pairs are passed on slice by slice.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True)
        x, y = rows["bx"].iloc[0], rows["by"].iloc[0]
        a, b = (np.flatnonzero(rows["blk"] == block) for block in (x, y))
        if not len(a) or not len(b):
            return
        ids, vecs = rows["id"].to_numpy(), np.stack(rows["v"].to_numpy()).astype(np.float64)
        with np.errstate(all="ignore"):
            length = np.sqrt(np.einsum("ij,ij->i", vecs, vecs))
            unit = (vecs / length[:, None]).astype(np.float32)
        right, least = unit[b].T, threshold - (vecs.shape[1] + 8) * 2.0**-23
        step, some = max(1, SLICE_SCORES // len(b)), 100_000
        for at in range(0, len(a), step):
            i, j = np.divmod(np.flatnonzero(unit[a[at : at + step]] @ right >= least), len(b))
            i, j = a[at + i], b[j]
            if exclude_self:
                other = ids[i] != ids[j]
                i, j = i[other], j[other]
            if not len(i):
                continue
            dots = [np.einsum("ij,ij->i", vecs[i[k : k + some]], vecs[j[k : k + some]]) for k in range(0, len(i), some)]
            score = np.concatenate(dots) / (length[i] * length[j])
            key = score if digits is None else np.round(score, digits)
            keep = key >= threshold
            i, j, score, key = i[keep], j[keep], score[keep], key[keep]
            for left, other in [(i, j)] if x == y else [(i, j), (j, i)]:
                yield pd.DataFrame({"lid": ids[left], "rid": ids[other], "score": score, "rank_key": key})

    return run


def _symmetric_scores(vecs: DataFrame, n: int, mode, metric, k, threshold, exclude_self,
                      round_digits, block_rows) -> DataFrame:
    """Score a single input against itself over unordered block pairs.

    A row of block b joins the pairs {b, y} for every block y, so each row is
    copied once per block, not once per block on each side.
    """
    near = mode == "threshold" and metric == "cosine"
    blocks = _num_blocks(vecs.sparkSession, n, "topk" if near else mode, block_rows)
    blk = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.lit(blocks - 1)),
        lambda y: F.struct(F.least(F.col("blk"), y).alias("bx"),
                           F.greatest(F.col("blk"), y).alias("by")),
    )
    keyed = vecs.withColumn("blk", blk).select(
        "id", "v", "blk", F.explode(pairs).alias("p")
    ).select("id", "v", "blk", "p.bx", "p.by")
    schema = T.StructType(
        [
            T.StructField("lid", vecs.schema["id"].dataType),
            T.StructField("rid", vecs.schema["id"].dataType),
            T.StructField("score", T.DoubleType()),
            T.StructField("rank_key", T.DoubleType()),
        ]
    )
    fn = _near_pairs(threshold, exclude_self, round_digits) if near else \
        _symmetric_kernel(mode, metric, k, threshold, exclude_self, round_digits)
    return keyed.groupBy("bx", "by").applyInPandas(fn, schema)


def _prepare(df: DataFrame, id_col: str, vec_col: str, side: str):
    return df.select(F.col(id_col).alias(f"{side}id"), F.col(vec_col).alias(f"{side}vec"))


def block_scores(
    left: DataFrame,
    right: DataFrame,
    *,
    left_id: str,
    right_id: str,
    left_vec: str,
    right_vec: str,
    mode: str = "topk",
    k: int = 3,
    threshold: float | None = None,
    metric: str = "cosine",
    exclude_self: bool = False,
    round_digits: int | None = RANK_DIGITS,
    seen: DataFrame | None = None,
    block_rows: int | None = None,
    same_input: bool = False,
) -> DataFrame:
    """Score left rows against right rows block by block.

    Returns ``(lid, rid, score, rank_key)``: in ``topk`` mode the best
    ``k`` candidates of each left row within each right block, ties broken by
    ascending right id; in ``threshold`` mode every pair with
    ``rank_key >= threshold``; in ``all`` mode every pair. ``seen``, a frame of
    distinct (left id, right id) columns, names pairs that ``topk`` must leave
    out; a left row carries to each block only its ids of that block.
    Inputs must hold usable vectors of one length (see :func:`usable_vectors`).
    """
    if same_input and seen is None:
        vecs = materialize(left.select(F.col(left_id).alias("id"), F.col(left_vec).alias("v")))
        return _symmetric_scores(vecs, vecs.count(), mode, metric, k, threshold, exclude_self,
                                 round_digits, block_rows)
    lp = materialize(_prepare(left, left_id, left_vec, "l"))
    rp = lp.select(F.col("lid").alias("rid"), F.col("lvec").alias("rvec")) if same_input \
        else materialize(_prepare(right, right_id, right_vec, "r"))
    n_left = lp.count()
    n_right = n_left if same_input else rp.count()
    bl, br = (_num_blocks(left.sparkSession, n, mode, block_rows) for n in (n_left, n_right))

    # Block numbers are ints on both sides: a long with the same value would go to another task.
    lk = lp.withColumn("bl", F.pmod(F.xxhash64("lid"), F.lit(bl)).cast("int"))
    if seen is None:
        lk = lk.withColumn("br", F.explode(F.sequence(F.lit(0), F.lit(br - 1))))
    else:
        pairs = seen.toDF("lid", "rid").withColumn("br", F.pmod(F.xxhash64("rid"), F.lit(br)).cast("int"))
        by_block = pairs.groupBy("lid", "br").agg(F.collect_list("rid").alias("ids")).groupBy("lid").agg(
            F.map_from_entries(F.collect_list(F.struct("br", "ids"))).alias("ids"))
        each = F.transform(F.sequence(F.lit(0), F.lit(br - 1)),
                           lambda b: F.struct(b.alias("br"), F.try_element_at("ids", b).alias("seen")))
        lk = lk.join(by_block, "lid", "left").select("lid", "lvec", "bl", F.inline(each))
    rk = rp.withColumn("br", F.pmod(F.xxhash64("rid"), F.lit(br)).cast("int")).withColumn(
        "bl", F.explode(F.sequence(F.lit(0), F.lit(bl - 1)))
    )
    return _cogroup_score(
        lk, rk, ["bl", "br"], lp.schema["lid"].dataType, rp.schema["rid"].dataType,
        mode, metric, k, threshold, exclude_self, round_digits, seen is not None,
    )


def grouped_scores(
    left: DataFrame,
    right: DataFrame,
    group_col: str,
    *,
    left_id: str,
    right_id: str,
    left_vec: str,
    right_vec: str,
    k: int = 10,
    metric: str = "cosine",
    exclude_self: bool = True,
    round_digits: int | None = RANK_DIGITS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Top-k scoring of left rows against right rows sharing ``group_col``.

    A large group is cut into blocks like :func:`block_scores` does for the
    whole input, so no task scores more than ``block_rows`` by ``block_rows``
    vectors; the block count of each group comes from a per-group count.
    """
    lk = left.select(
        F.col(group_col).alias("g"), F.col(left_id).alias("lid"), F.col(left_vec).alias("lvec")
    )
    rk = right.select(
        F.col(group_col).alias("g"), F.col(right_id).alias("rid"), F.col(right_vec).alias("rvec")
    )
    sizes = materialize(
        lk.groupBy("g").agg(F.count(F.lit(1)).alias("nl")).join(
            rk.groupBy("g").agg(F.count(F.lit(1)).alias("nr")), "g"
        ).select(
            "g",
            F.greatest(F.lit(1), F.ceil(F.col("nl") / F.lit(block_rows))).cast("int").alias("bl"),
            F.greatest(F.lit(1), F.ceil(F.col("nr") / F.lit(block_rows))).cast("int").alias("br"),
        )
    )
    lk = lk.join(sizes, "g").select(
        "g", "lid", "lvec",
        F.pmod(F.xxhash64("lid"), F.col("bl")).cast("int").alias("bl_"),
        F.explode(F.sequence(F.lit(0), F.col("br") - 1)).alias("br_"),
    )
    rk = rk.join(sizes, "g").select(
        "g", "rid", "rvec",
        F.explode(F.sequence(F.lit(0), F.col("bl") - 1)).alias("bl_"),
        F.pmod(F.xxhash64("rid"), F.col("br")).cast("int").alias("br_"),
    )
    return _cogroup_score(
        lk, rk, ["g", "bl_", "br_"], lk.schema["lid"].dataType, rk.schema["rid"].dataType,
        "topk", metric, k, None, exclude_self, round_digits, False,
    )


def _cogroup_score(lk, rk, keys, lid_type, rid_type, mode, metric, k, threshold,
                   exclude_self, round_digits, has_seen) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("lid", lid_type),
            T.StructField("rid", rid_type),
            T.StructField("score", T.DoubleType()),
            T.StructField("rank_key", T.DoubleType()),
        ]
    )
    fn = _kernel(mode, metric, k, threshold, exclude_self, round_digits)
    left_cols = ["lid", "lvec"] + (["seen"] if has_seen else [])
    return (
        lk.select(*keys, *left_cols)
        .groupBy(*keys)
        .cogroup(rk.select(*keys, "rid", "rvec").groupBy(*keys))
        .applyInPandas(lambda a, b: fn(a, b), schema)
    )


def merge_top_k(cands: DataFrame, k: int | str, extra_k: DataFrame | None = None) -> DataFrame:
    """Merge per-block candidates into the final ranked top ``k`` per left id.

    Returns ``(lid, rank, rid, score, rank_key)`` with rank from 1. One
    shuffle on ``lid``; each group holds at most ``k`` candidates per block.
    """
    ranked = F.array_sort(
        F.collect_list(F.struct(F.negative("rank_key").alias("nk"), "rid", "score"))
    )
    limit = F.lit(k) if isinstance(k, int) else F.col(k)
    grouped = cands.groupBy("lid").agg(ranked.alias("c"))
    if not isinstance(k, int):
        grouped = grouped.join(extra_k, "lid")
    return grouped.select(
        "lid", F.posexplode(F.slice("c", 1, limit)).alias("pos", "c")
    ).select(
        "lid",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("c.rid").alias("rid"),
        F.col("c.score").alias("score"),
        F.negative("c.nk").alias("rank_key"),
    )


def top_k_similar(
    df: DataFrame,
    id_col: str,
    vec_col: str,
    k: int = 3,
    include_self: bool = True,
    block_rows: int | None = None,
) -> DataFrame:
    """Exact top-``k`` neighbours of every row by cosine within ``df``.

    Rows with a null id or an unusable vector are left out on both sides.
    Ranked by cosine rounded to 12 decimals (descending), then id ascending.
    Returns ``(lid, rank, rid, score)``.
    """
    vecs = usable_vectors(df, id_col, vec_col)
    cands = block_scores(
        vecs, vecs, left_id=id_col, right_id=id_col, left_vec=vec_col, right_vec=vec_col,
        mode="topk", k=k, exclude_self=not include_self, block_rows=block_rows,
        same_input=True,
    )
    return merge_top_k(cands, k)


def similarity_pairs_above(
    df: DataFrame,
    id_col: str,
    vec_col: str,
    threshold: float,
    include_self: bool = False,
    block_rows: int | None = None,
) -> DataFrame:
    """Every ordered pair whose cosine, rounded to 12 decimals, reaches ``threshold``."""
    vecs = usable_vectors(df, id_col, vec_col)
    return block_scores(
        vecs, vecs, left_id=id_col, right_id=id_col, left_vec=vec_col, right_vec=vec_col,
        mode="threshold", threshold=threshold, exclude_self=not include_self,
        block_rows=block_rows, same_input=True,
    ).select("lid", "rid", "score")


def similarity_join(
    df: DataFrame, id_col: str, vec_col: str, include_self: bool = True,
    block_rows: int | None = None,
) -> DataFrame:
    """Every ordered pair of a bounded input with its cosine (self pairs too).

    The output has n² rows, so callers bound the input first (for example with
    ``first_n``). The cosine is null when either vector is all zeros or holds a
    null or non-finite element. Rows with a null id or a null array are left
    out. Returns ``(id, other_id, cosine)``.
    """
    base = df.where(F.col(id_col).isNotNull() & F.col(vec_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        # Unusable vectors score as zero vectors, whose cosine comes out NaN.
        F.when(is_finite_vector(vec_col), F.col(vec_col))
        .otherwise(F.transform(vec_col, lambda x: F.lit(0.0)))
        .alias("v"),
    )
    scored = block_scores(
        base, base, left_id="id", right_id="id", left_vec="v", right_vec="v", mode="all",
        exclude_self=not include_self, block_rows=block_rows, same_input=True,
    )
    out = scored.select(
        F.col("lid").alias("id"),
        F.col("rid").alias("other_id"),
        F.when(~F.isnan("score"), F.col("score")).alias("cosine"),
    )
    if not include_self:
        out = out.where(F.col("id") != F.col("other_id"))
    return out


def pair_cosine(df: DataFrame, a: str, b: str, out: str = "cosine") -> DataFrame:
    """Add the cosine of two array columns of the same row."""
    return df.withColumn(out, cosine_similarity(a, b))
