"""Near-duplicate vectors by cosine, from products of quantised tiles.

Equal vectors collapse to one with a count. The rest is dealt to blocks, and
every pair of blocks meets in one task. There the unit vectors are rounded to
8-bit whole numbers, and one matrix product gives all cosines up to an error
that the rounding errors of the two vectors bound. Pairs certain to reach the
threshold link, pairs certain to miss it don't, and only those in between are
computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecs.llm.components import connected_components
from sparkrecs.session import materialize

THRESHOLD = 0.9
BLOCK_ROWS = 4096


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Vectors with a direction, as bytes of doubles: (vec_id, vector).

    Null and zero vectors and those with null or non-finite elements are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = []
            for v in batch.column("embedding"):
                v = np.array([np.nan] if not v.is_valid else v.values.to_numpy(zero_copy_only=False), np.float64) + 0.0
                vectors.append(v.tobytes() if np.isfinite(v).all() and v.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(vectors, pa.binary())], ["vec_id", "vector"])

    rows = rows.selectExpr("cast(vec_id as long) vec_id", "embedding").where("vec_id is not null")
    return rows.mapInArrow(pack, "vec_id long, vector binary").where("vector is not null")


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of unit vectors as 8-bit whole numbers, their scales, and the length of each rounding error."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale[:, 0], np.linalg.norm(unit - whole * scale, axis=1)


def linked(a: np.ndarray, b: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``threshold``, exactly."""
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    # Products of 8-bit numbers sum exactly in single precision up to 1000 elements; scaling adds the rest.
    rough = qa.astype(np.float32) @ qb.astype(np.float32).T
    rough *= sa.astype(np.float32)[:, None]
    rough *= sb.astype(np.float32)[None, :]
    error = (ea[:, None] + eb[None, :] * (1 + ea[:, None]) + 1e-5).astype(np.float32)
    found = rough - error >= threshold
    i, j = np.nonzero((rough + error >= threshold) & ~found)
    for k in range(0, len(i), 65536):
        x, y = i[k : k + 65536], j[k : k + 65536]
        found[x, y] = np.einsum("nd,nd->n", a[x], b[y]) >= threshold
    return found


def _tile(threshold: float):
    def link(tile: pd.DataFrame) -> pd.DataFrame:
        ids, copies = tile["vec_id"].to_numpy(), tile["copies"].to_numpy()
        block, width = tile["block"].to_numpy(), tile["vector"].map(len).to_numpy()
        label, count = ids.copy(), np.zeros(len(ids), np.int64)
        low, high = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        if tile["low"].iloc[0] != tile["high"].iloc[0] and block.min() == block.max():
            low = low[:0]
        for size in np.unique(width):  # vectors of different lengths aren't compared
            rows, columns = low[width[low] == size], high[width[high] == size]
            if not len(rows) or not len(columns):
                continue
            vectors = [np.frombuffer(b"".join(tile["vector"].iloc[x]), np.float64).reshape(len(x), -1) for x in (rows, columns)]
            found = linked(*vectors, threshold)
            same = block.min() == block.max()
            if same:
                np.fill_diagonal(found, False)
            rows, columns, found = rows[found.any(1)], columns[found.any(0)], found[np.ix_(found.any(1), found.any(0))]
            if not len(rows):
                continue
            count[rows] += found @ copies[columns]
            if not same:
                count[columns] += copies[rows] @ found
            far = np.iinfo(np.int64).max
            while True:  # spread the smallest id over everything connected in this tile
                before = label[rows].sum() + label[columns].sum()
                label[rows] = np.minimum(label[rows], np.where(found, label[columns][None, :], far).min(1))
                label[columns] = np.minimum(label[columns], np.where(found, label[rows][:, None], far).min(0))
                if label[rows].sum() + label[columns].sum() == before:
                    break
        return pd.DataFrame({"vec_id": ids, "links": count, "label": label})[count > 0]

    return link


def near_duplicates(rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links and groups of near-duplicate vectors: (vec_id, n_links, component_id, kept), a row per input row.

    ``rows`` needs vec_id (a whole number) and embedding (an array of numbers);
    other columns are ignored. n_links counts the other vectors with a cosine of
    at least ``threshold``. component_id is the smallest vec_id in reach; the
    vector with that id is kept. Null and zero vectors and those with null or
    non-finite elements link with nothing, and neither do vectors of different
    lengths. A row without vec_id has no component_id. An empty table gives no rows.
    """
    vectors = materialize(usable_vectors(rows))
    equal = vectors.groupBy("vector").agg(F.min("vec_id").alias("same_as"), F.count(F.lit(1)).alias("copies"))
    equal = materialize(equal)
    blocks = max(1, -(-equal.count() // BLOCK_ROWS))
    dealt = (
        equal.select(F.col("same_as").alias("vec_id"), "copies", "vector")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    )
    found = materialize(dealt.groupBy("low", "high").applyInPandas(_tile(threshold), "vec_id long, links long, label long"))
    links = found.groupBy(F.col("vec_id").alias("same_as")).agg(F.sum("links").alias("links"))
    groups = connected_components(found, "vec_id", "label").withColumnRenamed("node", "same_as")
    classes = equal.join(links, "same_as", "left").join(groups, "same_as", "left")
    members = vectors.join(classes, "vector").select(
        F.col("vec_id").alias("_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "same_as").alias("component_id"),
    )
    ids = rows.select(F.col("vec_id").cast("long").alias("vec_id"))
    return ids.join(members.dropDuplicates(["_id"]), F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
