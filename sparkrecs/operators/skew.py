"""Equi-joins that stay balanced when one key holds a large share of the rows.

For a key with l rows on the left and r on the right, a join emits l·r rows
in one task. Here every key whose l·r exceeds ``target`` is split: its left
rows are hashed into s = ceil(l·r / target) sub-groups and its right rows are
copied once per sub-group, so each task emits at most about ``target`` rows.
The result is exactly the plain join. The table of hot keys holds at most
(total output / target) rows; it is broadcast only below ``broadcast_limit``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TARGET = 1_000_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_split: Sequence[str],
    target: int = DEFAULT_TARGET,
    broadcast_limit: int = 100_000,
    same_counts: bool = False,
) -> DataFrame:
    """Inner join on ``key`` with hot keys split by a hash of ``left_split`` columns.

    ``same_counts`` says both sides hold the same rows per key (a self-join),
    so the per-key counts are taken once. With no hot key this is a plain join.
    """
    nl = left.groupBy(key).agg(F.count(F.lit(1)).alias("_nl"))
    if same_counts:
        work = nl.select(key, (F.col("_nl") * F.col("_nl")).alias("_w"))
    else:
        nr = right.groupBy(key).agg(F.count(F.lit(1)).alias("_nr"))
        work = nl.join(nr, key).select(key, (F.col("_nl") * F.col("_nr")).alias("_w"))
    hot = work.where(F.col("_w") > F.lit(target)).select(
        key, F.ceil(F.col("_w") / F.lit(target)).cast("int").alias("_s")
    )
    n_hot = hot.count()
    if n_hot == 0:
        return left.join(right, key)
    if n_hot <= broadcast_limit:
        hot = F.broadcast(hot)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in left_split]), F.coalesce(F.col("_s"), F.lit(1)))
    lk = left.join(hot, key, "left").withColumn("_salt", salt.cast("int")).drop("_s")
    rk = right.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_s"), F.lit(1)) - 1))
    ).drop("_s")
    return lk.join(rk, [key, "_salt"]).drop("_salt")
