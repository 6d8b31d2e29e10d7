"""Ranking, per-group top-n, first and last n, and id lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int = 3,
    rank_col: str | None = None,
) -> DataFrame:
    """At most ``n`` rows per group in ``order_by`` order.

    ``order_by`` must end in a unique tie breaker for a deterministic result.
    The literal ``rank <= n`` filter lets Spark run a partial per-group limit
    before the shuffle. With ``rank_col`` the 1-based rank is kept.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(n))
    return out if rank_col else out.drop(name)


def first_n(df: DataFrame, key: str, n: int = 1000) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (nulls first); a global top-n."""
    return df.orderBy(F.col(key).asc_nulls_first()).limit(n)


def last_n(df: DataFrame, key: str, n: int = 8300) -> DataFrame:
    """The ``n`` rows with the largest ``key`` (nulls last); a global top-n."""
    return df.orderBy(F.col(key).desc_nulls_last()).limit(n)


def collect_id_list(
    df: DataFrame,
    key: str,
    value: str,
    order_by: str | None = None,
    sep: str = ",",
    out: str = "other_ids",
) -> DataFrame:
    """Join each key's values with ``sep``.

    With ``order_by`` (an ascending rank column) values are listed in rank
    order; without it, the distinct values are listed in ascending order.
    """
    if order_by is not None:
        listed = F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order_by), F.col(value)))),
            lambda s: s[value].cast("string"),
        )
    else:
        listed = F.transform(F.sort_array(F.collect_set(value)), lambda v: v.cast("string"))
    return df.groupBy(key).agg(F.array_join(listed, sep).alias(out))


def row_count(df: DataFrame) -> DataFrame:
    """A one-row frame with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def counts_by(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per distinct key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def global_rank(df: DataFrame, order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank over the whole frame in ``order_by`` order.

    A plain ``row_number()`` over an unpartitioned window would pull every row
    into one task. Here the rows are range partitioned and sorted, the sorted
    frame is checkpointed so per-partition positions are stable, and each
    partition's offset comes from a table of one row per partition.
    ``order_by`` should be a total order (end in a unique column).
    """
    from sparkrecs.session import materialize

    ordered = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    sizes = ordered.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_base")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition: its size is bounded by the partition count.
    return (
        ordered.join(F.broadcast(offsets.select("_pid", "_off", "_base")), "_pid")
        .withColumn(name, F.col("_off") + F.col("_pos") - F.col("_base") + 1)
        .drop("_pid", "_pos", "_off", "_base")
    )
