"""Connected components of a graph held in a table, and joins to a checked side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecs.session import materialize

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def checked_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``limit`` rows of 64 MB in all; else leave it to a shuffle join.

    ``df`` should be materialised, since its rows are counted and measured.
    """
    long = [F.octet_length(F.col(f.name).cast("string")) for f in df.schema if f.dataType.typeName() in ("string", "binary", "array")]
    width = sum((F.coalesce(n, F.lit(0)) for n in long), F.lit(8 * len(df.columns)))
    rows, size = df.limit(limit + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return F.broadcast(df) if rows <= limit and (size or 0) <= BROADCAST_BYTES else df


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every node that has an edge the smallest node it can reach: (node, component).

    Each round points neighbours at the smallest node in reach, first the
    larger neighbours and then the smaller ones; the number of rounds grows
    with the logarithm of the longest path. The graph stays in tables that are
    written to the shared checkpoint folder; minima are partly taken before
    each shuffle, and a node with very many edges is split by adaptive joins.
    Edges with a null end and loops are ignored; no edges give no rows.
    """
    now = materialize(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    state = _state(now)
    while state[0]:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.join(least.select("u", F.least("u", "m").alias("m")), "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = materialize(small.union(least.select("u", F.col("m").alias("v"))).distinct())
        before, state = state, _state(now)
        if state == before:
            break
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
