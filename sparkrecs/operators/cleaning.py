"""Projection, filtering, type conversion and version merging of raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecs.functions.dates import previous_day
from sparkrecs.functions.numbers import to_double


def select_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep ``keep`` (all when None), drop ``drop``, then rename ``old -> new``."""
    out = df.select(*keep) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def previous_day_snapshot(df: DataFrame, run_date=None, day_col: str = "dt") -> DataFrame:
    """Rows of the calendar day before ``run_date`` (default today).

    The day is a literal compared with the bare column, so a partitioned table
    prunes to one partition and a Parquet scan pushes the filter down.
    """
    return df.where(F.col(day_col) == F.lit(previous_day(run_date)))


def fill_missing(df: DataFrame, value: float = -1, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace null (and NaN in floating columns) in numeric columns by ``value``.

    String, boolean and other non-numeric columns are left alone, even if named.
    """
    targets = set(cols) if cols is not None else None
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        numeric = isinstance(field.dataType, T.NumericType)
        if numeric and (targets is None or field.name in targets):
            filler = F.lit(value).cast(field.dataType)
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                c = F.nanvl(c, filler)
            c = F.coalesce(c, filler).alias(field.name)
        out.append(c)
    return df.select(*out)


def cast_to_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Convert ``cols`` to double; text that is not a plain numeral becomes null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    wanted = set(cols)
    return df.select(
        *[
            to_double(F.col(n), types[n]).alias(n) if n in wanted else F.col(n)
            for n in df.columns
        ]
    )


def array_to_columns(df: DataFrame, col: str, n: int, prefix: str = "col") -> DataFrame:
    """Spread the first ``n`` array elements into ``<prefix>0``..; missing ones are null."""
    return df.select(
        *[c for c in df.columns if c != col],
        *[F.get(F.col(col), i).alias(f"{prefix}{i}") for i in range(n)],
    )


def latest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows holding the largest ``order_col`` of their key; ties all stay."""
    w = Window.partitionBy(*keys)
    return (
        df.withColumn("_latest", F.max(order_col).over(w))
        .where(F.col(order_col) == F.col("_latest"))
        .drop("_latest")
    )


def merge_versions(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str] | None = None
) -> DataFrame:
    """One row per key from the rows with the latest ``order_col``.

    When several rows share the latest time, each value column takes its
    largest non-null value among them (strings by code point, NaN above all
    numbers), so merging versions is order independent. The window and the
    aggregate share one hash partitioning on ``keys``: one shuffle in total.
    """
    values = [c for c in (value_cols or df.columns) if c not in keys and c != order_col]
    latest = latest_rows(df, keys, order_col)
    return latest.groupBy(*keys).agg(
        F.max(order_col).alias(order_col), *[F.max(c).alias(c) for c in values]
    )

