"""Vector column functions: packing, text round trips, norms and cosine.

All of them are built-in Spark expressions (higher-order array functions), so
they run inside the JVM next to the scan with no Python round trip.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_columns(cols: Sequence[ColumnOrName], sep: str = ",") -> Column:
    """Join columns into delimited text; one null input makes the text null.

    ``concat_ws`` would silently skip nulls and shift later positions, so the
    columns are interleaved with literal separators and ``concat`` is used.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def parse_vector(text: ColumnOrName, sep: str = ",") -> Column:
    """Split delimited text into ``array<double>``; a bad token becomes null."""
    tokens = F.split(_col(text), re.escape(sep))
    return F.transform(tokens, lambda t: F.trim(t).try_cast("double"))


def pack_vector(cols: Sequence[ColumnOrName]) -> Column:
    """Pack numeric columns into one ``array<double>``, null if any input is null.

    Floats are widened exactly (float 0.1 becomes 0.10000000149011612); NaN
    stays NaN.
    """
    cs = [_col(c) for c in cols]
    all_present = reduce(lambda a, b: a & b, [c.isNotNull() for c in cs])
    return F.when(all_present, F.array(*[c.cast("double") for c in cs]))


def l2_norm(v: ColumnOrName) -> Column:
    """Euclidean norm of an array column."""
    return F.sqrt(F.aggregate(_col(v), F.lit(0.0), lambda s, x: s + x * x))


def dot_product(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Inner product of two array columns; null when the lengths differ."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x
    )


def cosine_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Dot product over the product of norms; null when either norm is zero."""
    return F.try_divide(dot_product(a, b), l2_norm(a) * l2_norm(b))


def is_zero_vector(v: ColumnOrName) -> Column:
    """True when every element of the array is 0."""
    return F.forall(_col(v), lambda x: x == F.lit(0.0))


def is_finite_vector(v: ColumnOrName) -> Column:
    """True when the array is non-null and no element is null, NaN or infinite."""
    return _col(v).isNotNull() & F.forall(
        _col(v),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )


def array_element(v: ColumnOrName, i: int) -> Column:
    """Element ``i`` (from 0) of an array, null when the array is shorter."""
    return F.get(_col(v), i)
