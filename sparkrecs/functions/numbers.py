"""Numeric conversion rules for dirty source columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal or exponent numeral: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. '1.5', '-2', '3e2' match;
# '1,25', '2kg', '' and 'N/A' do not.
NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing white space (space, tab, newline, carriage return, ...).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind, not only blanks."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_numeral(text: Column) -> Column:
    """Text to double when it is a plain numeral after stripping; else null."""
    stripped = strip_space(text)
    return F.when(stripped.rlike(NUMERAL_PATTERN), stripped.try_cast("double"))


def to_double(c: Column, dtype: T.DataType) -> Column:
    """Convert a column of any numeric or text type to double.

    Text follows :data:`NUMERAL_PATTERN`; decimals convert to the nearest
    double; booleans become 1.0 and 0.0; other types become null.
    """
    if isinstance(dtype, T.StringType):
        return parse_numeral(c)
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return c.cast("double")
    return F.lit(None).cast("double")


def fill_double(c: Column, value: float = -1.0) -> Column:
    """Replace null and NaN in a double column with ``value``."""
    return F.coalesce(F.nanvl(c, F.lit(value)), F.lit(value))
