"""Rounding and guarded arithmetic.

Ratios are rounded the way an array library does it: scale, round half to
even, unscale. ``rint(x * 100) / 100`` reproduces that exactly for doubles,
whereas ``round`` (half up) and ``bround`` (exact decimal) differ on values
such as 0.225 that are not representable in binary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2(x: Column) -> Column:
    """Round to 2 decimals, half to even on the scaled double."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def r0(x: Column) -> Column:
    """Round to an integer, half to even, as BIGINT."""
    return F.rint(x).cast("bigint")


def nz(c) -> Column:
    """NULL counts as 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0))


def one_if_zero(x: Column) -> Column:
    """A safe denominator: 0 (or NULL) becomes 1."""
    return F.when(F.coalesce(x, F.lit(0)) == 0, F.lit(1)).otherwise(x)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; only call where ``den`` is known non-zero."""
    return num.cast("double") / den.cast("double")


def nan_to_null(df):
    """Turn NaN into NULL in every floating-point column, as loaders and
    text files expect a missing value rather than NaN."""
    from pyspark.sql import types as T

    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None)) for c in floats}) if floats else df
