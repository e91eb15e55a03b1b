"""Missing-value helpers.

Data arrive with three encodings of "missing": SQL NULL, floating-point NaN and
a sentinel such as -1.0. In Spark ``NaN > 1`` is true and ``isnull(NaN)`` is
false, so NaN is turned into NULL before any comparison, and sentinels are an
explicit argument.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.DoubleType, T.FloatType)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: Column | str, floating: bool = True) -> Column:
    """True when the value is NULL, or NaN for floating-point columns."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()


def is_sentinel(c: Column | str, sentinel: float = -1.0) -> Column:
    """True exactly where the value equals the sentinel; NULL and NaN give False."""
    return F.coalesce(_col(c) == F.lit(sentinel), F.lit(False))


def replace_sentinel(c: Column | str, value: Column, sentinel: float = -1.0) -> Column:
    """Replace the sentinel by ``value``; every other value is kept as is."""
    col = _col(c)
    return F.when(is_sentinel(col, sentinel), value).otherwise(col)


def text_group(c: Column | str) -> Column:
    """Free text as a group label: trimmed of spaces and lower-cased; empty is NULL."""
    return F.nullif(F.lower(F.trim(_col(c))), F.lit(""))


def normalize_nan(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in every floating-point column (or the given ones)."""
    targets = {
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, FLOAT_TYPES) and (columns is None or f.name in columns)
    }
    if not targets:
        return df
    return df.withColumns({name: nan_to_null(F.col(f"`{name}`")) for name in targets})


def floating_columns(df: DataFrame) -> set[str]:
    """Names of the floating-point columns of ``df``."""
    return {f.name for f in df.schema.fields if isinstance(f.dataType, FLOAT_TYPES)}
