"""Helpers for missing values and numeric codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column, dtype: DataType | None = None) -> Column:
    """True where a value is NULL, or NaN when the column is floating point."""
    if dtype is not None and not is_floating(dtype):
        return c.isNull()
    return c.isNull() | F.isnan(c)


def whole_number_text(c: Column) -> Column:
    """A numeric code as whole-number text: 317.0 becomes '317'. NULL and NaN give NULL."""
    return nan_to_null(c).cast("long").cast("string")
