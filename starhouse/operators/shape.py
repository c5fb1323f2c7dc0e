"""Projection operators: pick-and-rename, and imposing a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns in one projection: ``{source: target}``."""
    return df.select([_ref(src).alias(dst) for src, dst in mapping.items()])


def conform_schema(df: DataFrame, schema: StructType, lenient: bool = False) -> DataFrame:
    """Impose a schema's names, order and types, binding columns by name.

    Floating targets turn NaN into NULL, so missing has one representation downstream.
    A value that does not convert raises, unless ``lenient`` turns it into NULL.
    """
    cols = []
    for field in schema.fields:
        c = _ref(field.name)
        c = c.try_cast(field.dataType) if lenient else c.cast(field.dataType)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(cols)
