"""Discovery of references between columns of different tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType

from starhouse.functions.codes import is_missing

MOST_DIGITS = 1e18  # whole numbers below have plain digits as a long


def comparable(value: Column, dtype: DataType) -> Column:
    """Text that is equal for equal values: texts as they are, whole numbers as their plain
    digits, other numbers marked, so that they equal no text."""
    if not isinstance(dtype, FractionalType):
        return value.cast("string")
    whole = (value == F.floor(value)) & (F.abs(value) < MOST_DIGITS)
    return F.when(whole, value.cast("long").cast("string")).otherwise(F.concat(F.lit("\x00"), value.cast("string")))


def column_values(table: str, df: DataFrame) -> DataFrame:
    """``(table, column, value)`` for every cell of ``df`` that is neither NULL nor NaN.

    Every column is read by itself, in short code. To take all cells of a wide row apart at
    once needs code too long for the JVM to compile.
    """
    return reduce(DataFrame.unionByName, [
        df.select(
            F.lit(table).alias("table"), F.lit(f.name).alias("column"),
            F.when(~is_missing(F.col(f"`{f.name}`"), f.dataType), comparable(F.col(f"`{f.name}`"), f.dataType)).alias("value"),
        )
        for f in df.schema
    ]).filter("value IS NOT NULL")


def column_references(tables: Mapping[str, DataFrame], targets: DataFrame, least: float = 0.95) -> DataFrame:
    """Pairs of columns of different tables where at least ``least`` of the first column's
    rows with a value hold one that occurs in the second.

    ``targets`` adds ``(table, column, value)`` rows of columns that are only referred to.
    All cells are grouped by value once. A value then names the columns it occurs in, so the
    work grows with the distinct values and not with pairs of columns; no keys are given.
    """
    counts = targets.select("table", "column", "value", F.lit(False).alias("refers"))
    for name, df in tables.items():
        counts = counts.unionByName(column_values(name, df).withColumn("refers", F.lit(True)))
    counts = counts.groupBy("table", "column", "refers", "value").agg(F.count(F.lit(1)).alias("n"))
    # A value is gathered once for each column that holds it: as many entries as columns, at most.
    held = F.collect_list(F.struct("table", "column", "refers", "n"))
    by_value = counts.groupBy("value").agg(held.alias("from"))
    pairs = (
        by_value.withColumn("to", F.col("from")).select("to", F.inline("from")).filter("refers")
        .select(F.struct("table", "column").alias("from"), "n", F.inline(F.transform("to", lambda t: F.struct(t["table"], t["column"]))))
        .toDF("from", "n", "to_table", "to_column")
    )
    # A column paired with itself gives its totals.
    matched = pairs.groupBy("from", "to_table", "to_column").agg(F.sum("n").alias("matched_rows"), F.count(F.lit(1)).alias("matched_values"))
    own = F.struct(F.col("to_table").alias("table"), F.col("to_column").alias("column")) == F.col("from")
    of_source, of_target = Window.partitionBy("from"), Window.partitionBy("to_table", "to_column")
    listed = targets.groupBy(F.col("table").alias("to_table"), F.col("column").alias("to_column")).agg(
        F.count_distinct("value").alias("listed_values")
    )
    return (
        matched.withColumns({
            "from_rows": F.max(F.when(own, F.col("matched_rows"))).over(of_source),
            "from_values": F.max(F.when(own, F.col("matched_values"))).over(of_source),
            "own_values": F.max(F.when(own, F.col("matched_values"))).over(of_target),
        })
        .filter((F.col("from.table") != F.col("to_table")) & (F.col("matched_rows") >= least * F.col("from_rows")))
        .join(listed, ["to_table", "to_column"], "left")
        .select(
            F.col("from.table").alias("from_table"), F.col("from.column").alias("from_column"), "to_table", "to_column",
            "from_rows", "matched_rows", "from_values", "matched_values", F.coalesce("own_values", "listed_values").alias("to_values"),
        )
    )
