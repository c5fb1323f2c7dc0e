"""The fact table laid out so that a search by port or by date reads a small part of it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.plans.warehouse import FACT_SCHEMA, build_fact
from starhouse.sources.raw import read_raw
from starhouse.sources.workspace import work_folder

BITS = 8  # each column is cut into 2**BITS ranges along the curve
LEAST_SPLITS = 3  # times that each column is halved for files, even in a small table
CELL_ROWS = 4_000_000  # a table with more rows for each cell of files is halved once more


def even_ranges(df: DataFrame, column: str, name: str) -> DataFrame:
    """``(column, name)``: the number, from 0, of the range that each value falls in, of
    ``2**BITS`` ranges in the column's order with about equally many rows."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1))  # over values, not rows
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(column, F.floor(F.coalesce(before, F.lit(0)) * 2**BITS / total).cast("int").alias(name))


def interleaved(a: Column, b: Column) -> Column:
    """Place on the Z-order curve: the bits of both numbers in turn, the highest first."""
    place = F.lit(0)
    for i in range(BITS):
        place = place + F.shiftleft(F.shiftright(a, i).bitwiseAND(1), 2 * i + 1) + F.shiftleft(F.shiftright(b, i).bitwiseAND(1), 2 * i)
    return place


def with_ranges(df: DataFrame, first: str, second: str) -> DataFrame:
    """``df`` with the ranges ``_a`` and ``_b`` of its two columns.

    There is one row for each port or date to join with, so these are broadcast: a shuffle
    would bring all rows of a busy port into one task.
    """
    a, b = (F.broadcast(even_ranges(df, c, name)) for c, name in ((first, "_a"), (second, "_b")))
    return df.join(a, first, "left").join(b, second, "left")


def write_by_curve(df: DataFrame, first: str, second: str, path: str) -> None:
    """Write ``df`` along a Z-order curve over two columns of at most a few million distinct values.

    Equal shares of the curve become folders, so each holds a narrow range of both columns
    and the file statistics rule most of them out for a search on either. Inside a file rows
    follow the curve, which does the same for its row groups. Rows without a value lie with
    the first range. A folder with many rows is split into several files.
    """
    splits = max(LEAST_SPLITS, math.ceil(math.log(max(df.count() / CELL_ROWS, 1), 4)))
    placed = with_ranges(df, first, second)
    curve = interleaved(F.coalesce("_a", F.lit(0)), F.coalesce("_b", F.lit(0)))
    (
        placed.withColumn("_curve", curve).withColumn("cell", F.shiftright("_curve", 2 * max(BITS - splits, 0)))
        .hint("rebalance", "cell").sortWithinPartitions("cell", "_curve")
        .select(*df.columns, "cell").write.mode("overwrite").partitionBy("cell").parquet(path)
    )


def rows_read(stored: DataFrame, columns: list[str]) -> DataFrame:
    """For every value of each column: how many rows hold it, and how many lie in files whose
    range includes it, which is what a search for it reads."""
    file = F.col("_metadata.file_path").alias("file")
    results = []
    for c in columns:
        rows = stored.select(F.col(c).alias("value"), file)
        ranges = rows.groupBy("file").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.count(F.lit(1)).alias("rows"))
        values = rows.filter("value IS NOT NULL").groupBy("value").agg(F.count(F.lit(1)).alias("matching_rows"))
        results.append(
            values.join(F.broadcast(ranges), F.col("value").between(F.col("low"), F.col("high")))  # one row per file
            .groupBy("value", "matching_rows").agg(F.sum("rows").alias("rows_read"))
            .select(F.lit(c).alias("filter_column"), F.col("value").cast("string").alias("filter_value"), "matching_rows", "rows_read")
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def fact_layout_by_port_and_date(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Store the fact table for searches by port and by date; report what each one reads."""
    path = f"{(output_root or work_folder(spark, 'fact_layout')).rstrip('/')}/fact_immigration_table"
    write_by_curve(build_fact(read_raw(spark, folder, "arrivals")), "airport_code", "arrive_date", path)
    return rows_read(spark.read.schema(FACT_SCHEMA).parquet(path), ["airport_code", "arrive_date"])
