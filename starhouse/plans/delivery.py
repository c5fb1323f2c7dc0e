"""The warehouse load from delivered text files, with a report of what each column holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.profile import distinct_value_counts
from starhouse.plans.warehouse import (
    AIRPORTS_CSV_SCHEMA,
    ARRIVALS_CSV_SCHEMA,
    DEMOGRAPHICS_CSV_SCHEMA,
    TEMPERATURES_CSV_SCHEMA,
    build_arrival_dates,
    build_tables,
)
from starhouse.sources.delivered import parse_delimited
from starhouse.sources.files import parquet_sink
from starhouse.sources.raw import read_raw
from starhouse.sources.workspace import work_folder


def delivered_tables(files: DataFrame) -> dict[str, DataFrame]:
    """The five warehouse tables from delivered files ``(file_name, content)``.

    The first folder of ``file_name`` says which input a file belongs to: ``arrivals``,
    ``temperatures``, ``demographics`` (separated by semicolons), ``airports`` or ``labels``.
    """
    def of(folder: str) -> DataFrame:
        return files.filter(F.col("file_name").startswith(f"{folder}/"))

    return build_tables(
        parse_delimited(of("arrivals"), ARRIVALS_CSV_SCHEMA),
        parse_delimited(of("temperatures"), TEMPERATURES_CSV_SCHEMA),
        parse_delimited(of("demographics"), DEMOGRAPHICS_CSV_SCHEMA, ";"),
        parse_delimited(of("airports"), AIRPORTS_CSV_SCHEMA),
        of("labels"),
    )


def column_contents(name: str, table: DataFrame) -> DataFrame:
    """Per column of ``table``: all rows, present values and distinct ones among them."""
    counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in table.columns])
    present = counts.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"), F.col(c).alias("present"))
            for c in table.columns
        ]))
    )
    return present.join(distinct_value_counts(table), "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", "row_count", "present",
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
    )


def load_delivered(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Write the five tables under ``root``, replacing earlier copies, and report their
    columns. The arrival dates come from the stored fact, so arrivals are parsed once."""
    tables = delivered_tables(files)
    fact = "fact_immigration_table"
    paths = parquet_sink({fact: tables.pop(fact)}, root)
    tables["dimension_arrival_date_table"] = build_arrival_dates(spark.read.parquet(paths[fact]))
    paths |= parquet_sink(tables, root)
    return reduce(
        DataFrame.unionByName, [column_contents(name, spark.read.parquet(path)) for name, path in paths.items()]
    )


def raw_file_load(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Load the text files of the ``raw_files`` table into the warehouse."""
    return load_delivered(spark, read_raw(spark, folder, "raw_files"), output_root or work_folder(spark, "delivery"))
