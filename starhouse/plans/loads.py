"""Incremental and partitioned loads of the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.operators.latest import latest_per_key
from starhouse.plans.records import current_arrivals, version_order
from pyspark.sql.types import IntegerType, StructField, StructType

from starhouse.operators.shape import conform_schema
from starhouse.plans.warehouse import FACT_SOURCES, FACT_COLUMNS, FACT_SCHEMA, build_fact, fact_columns
from starhouse.sources.files import read_or_empty
from starhouse.sources.raw import read_raw
from starhouse.sources.workspace import work_folder


# Stored change sets: the fact columns plus the order of the batch that wrote the row.
STORE_SCHEMA = StructType(FACT_SCHEMA.fields + [StructField("batch_order", IntegerType(), True)])

STATUSES = ("inserted", "updated", "unchanged")


def merge_batches(spark: SparkSession, store: str, batches: DataFrame, orders: Sequence[int]) -> dict[int, dict]:
    """Merge batches of fact rows into the stored fact table, each after those of a lower order.

    ``batches`` has the fact columns and ``batch_order``, with one row per ``cic_id`` in a batch.
    ``<store>/batch_order=<k>`` holds all rows of batch k, and a record's current row is the
    one from its latest batch. A batch is compared with the table as it stood before it
    (batches with a lower order). A rerun replaces the batches' own folders: the same rows
    change nothing, and a corrected batch leaves none of its earlier rows, even when it is
    empty or now changes nothing. Returns the inserted, updated and unchanged counts by order.

    All versions of a record are brought together once, however many batches there are.
    """
    versions = batches.select(*FACT_COLUMNS, "batch_order", F.lit(True).alias("_new"))
    stored = read_or_empty(spark, store, STORE_SCHEMA).filter((F.col("batch_order") < max(orders)) & ~F.col("batch_order").isin(*orders))
    if not stored.isEmpty():
        ids = batches.select(F.col("cic_id").alias("_id")).distinct()
        earlier = stored.join(ids, F.col("cic_id").eqNullSafe(F.col("_id")), "left_semi")
        versions = versions.unionByName(earlier.withColumn("_new", F.lit(False)))
    before = F.lag(F.struct(*FACT_COLUMNS)).over(Window.partitionBy("cic_id").orderBy("batch_order"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_before.{c}")) for c in FACT_COLUMNS])
    status = F.when(F.col("_before").isNull(), "inserted").when(same, "unchanged").otherwise("updated")
    judged = versions.withColumn("_before", before).filter("_new").select(*FACT_COLUMNS, "batch_order", status.alias("_status"))
    # The counts are observed while the rows are written: one pass over the batches.
    seen = Observation(f"merge_batches_{min(orders)}")
    observed = judged.observe(seen, *[
        F.count_if((F.col("batch_order") == k) & (F.col("_status") == s)).alias(f"{s}_{k}") for k in orders for s in STATUSES
    ])
    (
        observed.drop("_status").hint("rebalance", "batch_order").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_order").parquet(store)
    )
    counts = {k: {s: seen.get[f"{s}_{k}"] for s in STATUSES} for k in orders}
    for k in orders:
        if not any(counts[k].values()):
            spark.createDataFrame([], FACT_SCHEMA).write.mode("overwrite").parquet(f"{store}/batch_order={k}")
    return counts


def merge_batch(spark: SparkSession, store: str, batch: DataFrame, order: int) -> dict:
    """Merge one batch of fact rows, as ``merge_batches`` does, and return its counts."""
    return merge_batches(spark, store, batch.withColumn("batch_order", F.lit(order)), [order])[order]


def batch_versions(arrivals: DataFrame) -> DataFrame:
    """One fact row per record id within a batch: its current version."""
    return build_fact(current_arrivals(arrivals, FACT_SOURCES))


def fact_monthly_merge(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Merge each monthly file of arrivals into the fact table in month order.

    Months 1 to 12 come first in order, then the rows without a month as one last batch.
    Returns one row per batch with its counts and the table's row count after it.
    """
    root = output_root or work_folder(spark, "fact_merge")
    store = f"{root.rstrip('/')}/fact_changes"
    a = read_raw(spark, folder, "arrivals")
    month = F.nanvl("i94mon", F.lit(None).cast("double")).cast("int")
    months = sorted(
        (r["month"] for r in a.select(month.alias("month")).distinct().collect()), key=lambda m: (m is None, m if m is not None else 0)
    )
    place = reduce(lambda rest, k: F.when(month.eqNullSafe(F.lit(months[k])), k).otherwise(rest), range(len(months)), F.lit(None).cast("int"))
    rows = a.select(*fact_columns(a), place.alias("batch_order"), version_order().alias("_version"))
    rows = conform_schema(rows, StructType([*STORE_SCHEMA.fields, rows.schema["_version"]]))
    versions = latest_per_key(rows, ["cic_id", "batch_order"], F.col("_version"), STORE_SCHEMA.names)
    counts = merge_batches(spark, store, versions, range(len(months))) if months else {}
    results, total = [], 0
    for k, m in enumerate(months):
        total += counts[k]["inserted"]
        results.append((m, *[counts[k][s] for s in STATUSES], total))
    return spark.createDataFrame(
        results, "batch_month int, inserted long, updated long, unchanged long, table_rows long"
    )


def fact_partitioned_export(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Write the fact table in one folder per arrival year and month; return row counts.

    A rewrite replaces only the partitions present in the new data (dynamic overwrite).
    Rows without an arrival date go to the partition whose year and month are NULL. The
    counts are read back from storage, so they describe what was written.
    """
    root = output_root or work_folder(spark, "fact_export")
    path = f"{root.rstrip('/')}/fact_immigration_table"
    fact = build_fact(read_raw(spark, folder, "arrivals"))
    (
        fact.withColumns({"arrive_year": F.year("arrive_date"), "arrive_month": F.month("arrive_date")})
        .hint("rebalance", "arrive_year", "arrive_month")  # few files per month, large months in several
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrive_year", "arrive_month")
        .parquet(path)
    )
    return (
        spark.read.parquet(path)
        .groupBy(F.col("arrive_year").cast("int").alias("arrive_year"), F.col("arrive_month").cast("int").alias("arrive_month"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


FACT_PARTITIONED_EXPORT_SQL = """
SELECT CAST(year(d) AS INTEGER) AS arrive_year, CAST(month(d) AS INTEGER) AS arrive_month, count(*) AS row_count
FROM (SELECT CASE WHEN isnan(arrdate) THEN NULL
                  ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS d FROM arrivals)
GROUP BY ALL
"""
