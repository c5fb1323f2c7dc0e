"""Versions of the whole warehouse, each published at once.

Tables are written first, to folders that no reader knows yet. A version exists as soon as its
manifest does: one small file that names the folders of all five tables. Until then readers
see the version before, also if the load stops halfway, and earlier versions stay readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starhouse.operators.shape import conform_schema
from starhouse.plans.monthly_files import FILE, file_columns
from starhouse.plans.warehouse import FACT_SCHEMA, TABLE_SCHEMAS, build_arrival_dates, build_tables, fact_columns, raw_tables
from starhouse.sources.files import read_or_empty
from starhouse.sources.workspace import work_folder

FACT, DATES = "fact_immigration_table", "dimension_arrival_date_table"
MANIFEST = "version int, report_year int, report_month int, table_name string, folders array<string>, row_count long"


def manifests(spark: SparkSession, root: str) -> DataFrame:
    """One row per published version and table."""
    return read_or_empty(spark, f"{root.rstrip('/')}/manifests", MANIFEST)


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """The five tables of one published version, the current one unless told otherwise."""
    published = manifests(spark, root)
    if version is None:
        version = published.agg(F.max("version")).first()[0]
    tables = published.filter(F.col("version") == version).collect()
    if not tables:
        raise LookupError(f"no version {version} under {root}")
    return {r.table_name: _folders(spark, r.table_name, r.folders) for r in tables}


def _folders(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(*folders)


def publish_files(inputs: dict[str, DataFrame], root: str) -> None:
    """Publish one version for each monthly file of ``inputs["arrivals"]`` that has none yet,
    in time order. ``inputs`` holds the raw tables by name.

    All new files are shaped in one pass, each into a folder of its own, which later versions
    name again: a version adds its own arrivals and rewrites none. Its dates are those of the
    version before and its own. A load that stopped is resumed by running it again.
    """
    spark, root = inputs["arrivals"].sparkSession, root.rstrip("/")
    known = manifests(spark, root).select("version", *FILE, "table_name", "folders").collect()
    last = max((r.version for r in known), default=0)
    folders = {r.table_name: r.folders for r in known if r.version == last} or {FACT: [], DATES: []}
    done = {(r.report_year, r.report_month) for r in known}
    year, month = file_columns()
    files = inputs["arrivals"].select(year, month).distinct().orderBy(*[F.col(c).asc_nulls_last() for c in FILE]).collect()
    new = {last + k: tuple(file) for k, file in enumerate([f for f in files if tuple(f) not in done], 1)}
    if not new:
        return

    version_of = F.coalesce(*[
        F.when(year.eqNullSafe(F.lit(y)) & month.eqNullSafe(F.lit(m)), F.lit(version)) for version, (y, m) in new.items()
    ])
    arrivals = inputs["arrivals"]
    fact = conform_schema(
        arrivals.select(*fact_columns(arrivals), version_of.alias("version")).filter("version IS NOT NULL"),
        StructType([*FACT_SCHEMA.fields, StructField("version", IntegerType())]),
    )
    fact.hint("rebalance", "version").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "version"
    ).parquet(f"{root}/{FACT}")
    first = min(new)
    tables = build_tables(*[inputs[n] for n in ("arrivals", "city_temperatures", "city_demographics", "airport_codes", "label_files")])
    for name in tables.keys() - {FACT, DATES}:
        folders[name] = [f"{root}/{name}/version={first}"]
        tables[name].write.mode("overwrite").parquet(folders[name][0])

    for version, file in new.items():
        added = f"{root}/{FACT}/version={version}"
        dates = build_arrival_dates(_folders(spark, FACT, [added]))
        if folders[DATES]:
            dates = dates.unionByName(_folders(spark, DATES, folders[DATES])).distinct()
        folders |= {FACT: [*folders[FACT], added], DATES: [f"{root}/{DATES}/version={version}"]}
        dates.write.mode("overwrite").parquet(folders[DATES][0])
        _publish(spark, root, version, file, folders)


def _publish(spark: SparkSession, root: str, version: int, file: tuple[int | None, int | None], folders: dict[str, list[str]]) -> None:
    """Make a version visible: its manifest is a single file, which appears whole."""
    counts = reduce(DataFrame.unionByName, [
        _folders(spark, name, paths).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(file[0]).cast("int").alias(FILE[0]), F.lit(file[1]).cast("int").alias(FILE[1]), F.lit(name).alias("table_name"),
            F.array(*[F.lit(p) for p in paths]).alias("folders"), "row_count",
        )
        for name, paths in folders.items()
    ])
    counts.coalesce(1).write.mode("overwrite").parquet(f"{root}/manifests/version={version}")


def warehouse_publish(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Publish the warehouse once per monthly arrivals file; one row per version and table."""
    root = output_root or work_folder(spark, "warehouse_versions")
    publish_files(raw_tables(spark, folder), root)
    published = manifests(spark, root)
    newest = published.agg(F.max("version")).first()[0]
    return published.select("version", *FILE, "table_name", "row_count", (F.col("version") == F.lit(newest)).alias("is_current"))
