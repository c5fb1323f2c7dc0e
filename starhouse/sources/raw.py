"""Raw input tables stored as Parquet, one ``<name>.parquet`` per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The five raw inputs of the warehouse load.
RAW_TABLES = ("arrivals", "city_temperatures", "city_demographics", "airport_codes", "label_files")

# The four tabular inputs that profiling covers (label files are text).
PROFILED_TABLES = ("arrivals", "city_temperatures", "city_demographics", "airport_codes")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table. Columns are bound by name, so later selects prune the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
