"""Quality checks of the warehouse tables: missing values, types, duplicates, references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions import whole_number_text
from starhouse.operators import quality
from starhouse.plans import warehouse
from starhouse.sources.files import table_scan
from starhouse.sources.raw import read_raw
from starhouse.sources.workspace import work_folder

# Columns of the fact table that must never be missing.
REQUIRED = {"fact_immigration_table": ("cic_id", "arrive_date", "admission_id_number")}


def reference_checks(tables: dict[str, DataFrame]) -> dict[str, list]:
    """The fact's four foreign keys against their dimensions."""
    fact = tables["fact_immigration_table"]
    return {"fact_immigration_table": [
        (tables["dimension_arrival_date_table"], fact["arrive_date"], "arrive_date", "arrival_date"),
        (tables["dimension_airports_table"], fact["airport_code"], "airport_code", "airport_code"),
        (tables["dimension_demographics_table"], fact["state_code"], "state_code", "state_code"),
        (tables["dimension_countries_temperature_table"],
         whole_number_text(fact["origin_country_code"]), "origin_country_code", "country_code"),
    ]}


def report_on(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.quality_report(
        tables, warehouse.TABLE_SCHEMAS, REQUIRED, reference_checks(tables)
    )


def quality_report(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Load the warehouse, then check the five stored tables."""
    root = output_root or work_folder(spark, "warehouse")
    warehouse.warehouse_load(spark, folder, root).collect()
    stored = {name: table_scan(spark, name, root) for name in warehouse.TABLE_SCHEMAS}
    return report_on(stored)


def warehouse_reopen_check(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Load the warehouse, then reopen the stored tables in a fresh session and check them.

    The new session shares no views with the loading one, so the report depends only on
    what storage holds.
    """
    root = output_root or work_folder(spark, "warehouse")
    warehouse.warehouse_load(spark, folder, root).collect()
    fresh = spark.newSession()
    stored = {name: table_scan(fresh, name, root) for name in warehouse.TABLE_SCHEMAS}
    return report_on(stored)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.build_fact(read_raw(spark, folder, "arrivals"))


def check_missing(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_missing(_fact(spark, folder))


def check_airport_references(spark: SparkSession, folder: str) -> DataFrame:
    fact = _fact(spark, folder)
    dim = warehouse.dim_airports(spark, folder)
    return quality.check_references(fact, dim, fact["airport_code"], "airport_code").select(
        "cic_id", "airport_code"
    )


def check_state_references(spark: SparkSession, folder: str) -> DataFrame:
    fact = _fact(spark, folder)
    dim = warehouse.dim_demographics(spark, folder)
    return quality.check_references(fact, dim, fact["state_code"], "state_code").select(
        "cic_id", "state_code"
    )


def check_country_references(spark: SparkSession, folder: str) -> DataFrame:
    fact = _fact(spark, folder)
    dim = warehouse.dim_country_temperature(spark, folder)
    return quality.check_references(
        fact, dim, whole_number_text(fact["origin_country_code"]), "country_code"
    ).select("cic_id", "origin_country_code")


def check_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_distribution(
        warehouse.dim_demographics(spark, folder), "median_age", "dimension_demographics_table"
    )


def check_samples(spark: SparkSession, folder: str, per_check: int = 100) -> DataFrame:
    """Up to ``per_check`` violating fact rows for each reference check.

    The limit is the feature here: each check's rows are cut to a sample after the anti
    join, and the sample is any of them.
    """
    checks = {
        "check_airport_references": check_airport_references,
        "check_state_references": check_state_references,
        "check_country_references": check_country_references,
    }
    out = None
    for name, fn in checks.items():
        rows = fn(spark, folder).select(
            F.lit("fact_immigration_table").alias("table_name"),
            F.lit(name).alias("check_name"),
            "cic_id",
        ).limit(per_check)
        out = rows if out is None else out.unionByName(rows)
    return out


CHECK_AIRPORT_REFERENCES_SQL = """
SELECT cicid AS cic_id, i94port AS airport_code FROM arrivals
WHERE i94port IS NULL OR i94port NOT IN (SELECT iata_code FROM airport_codes WHERE iata_code IS NOT NULL)
"""

CHECK_STATE_REFERENCES_SQL = """
SELECT cicid AS cic_id, i94addr AS state_code FROM arrivals
WHERE i94addr IS NULL OR i94addr NOT IN (SELECT State_Code FROM city_demographics WHERE State_Code IS NOT NULL)
"""

CHECK_DISTRIBUTION_SQL = """
SELECT 'dimension_demographics_table' AS table_name, CAST(Median_Age AS FLOAT) AS median_age,
       count(*) AS value_count
FROM city_demographics GROUP BY 2
"""

