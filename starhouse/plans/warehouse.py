"""The star schema: one fact table of arrivals and four dimensions.

Builders take raw DataFrames and return the tables with their declared schemas; the jobs at
the bottom read the raw tables from a folder. Raw columns are always bound by name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starhouse.functions import date_key, iso_week_date, sas_date, strict_date
from starhouse.operators.shape import conform_schema, select_rename
from starhouse.plans.labels import country_list, label_catalog, last_per_key
from starhouse.sources.files import parquet_sink, register_views
from starhouse.sources.raw import read_raw


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


FACT_SCHEMA = _schema(
    ("cic_id", DoubleType()),
    ("arrive_date", DateType()),
    ("origin_country_code", DoubleType()),
    ("airport_code", StringType()),
    ("state_code", StringType()),
    ("departure_date", DateType()),
    ("mode", DoubleType()),
    ("visa", DoubleType()),
    ("visa_type", StringType()),
    ("occupation", StringType()),
    ("gender", StringType()),
    ("airline", StringType()),
    ("airline_flight_number", StringType()),
    ("date_of_birth_year", DoubleType()),
    ("admission_id_number", DoubleType()),
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

ARRIVAL_DATE_SCHEMA = _schema(
    ("arrival_date", DateType()),
    ("arrival_iso_date", StringType()),
    ("arrival_season", IntegerType()),
    ("arrival_sas_date", StringType()),
    ("arrival_day", IntegerType()),
    ("arrival_month", IntegerType()),
    ("arrival_year", IntegerType()),
)

AIRPORTS_SCHEMA = _schema(
    ("airport_code", StringType()),
    ("airport_name", StringType()),
    ("airport_type", StringType()),
    ("local_code", StringType()),
    ("coordinates", StringType()),
)

DEMOGRAPHICS_SCHEMA = _schema(
    ("state_code", StringType()),
    ("city", StringType()),
    ("male_population", FloatType()),
    ("female_population", FloatType()),
    ("total_population", IntegerType()),
    ("median_age", FloatType()),
    ("number_of_veterans", FloatType()),
    ("average_household_size", FloatType()),
    ("total_count", IntegerType()),
)

COUNTRY_TEMPERATURE_SCHEMA = _schema(
    ("temperature_date", DateType()),
    ("city", StringType()),
    ("country", StringType()),
    ("average_temperature", FloatType()),
    ("latitude", StringType()),
    ("longitude", StringType()),
    ("country_code", StringType()),
    ("country_name", StringType()),
)

# Names of the five warehouse tables and the schema each must have.
TABLE_SCHEMAS = {
    "fact_immigration_table": FACT_SCHEMA,
    "dimension_arrival_date_table": ARRIVAL_DATE_SCHEMA,
    "dimension_airports_table": AIRPORTS_SCHEMA,
    "dimension_demographics_table": DEMOGRAPHICS_SCHEMA,
    "dimension_countries_temperature_table": COUNTRY_TEMPERATURE_SCHEMA,
}

# Raw arrival column -> fact column, in fact order (dates are decoded separately).
FACT_SOURCES = {
    "cicid": "cic_id",
    "arrdate": "arrive_date",
    "i94res": "origin_country_code",
    "i94port": "airport_code",
    "i94addr": "state_code",
    "depdate": "departure_date",
    "i94mode": "mode",
    "i94visa": "visa",
    "visatype": "visa_type",
    "occup": "occupation",
    "gender": "gender",
    "airline": "airline",
    "fltno": "airline_flight_number",
    "biryear": "date_of_birth_year",
    "admnum": "admission_id_number",
}


def fact_columns(arrivals: DataFrame, sources: Iterable[str] = tuple(FACT_SOURCES)) -> list:
    """The fact table's column expressions over raw arrival rows, all or those made of ``sources``."""
    cols = []
    for src in sources:
        c, dst = F.col(src), FACT_SOURCES[src]
        if dst in ("arrive_date", "departure_date"):
            c = sas_date(c)
        cols.append(c.alias(dst))
    return cols


def build_fact(arrivals: DataFrame, sources: Iterable[str] = tuple(FACT_SOURCES)) -> DataFrame:
    """One fact row per arrival row: fifteen typed columns, or those made of ``sources``, both
    dates decoded, NaN as NULL."""
    sources = list(sources)
    schema = StructType([FACT_SCHEMA[FACT_SOURCES[c]] for c in sources])
    return conform_schema(arrivals.select(fact_columns(arrivals, sources)), schema)


def date_attributes(d) -> list:
    """The six calendar attributes of the arrival-date dimension for a date column."""
    return [
        d.alias("arrival_date"),
        iso_week_date(d).alias("arrival_iso_date"),
        F.quarter(d).alias("arrival_season"),
        date_key(d).alias("arrival_sas_date"),
        F.dayofmonth(d).alias("arrival_day"),
        F.month(d).alias("arrival_month"),
        F.year(d).alias("arrival_year"),
    ]


def build_arrival_dates(fact: DataFrame, distinct: bool = True) -> DataFrame:
    """Calendar attributes of arrival dates.

    With ``distinct`` (the default) there is one row per distinct non-NULL date, so the
    dimension can be joined without multiplying fact rows. Without it the grain is one row
    per fact row, repeats and NULL dates included. Distinct dates are found before the
    attributes are computed, so the shuffle carries one date column only.
    """
    dates = fact.select("arrive_date")
    if distinct:
        dates = dates.filter(F.col("arrive_date").isNotNull()).distinct()
    return conform_schema(dates.select(date_attributes(F.col("arrive_date"))), ARRIVAL_DATE_SCHEMA)


def build_airports(airports: DataFrame) -> DataFrame:
    """Five text columns per airport row, values unchanged, rows without IATA code kept."""
    mapping = {
        "iata_code": "airport_code",
        "name": "airport_name",
        "type": "airport_type",
        "local_code": "local_code",
        "coordinates": "coordinates",
    }
    return conform_schema(select_rename(airports, mapping), AIRPORTS_SCHEMA)


def build_demographics(demographics: DataFrame) -> DataFrame:
    """Nine typed columns per demographics row; head counts and ages as 32-bit floats."""
    mapping = {
        "State_Code": "state_code",
        "City": "city",
        "Male_Population": "male_population",
        "Female_Population": "female_population",
        "Total_Population": "total_population",
        "Median_Age": "median_age",
        "Number_of_Veterans": "number_of_veterans",
        "Average_Household_Size": "average_household_size",
        "Count": "total_count",
    }
    return conform_schema(select_rename(demographics, mapping), DEMOGRAPHICS_SCHEMA)


def build_country_temperature(temperatures: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly city temperatures with the country code found by lower-cased name.

    An inner equi-join: rows whose country matches no label drop out, and a label under two
    codes gives two rows. The country list is small and bounded by the label files, so the
    optimizer broadcasts it; the temperatures are never shuffled for this join.
    """
    temps = temperatures.select(
        strict_date(F.col("dt"), "yyyy-MM-dd").alias("temperature_date"),
        F.col("City").alias("city"),
        F.lower("Country").alias("country"),
        F.col("AverageTemperature").alias("average_temperature"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
    )
    names = countries.select(
        "country_code", F.lower("country_name").alias("country_key")
    )
    joined = temps.join(F.broadcast(names), temps["country"] == names["country_key"], "inner")
    return conform_schema(
        joined.withColumn("country_name", F.col("country")), COUNTRY_TEMPERATURE_SCHEMA
    )


def build_tables(
    arrivals: DataFrame,
    temperatures: DataFrame,
    demographics: DataFrame,
    airports: DataFrame,
    label_files: DataFrame,
) -> dict[str, DataFrame]:
    """All five warehouse tables, lazily, keyed by their table names."""
    fact = build_fact(arrivals)
    countries = country_list(last_per_key(label_catalog(label_files)))
    return {
        "fact_immigration_table": fact,
        "dimension_arrival_date_table": build_arrival_dates(fact),
        "dimension_airports_table": build_airports(airports),
        "dimension_demographics_table": build_demographics(demographics),
        "dimension_countries_temperature_table": build_country_temperature(temperatures, countries),
    }


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = ("arrivals", "city_temperatures", "city_demographics", "airport_codes", "label_files")
    return {n: read_raw(spark, folder, n) for n in names}


def warehouse_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    raw = raw_tables(spark, folder)
    return build_tables(
        raw["arrivals"],
        raw["city_temperatures"],
        raw["city_demographics"],
        raw["airport_codes"],
        raw["label_files"],
    )


def load_warehouse(tables: dict[str, DataFrame], root: str, spark: SparkSession) -> DataFrame:
    """Write each table to ``<root>/<name>`` (replacing earlier copies), register each
    under its name over the written files, and return ``(table_name, row_count)``.

    Row counts are read from the written files' footers, so the manifest costs no extra
    pass over the data. The load is idempotent: the same inputs give the same tables.
    """
    paths = parquet_sink(tables, root)
    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    register_views(stored)
    counts = None
    for name, df in stored.items():
        one = df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


# Jobs over a folder of raw tables.


def fact_immigration(spark: SparkSession, folder: str) -> DataFrame:
    return build_fact(read_raw(spark, folder, "arrivals"))


def dim_arrival_date(spark: SparkSession, folder: str) -> DataFrame:
    return build_arrival_dates(fact_immigration(spark, folder))


def dim_arrival_date_fact_grain(spark: SparkSession, folder: str) -> DataFrame:
    return build_arrival_dates(fact_immigration(spark, folder), distinct=False)


def dim_airports(spark: SparkSession, folder: str) -> DataFrame:
    return build_airports(read_raw(spark, folder, "airport_codes"))


def dim_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return build_demographics(read_raw(spark, folder, "city_demographics"))


def dim_country_temperature(spark: SparkSession, folder: str) -> DataFrame:
    countries = country_list(last_per_key(label_catalog(read_raw(spark, folder, "label_files"))))
    return build_country_temperature(read_raw(spark, folder, "city_temperatures"), countries)


def country_temperature_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Code, name, temperature and coordinates of every country-temperature row."""
    return dim_country_temperature(spark, folder).select(
        "country_code", "country_name", "average_temperature", "latitude", "longitude"
    )


def warehouse_load(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Build, write and register the five tables; return the manifest of row counts."""
    from starhouse.sources.workspace import work_folder

    root = output_root or work_folder(spark, "warehouse")
    return load_warehouse(warehouse_tables(spark, folder), root, spark)


# Reference SQL (DuckDB) for the shaping jobs, over the raw tables as views.

def _sas(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE DATE '1960-01-01' + CAST(floor({c}) AS INTEGER) END)"


def _nan(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


FACT_IMMIGRATION_SQL = f"""
SELECT {_nan('cicid')} AS cic_id, {_sas('arrdate')} AS arrive_date, {_nan('i94res')} AS origin_country_code,
       i94port AS airport_code, i94addr AS state_code, {_sas('depdate')} AS departure_date,
       {_nan('i94mode')} AS mode, {_nan('i94visa')} AS visa, visatype AS visa_type, occup AS occupation,
       gender, airline, fltno AS airline_flight_number, {_nan('biryear')} AS date_of_birth_year,
       {_nan('admnum')} AS admission_id_number
FROM arrivals
"""

_DATE_ATTRIBUTES = """
SELECT d AS arrival_date, strftime(d, '%G-%V-%u') AS arrival_iso_date,
       CAST(quarter(d) AS INTEGER) AS arrival_season, strftime(d, '%Y%m%d') AS arrival_sas_date,
       CAST(day(d) AS INTEGER) AS arrival_day, CAST(month(d) AS INTEGER) AS arrival_month,
       CAST(year(d) AS INTEGER) AS arrival_year
"""

DIM_ARRIVAL_DATE_SQL = (
    _DATE_ATTRIBUTES
    + f"FROM (SELECT DISTINCT {_sas('arrdate')} AS d FROM arrivals) WHERE d IS NOT NULL"
)

DIM_ARRIVAL_DATE_FACT_GRAIN_SQL = _DATE_ATTRIBUTES + f"FROM (SELECT {_sas('arrdate')} AS d FROM arrivals)"

DIM_AIRPORTS_SQL = """
SELECT iata_code AS airport_code, name AS airport_name, type AS airport_type, local_code, coordinates
FROM airport_codes
"""

DIM_DEMOGRAPHICS_SQL = f"""
SELECT State_Code AS state_code, City AS city, CAST({_nan('Male_Population')} AS FLOAT) AS male_population,
       CAST({_nan('Female_Population')} AS FLOAT) AS female_population, Total_Population AS total_population,
       CAST({_nan('Median_Age')} AS FLOAT) AS median_age, CAST({_nan('Number_of_Veterans')} AS FLOAT) AS number_of_veterans,
       CAST({_nan('Average_Household_Size')} AS FLOAT) AS average_household_size, Count AS total_count
FROM city_demographics
"""


# Loading from the raw files: comma CSV for arrivals, temperatures and airports, a
# semicolon file for demographics, and SAS label text. Columns are bound by header name
# and typed by these schemas; a file may carry more columns, in any order.

def _raw_schema(doubles: tuple, ints: tuple, names: list[str]) -> StructType:
    def kind(n):
        return DoubleType() if n in doubles else IntegerType() if n in ints else StringType()

    return StructType([StructField(n, kind(n), True) for n in names])


ARRIVALS_CSV_SCHEMA = _raw_schema(
    ("cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate", "i94bir",
     "i94visa", "count", "biryear", "admnum"),
    (),
    ["cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr",
     "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd",
     "entdepu", "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno",
     "visatype"],
)
TEMPERATURES_CSV_SCHEMA = _raw_schema(
    ("AverageTemperature", "AverageTemperatureUncertainty"), (),
    ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country", "Latitude", "Longitude"],
)
DEMOGRAPHICS_CSV_SCHEMA = _raw_schema(
    ("Median_Age", "Male_Population", "Female_Population", "Number_of_Veterans", "Foreign_born",
     "Average_Household_Size"),
    ("Total_Population", "Count"),
    ["City", "State", "Median_Age", "Male_Population", "Female_Population", "Total_Population",
     "Number_of_Veterans", "Foreign_born", "Average_Household_Size", "State_Code", "Race", "Count"],
)
AIRPORTS_CSV_SCHEMA = _raw_schema(
    ("elevation_ft",), (),
    ["ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region", "municipality",
     "gps_code", "iata_code", "local_code", "coordinates"],
)


def plain_names(df: DataFrame) -> DataFrame:
    """Columns named as the tables have them: ``State Code`` and ``Foreign-born`` become
    ``State_Code`` and ``Foreign_born``."""
    return df.toDF(*[re.sub(r"[^A-Za-z0-9]+", "_", c.strip()) for c in df.columns])


def load_from_files(
    spark: SparkSession,
    arrivals_csv: str,
    temperatures_csv: str,
    demographics_csv: str,
    airports_csv: str,
    label_files: str,
    root: str,
    demographics_sep: str = ";",
) -> DataFrame:
    """Read the raw files, build the five tables, write and register them, return the
    manifest. Empty fields are missing; no other text is treated as missing, so a real
    code such as the continent ``NA`` survives."""
    from starhouse.sources.files import csv_scan, text_scan

    tables = build_tables(
        csv_scan(spark, arrivals_csv, ARRIVALS_CSV_SCHEMA),
        csv_scan(spark, temperatures_csv, TEMPERATURES_CSV_SCHEMA),
        conform_schema(plain_names(csv_scan(spark, demographics_csv, sep=demographics_sep)), DEMOGRAPHICS_CSV_SCHEMA),
        csv_scan(spark, airports_csv, AIRPORTS_CSV_SCHEMA, multiline=True),
        text_scan(spark, label_files),
    )
    return load_warehouse(tables, root, spark)
