"""Cities with what the other sources know of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans.labels import latest_labels, port_list
from starhouse.sources.raw import read_raw

CITY = ["city", "state_code"]
PORT_PLACE = r"(?s)^(.*), *([^ ,]+)[^,]*\z"  # 'GULL BAY, MN (BPS)': all before the last comma, and the word after it


def place(city: Column, state: Column) -> list[Column]:
    """The form in which city and state names are compared."""
    return [F.lower(F.trim(city)).alias("city"), F.upper(F.trim(state)).alias("state_code")]


def city_profiles(demographics: DataFrame, ports: DataFrame, arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per city and state of ``demographics``: its population, how many port codes
    are labelled with it, the distinct records that arrived there, and its airport sites.

    Names match whatever their case and outer spaces. Each source is counted per city before
    it is joined, so a city's rows never multiply.
    """
    cities = demographics.groupBy(*place(F.col("City"), F.col("State_Code"))).agg(F.max("Total_Population").alias("total_population"))
    named = ports.select("city_airport_code", *place(*[F.regexp_extract("city_name", PORT_PLACE, i) for i in (1, 2)]))
    counted = named.groupBy(*CITY).agg(F.count(F.lit(1)).alias("ports"))
    # The code list doesn't grow with the data.
    arrived = arrivals.select("i94port", "cicid").join(F.broadcast(named), F.col("i94port") == F.col("city_airport_code")).groupBy(*CITY).agg(
        F.count_distinct("cicid").alias("arrivals")
    )
    region = F.regexp_extract("iso_region", r"(?s)^[^-]*-(.*)\z", 1)
    sites = airports.groupBy(*place(F.col("municipality"), region)).agg(F.count(F.lit(1)).alias("airports"))
    for counts in (counted, arrived, sites):
        cities = cities.join(counts, CITY, "left")
    return cities.select(*CITY, "total_population", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ports", "arrivals", "airports")])


def city_profile(spark: SparkSession, folder: str) -> DataFrame:
    return city_profiles(
        read_raw(spark, folder, "city_demographics"), port_list(latest_labels(spark, folder)),
        read_raw(spark, folder, "arrivals"), read_raw(spark, folder, "airport_codes"),
    )
