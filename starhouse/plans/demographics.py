"""City demographics rolled up to states.

The raw table has one row per city and population group, and repeats each city-level
figure on every group row. A city therefore contributes the largest value among its rows,
never the sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.sources.raw import read_raw

CITY_LEVEL = {
    "Total_Population": "total_population",
    "Male_Population": "male_population",
    "Female_Population": "female_population",
    "Number_of_Veterans": "veterans",
    "Foreign_born": "foreign_born",
}


def city_rows(demographics: DataFrame) -> DataFrame:
    """One row per (State_Code, City) with the largest non-NULL city-level values."""
    return demographics.groupBy("State_Code", "City").agg(
        *[F.max(c).alias(c) for c in (*CITY_LEVEL, "Median_Age")]
    )


def state_rollup(demographics: DataFrame) -> DataFrame:
    cities = city_rows(demographics)
    return cities.groupBy(F.col("State_Code").alias("state_code")).agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("Total_Population").cast("long").alias("total_population"),
        *[F.sum(F.col(c).cast("double")).alias(name) for c, name in CITY_LEVEL.items() if c != "Total_Population"],
        F.avg("Median_Age").alias("median_age_mean"),
    )


def demographics_state_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return state_rollup(read_raw(spark, folder, "city_demographics"))


DEMOGRAPHICS_STATE_ROLLUP_SQL = """
WITH c AS (SELECT State_Code, City, max(Total_Population) AS tp, max(Male_Population) AS mp,
                  max(Female_Population) AS fp, max(Number_of_Veterans) AS v, max(Foreign_born) AS fb,
                  max(Median_Age) AS ma
           FROM city_demographics GROUP BY ALL)
SELECT State_Code AS state_code, count(*) AS cities, CAST(sum(tp) AS BIGINT) AS total_population,
       sum(mp) AS male_population, sum(fp) AS female_population, sum(v) AS veterans,
       sum(fb) AS foreign_born, avg(ma) AS median_age_mean
FROM c GROUP BY ALL
"""


def group_shares(demographics: DataFrame) -> DataFrame:
    """Each population group's head count over its state's population."""
    distinct_rows = demographics.distinct()
    groups = distinct_rows.groupBy(F.col("State_Code").alias("state_code"), F.col("Race").alias("race")).agg(
        F.sum("Count").cast("long").alias("group_count")
    )
    population = (
        demographics.groupBy("State_Code", "City")
        .agg(F.max("Total_Population").alias("p"))
        .groupBy(F.col("State_Code").alias("state_code"))
        .agg(F.sum("p").cast("long").alias("state_population"))
    )
    return groups.join(population, "state_code", "left").select(
        "state_code", "race", "group_count", "state_population",
        F.when(F.col("state_population") != 0, F.col("group_count") / F.col("state_population")).alias("share"),
    )


def population_group_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return group_shares(read_raw(spark, folder, "city_demographics"))


POPULATION_GROUP_SHARE_BY_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM city_demographics),
g AS (SELECT State_Code AS state_code, Race AS race, CAST(sum(Count) AS BIGINT) AS group_count FROM d GROUP BY ALL),
c AS (SELECT State_Code, City, max(Total_Population) AS p FROM city_demographics GROUP BY ALL),
s AS (SELECT State_Code AS state_code, CAST(sum(p) AS BIGINT) AS state_population FROM c GROUP BY ALL)
SELECT g.state_code, race, group_count, state_population,
       CASE WHEN state_population <> 0 THEN group_count / state_population END AS share
FROM g LEFT JOIN s ON g.state_code IS NOT DISTINCT FROM s.state_code
"""
