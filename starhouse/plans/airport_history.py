"""Airport sites over time: versions of the airports dimension, and a check of coordinates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.plans.warehouse import AIRPORTS_SCHEMA, FACT_IMMIGRATION_SQL, build_fact
from starhouse.sources.raw import read_raw

ATTRIBUTES = AIRPORTS_SCHEMA.fieldNames()


def airport_versions(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of a site, with the dates between which it held.

    ``sites`` gives first versions, valid from no stated date; ``changes`` give complete new
    states from ``changed_on`` on, in whatever order they were received. The change received
    last counts among those of one site and day, and one that alters nothing makes no version.
    """
    dated = [F.col("ident"), F.col("changed_on").alias("valid_from"), F.col("change_id")]
    first = sites.withColumns({"changed_on": F.lit(None).cast("date"), "change_id": F.lit(None).cast("long")})
    state = F.struct(*[F.col(source).alias(name) for source, name in
                       zip(("iata_code", "name", "type", "local_code", "coordinates"), ATTRIBUTES)])
    states = (
        first.select(*dated, state.alias("state"))
        .unionByName(changes.filter("changed_on IS NOT NULL").select(*dated, state.alias("state")))
        .groupBy("ident", "valid_from")
        .agg(F.max_by("state", F.struct("change_id", "state")).alias("state"))
    )
    by_day = Window.partitionBy("ident").orderBy(F.col("valid_from").asc_nulls_first())
    versions = states.withColumn("before", F.lag("state").over(by_day)).filter(
        F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))
    )
    return versions.withColumn("valid_to", F.lead("valid_from").over(by_day)).select(
        "ident", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "state.*"
    )


def dim_airports_history(spark: SparkSession, folder: str) -> DataFrame:
    return airport_versions(read_raw(spark, folder, "airport_codes"), read_raw(spark, folder, "airport_changes"))


DIM_AIRPORTS_HISTORY_SQL = """
WITH states AS (
  SELECT ident, NULL::DATE AS valid_from, iata_code, name, type, local_code, coordinates FROM airport_codes
  UNION ALL
  SELECT ident, changed_on, iata_code, name, type, local_code, coordinates FROM airport_changes
  QUALIFY row_number() OVER (PARTITION BY ident, changed_on ORDER BY change_id DESC) = 1),
marked AS (
  SELECT *, row(iata_code, name, type, local_code, coordinates) AS s, lag(s) OVER w AS p, row_number() OVER w AS n
  FROM states WINDOW w AS (PARTITION BY ident ORDER BY valid_from NULLS FIRST)),
versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY ident ORDER BY valid_from NULLS FIRST) AS valid_to
  FROM marked WHERE n = 1 OR s IS DISTINCT FROM p)
SELECT ident, valid_from, valid_to, valid_to IS NULL AS is_current, iata_code AS airport_code,
       name AS airport_name, type AS airport_type, local_code, coordinates
FROM versions
"""

def airports_as_of(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Each fact row with the airport site as it was on the day of arrival.

    ``sites`` counts the ``versions`` that held on ``arrive_date`` under the row's
    ``airport_code``; the one with the smallest ``ident`` gives the site's columns. Without
    any, ``sites`` is 0 and they are NULL.

    Versions are looked up once for each port and day, not for each arrival, and the result
    is joined on both, so a port with very many arrivals is spread over tasks by day.
    """
    rows = fact.select("cic_id", "arrive_date", "airport_code")
    days = rows.select("arrive_date", "airport_code").dropna().distinct()
    held = (F.coalesce(F.col("valid_from") <= F.col("arrive_date"), F.lit(True))
            & F.coalesce(F.col("arrive_date") < F.col("valid_to"), F.lit(True)))
    site = F.struct("ident", "airport_name", "airport_type", "valid_from")
    found = days.join(versions, "airport_code").filter(held).groupBy("arrive_date", "airport_code").agg(
        F.count(F.lit(1)).alias("sites"), F.min_by(site, "ident").alias("site")
    )
    return rows.join(found, ["arrive_date", "airport_code"], "left").select(
        "cic_id", "arrive_date", "airport_code", F.coalesce("sites", F.lit(0)).cast("long").alias("sites"), "site.*"
    )


def fact_airport_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return airports_as_of(build_fact(read_raw(spark, folder, "arrivals")), dim_airports_history(spark, folder))


FACT_AIRPORT_AS_OF_SQL = f"""
WITH fact AS ({FACT_IMMIGRATION_SQL}), versions AS ({DIM_AIRPORTS_HISTORY_SQL}),
found AS (
  SELECT day.arrive_date, day.airport_code, ident, airport_name, airport_type, valid_from,
         count(*) OVER (PARTITION BY day.arrive_date, day.airport_code) AS sites
  FROM (SELECT DISTINCT arrive_date, airport_code FROM fact) AS day
  JOIN versions ON versions.airport_code = day.airport_code
   AND (valid_from IS NULL OR valid_from <= arrive_date) AND (valid_to IS NULL OR arrive_date < valid_to)
  QUALIFY row_number() OVER (PARTITION BY day.arrive_date, day.airport_code ORDER BY ident) = 1)
SELECT cic_id, fact.arrive_date, fact.airport_code, coalesce(sites, 0) AS sites, ident, airport_name, airport_type, valid_from
FROM fact LEFT JOIN found ON found.arrive_date = fact.arrive_date AND found.airport_code = fact.airport_code
"""

NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
COORDINATES = rf"^ *({NUMBER}) *, *({NUMBER}) *\z"


def coordinate_problems(sites: DataFrame) -> DataFrame:
    """Rows whose ``coordinates`` are no ``longitude, latitude`` text (``unparsed``) or lie
    outside 180 and 90 degrees (``out_of_range``)."""
    text = F.col("coordinates")
    longitude, latitude = (F.regexp_extract(text, COORDINATES, i).try_cast("double") for i in (1, 2))
    problem = F.when(F.coalesce(~text.rlike(COORDINATES), F.lit(True)), "unparsed").when(
        (F.abs(longitude) > 180) | (F.abs(latitude) > 90), "out_of_range"
    )
    return sites.withColumn("problem", problem).filter("problem IS NOT NULL")


def airport_coordinate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Bad coordinates among airport sites and reported changes to them."""
    sites = read_raw(spark, folder, "airport_codes").withColumn("change_id", F.lit(None).cast("long"))
    columns = ["ident", "change_id", "coordinates"]
    tables = [sites.select(columns), read_raw(spark, folder, "airport_changes").select(columns)]
    return coordinate_problems(reduce(DataFrame.unionByName, tables))


AIRPORT_COORDINATE_CHECK_SQL = """
WITH t AS (
  SELECT ident, NULL::BIGINT AS change_id, coordinates FROM airport_codes
  UNION ALL SELECT ident, change_id, coordinates FROM airport_changes),
p AS (
  SELECT *, string_split(coordinates, ',') AS parts,
         len(parts) = 2 AND list_bool_and([regexp_full_match(trim(x), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                                           FOR x IN parts]) AS good FROM t)
SELECT ident, change_id, coordinates, CASE WHEN good THEN 'out_of_range' ELSE 'unparsed' END AS problem
FROM p
WHERE good IS NOT TRUE OR abs(TRY_CAST(trim(parts[1]) AS DOUBLE)) > 180 OR abs(TRY_CAST(trim(parts[2]) AS DOUBLE)) > 90
"""
