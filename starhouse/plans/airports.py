"""Airport list reports and the match between ports of entry and airport codes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans.labels import latest_labels, port_list
from starhouse.sources.raw import read_raw
from starhouse.sources.workspace import shared_root

EARTH_RADIUS_KM = 6371.0


def airports_by_region_type(spark: SparkSession, folder: str) -> DataFrame:
    """Sites per country, region and type; how many carry an IATA code; highest elevation."""
    a = read_raw(spark, folder, "airport_codes")
    elevation = F.nanvl("elevation_ft", F.lit(None).cast("double"))
    return a.groupBy("iso_country", "iso_region", "type").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count("iata_code").alias("with_iata"),
        F.max(elevation).alias("max_elevation_ft"),
    )


AIRPORTS_BY_REGION_TYPE_SQL = """
SELECT iso_country, iso_region, type, count(*) AS sites, count(iata_code) AS with_iata,
       max(CASE WHEN isnan(elevation_ft) THEN NULL ELSE elevation_ft END) AS max_elevation_ft
FROM airport_codes GROUP BY ALL
"""


def port_airport_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every listed port code: its label, arrivals using it and airport sites sharing it.

    Both counts are aggregated per code before joining the port list, so the hot port's
    rows are reduced inside each task and never meet in one join partition.
    """
    ports = port_list(latest_labels(spark, folder))
    arrivals = read_raw(spark, folder, "arrivals").groupBy(
        F.col("i94port").alias("city_airport_code")
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    sites = read_raw(spark, folder, "airport_codes").groupBy(
        F.col("iata_code").alias("city_airport_code")
    ).agg(F.count(F.lit(1)).alias("airport_sites"))
    return (
        ports.join(arrivals, "city_airport_code", "left")
        .join(sites, "city_airport_code", "left")
        .select(
            "city_airport_code",
            F.col("city_name").alias("port_name"),
            F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
            F.coalesce("airport_sites", F.lit(0)).alias("airport_sites"),
        )
    )


# Nearest temperature city ---------------------------------------------------------------


def parse_degrees(text: Column) -> Column:
    """'57.05N' to 57.05 and '10.33W' to -10.33; anything else gives NULL."""
    m = F.regexp_extract(text, r"^\s*([0-9]+(?:\.[0-9]+)?)\s*([NSEWnsew])\s*$", 1)
    h = F.upper(F.regexp_extract(text, r"^\s*([0-9]+(?:\.[0-9]+)?)\s*([NSEWnsew])\s*$", 2))
    v = F.when(m != "", m.cast("double"))
    return F.when(h.isin("S", "W"), -v).otherwise(v)


def _hav(x: Column) -> Column:
    return F.pow(F.sin(x / 2), 2)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km; inputs in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    h = _hav(p2 - p1) + F.cos(p1) * F.cos(p2) * _hav(F.radians(lon2 - lon1))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def nearest_points(
    queries: DataFrame, points: DataFrame, point_keys: list[str], cell_deg: float = 2.0
) -> DataFrame:
    """Exact nearest point for each query point, without comparing all pairs.

    Points are placed in a grid of ``cell_deg`` cells. In round k each unresolved query is
    joined only with the points of the cells within k rings of its own cell; its best
    candidate is final once its distance is no more than a lower bound on the distance to
    any cell outside those rings. Resolved queries leave the loop, so later, wider rounds
    see only the few queries far from every point. Ties go to the smallest point key.

    ``queries`` has ``qid``, ``qlat``, ``qlon``; ``points`` has ``plat``, ``plon`` and the
    ``point_keys``. Returns ``qid``, the point keys and ``distance_km``.
    """
    spark = queries.sparkSession
    cells_lon = int(round(360 / cell_deg))
    cells_lat = int(math.ceil(180 / cell_deg))
    pts = points.select(
        "*",
        F.least(F.floor((F.col("plat") + 90) / cell_deg).cast("int"), F.lit(cells_lat - 1)).alias("ci"),
        F.pmod(F.floor((F.col("plon") + 180) / cell_deg).cast("int"), F.lit(cells_lon)).alias("cj"),
    )
    pending = queries.select(
        "qid", "qlat", "qlon",
        F.least(F.floor((F.col("qlat") + 90) / cell_deg).cast("int"), F.lit(cells_lat - 1)).alias("qi"),
        F.pmod(F.floor((F.col("qlon") + 180) / cell_deg).cast("int"), F.lit(cells_lon)).alias("qj"),
    )
    results = []
    k = 1
    while True:
        ring = F.sequence(F.lit(-k), F.lit(k))
        wraps = (2 * k + 1) >= cells_lon
        di = F.explode(ring).alias("di")
        cand_cells = pending.select("*", di).select(
            "*", F.explode(ring if not wraps else F.sequence(F.lit(0), F.lit(cells_lon - 1))).alias("dj")
        ).select(
            "qid", "qlat", "qlon",
            (F.col("qi") + F.col("di")).alias("ci"),
            (F.pmod(F.col("qj") + F.col("dj"), F.lit(cells_lon)) if not wraps else F.col("dj")).alias("cj"),
        ).filter((F.col("ci") >= 0) & (F.col("ci") < cells_lat)).distinct()
        cand = cand_cells.join(pts, ["ci", "cj"]).select(
            "qid", "qlat", "qlon", *point_keys,
            great_circle_km(F.col("qlat"), F.col("qlon"), F.col("plat"), F.col("plon")).alias("distance_km"),
        )
        best = cand.groupBy("qid", "qlat", "qlon").agg(
            F.min(F.struct("distance_km", *point_keys)).alias("b")
        )
        # Lower bound on the distance to any point outside the rings searched.
        span = math.radians(min(k * cell_deg, 180.0))
        lat_bound = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sin(span / 2)))
        searched_all = wraps and k * cell_deg >= 180
        if searched_all:
            bound = F.lit(float("inf"))
        elif wraps:
            bound = F.lit(lat_bound)
        else:
            lat_hi = F.least(F.abs(F.col("qlat")) + (k + 1) * cell_deg, F.lit(90.0))
            cos_min = F.cos(F.radians(lat_hi))
            h = F.cos(F.radians(F.col("qlat"))) * cos_min * F.lit(math.sin(span / 2) ** 2)
            lon_bound = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
            bound = F.least(F.lit(lat_bound), lon_bound)
        judged = best.select("qid", "b", (F.col("b.distance_km") < bound).alias("done")).checkpoint()
        done = judged.filter("done").select("qid", "b.*")
        results.append(done)
        if searched_all:
            break
        pending = pending.join(judged.filter("done").select("qid"), "qid", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        k = k * 2
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def airport_nearest_temperature_city(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest temperature-measured city of every large airport, by great-circle km."""
    shared_root(spark)
    coords = r"^\s*(-?[0-9]+(?:\.[0-9]+)?)\s*,\s*(-?[0-9]+(?:\.[0-9]+)?)\s*$"
    airports = (
        read_raw(spark, folder, "airport_codes")
        .filter(F.col("type") == "large_airport")
        .select(
            F.col("ident").alias("qid"),
            F.regexp_extract("coordinates", coords, 2).alias("lat_t"),
            F.regexp_extract("coordinates", coords, 1).alias("lon_t"),
        )
        .filter((F.col("lat_t") != "") & (F.col("lon_t") != ""))
        .select("qid", F.col("lat_t").cast("double").alias("qlat"), F.col("lon_t").cast("double").alias("qlon"))
        .filter(F.col("qlat").between(-90, 90) & F.col("qlon").between(-180, 180))
    )
    cities = (
        read_raw(spark, folder, "city_temperatures")
        .select("City", "Country", "Latitude", "Longitude")
        .distinct()
        .select("*", parse_degrees(F.col("Latitude")).alias("plat"), parse_degrees(F.col("Longitude")).alias("plon"))
        .filter(F.col("plat").isNotNull() & F.col("plon").isNotNull())
    )
    near = nearest_points(airports, cities, ["City", "Country", "Latitude", "Longitude"])
    return near.select(F.col("qid").alias("ident"), "City", "Country", "distance_km")
