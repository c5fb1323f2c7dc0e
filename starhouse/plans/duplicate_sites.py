"""Airport sites that are probably the same place listed twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.linkage import scored_pairs
from starhouse.plans.airport_history import COORDINATES
from starhouse.plans.airports import EARTH_RADIUS_KM
from starhouse.sources.raw import read_raw
from starhouse.sources.workspace import shared_root

APART_KM = 4.0  # sites further apart are never compared
PROBABLE = 0.5
CODES = ("iata_code", "local_code", "gps_code")
COMPARED = ("name", "type", "municipality", *CODES, "x", "y", "z")


def located(sites: DataFrame) -> DataFrame:
    """Sites whose coordinates are in range, with their place in kilometres from the earth's
    centre, which has no edge at the poles or the date line."""
    longitude, latitude = (F.radians(F.regexp_extract("coordinates", COORDINATES, i).try_cast("double")) for i in (1, 2))
    placed = sites.filter(F.col("coordinates").rlike(COORDINATES)).withColumns({"_lon": longitude, "_lat": latitude})
    return placed.filter(F.abs(F.degrees("_lon")).between(0, 180) & F.abs(F.degrees("_lat")).between(0, 90)).select(
        "ident", F.trim(F.lower(F.coalesce("name", F.lit("")))).alias("name"), "type", F.lower(F.trim("municipality")).alias("municipality"), *CODES,
        (EARTH_RADIUS_KM * F.cos("_lat") * F.cos("_lon")).alias("x"), (EARTH_RADIUS_KM * F.cos("_lat") * F.sin("_lon")).alias("y"),
        (EARTH_RADIUS_KM * F.sin("_lat")).alias("z"),
    )


def duplicate_sites(sites: DataFrame) -> DataFrame:
    """``(ident, other_ident, distance_km, score, probability)`` of probable duplicates.

    Sites are compared within the cells of a grid: each lies in one cell, and is also set
    beside the sites of all cells that it is within ``APART_KM`` of. How name, distance, codes, type and municipality agree is weighed by how
    often they do among matches and among others, which the pairs themselves tell. Sites
    that are equal in all this are not compared with each other: each is paired with the
    first of them, with probability 1, and only that one with the rest.
    """
    shared_root(sites.sparkSession)
    places = located(sites)
    equal = places.groupBy(*COMPARED).agg(F.min("ident").alias("first_ident"), F.count(F.lit(1)).alias("n"))
    single = equal.withColumnRenamed("first_ident", "ident").drop("n").checkpoint()

    # A stretch of twice APART_KM around a site touches two cells of that width on each axis.
    here = single.select("*", *[F.floor(F.col(a) / (2 * APART_KM)).cast("int").alias(f"c{a}") for a in "xyz"])
    around = single.select(*[F.col(c).alias(f"other_{c}") for c in single.columns])
    for a in "xyz":
        first = F.floor(F.col(f"other_{a}") / (2 * APART_KM) - 0.5).cast("int")
        around = around.withColumn(f"c{a}", F.explode(F.array(first, first + 1)))
    distance = F.sqrt(reduce(Column.__add__, [(F.col(a) - F.col(f"other_{a}")) ** 2 for a in "xyz"]))
    # Both sides grow with the sites, but small files make them look fit for a broadcast.
    pairs = here.join(around.hint("merge"), ["cx", "cy", "cz"]).filter("ident < other_ident").withColumn("distance_km", distance).filter(
        F.col("distance_km") <= APART_KM
    )

    def same(c: str) -> Column:
        return F.coalesce(F.col(c) == F.col(f"other_{c}"), F.lit(False))

    longest = F.greatest(F.length("name"), F.length("other_name"), F.lit(1))
    alike = 1 - F.levenshtein("name", "other_name") / longest
    comparable = reduce(Column.__or__, [F.col(c).isNotNull() & F.col(f"other_{c}").isNotNull() for c in CODES])
    scored = scored_pairs(pairs, {
        "name": (F.when(alike >= 0.8, 2).when(alike >= 0.5, 1).otherwise(0), 3),
        "distance": (F.when(F.col("distance_km") < 0.5, 2).when(F.col("distance_km") < 1.5, 1).otherwise(0), 3),
        "codes": (F.when(reduce(Column.__or__, [same(c) for c in CODES]), 2).when(comparable, 0).otherwise(1), 3),
        "type": (same("type").cast("int"), 2),
        "municipality": (same("municipality").cast("int"), 2),
    })
    columns = ["ident", "other_ident", "distance_km", "score", "probability"]
    null_safe = reduce(Column.__and__, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in COMPARED])
    copies = equal.filter("n > 1").alias("b").join(places.alias("a").hint("merge"), null_safe).filter("a.ident <> b.first_ident").select(
        F.col("b.first_ident").alias("ident"), F.col("a.ident").alias("other_ident"), F.lit(0.0).alias("distance_km"),
        F.lit(None).cast("double").alias("score"), F.lit(1.0).alias("probability"),
    )
    return scored.filter(F.col("probability") >= PROBABLE).select(columns).unionByName(copies)


def airport_duplicate_sites(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_sites(read_raw(spark, folder, "airport_codes"))
