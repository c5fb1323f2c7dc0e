"""Fact rows read through the code lists: decoded labels, unknown codes, validation,
and the star join of the fact with its four dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions import is_missing, sas_date, whole_number_text
from starhouse.plans import labels as L
from starhouse.plans.records import current_arrivals
from starhouse.plans.warehouse import (
    FACT_SOURCES, FACT_COLUMNS,
    build_airports,
    build_arrival_dates,
    build_country_temperature,
    build_demographics,
    build_fact,
)
from starhouse.sources.files import register_views
from starhouse.sources.raw import read_raw
from starhouse.sources.workspace import work_folder

# Code lists are bounded by the label files, which do not grow with the data, so they are
# broadcast to the fact rows instead of shuffling the fact.


def decode(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Label country, port, mode, visa and state of each fact row.

    A non-NULL state code missing from the list takes the label of the list's catch-all
    code 99; any other unmatched or NULL code gives NULL.
    """
    spark = fact.sparkSession
    countries = L.country_list(latest)
    ports = L.port_list(latest)
    modes = L.mode_list(latest)
    states = L.state_list(latest)
    other_state = states.filter(F.col("state_code") == L.OTHER_STATE_CODE).select(
        F.col("state_name").alias("other_state_name")
    )
    visas = L.visa_list(spark)
    f = fact.select(
        "*",
        whole_number_text(F.col("origin_country_code")).alias("_country"),
        whole_number_text(F.col("mode")).alias("_mode"),
        whole_number_text(F.col("visa")).alias("_visa"),
    )
    out = (
        f.join(F.broadcast(countries), f["_country"] == countries["country_code"], "left")
        .join(F.broadcast(ports), f["airport_code"] == ports["city_airport_code"], "left")
        .join(F.broadcast(modes), f["_mode"] == modes["mode_code"], "left")
        .join(F.broadcast(visas), f["_visa"] == visas["visa_code"], "left")
        .join(F.broadcast(states), f["state_code"] == states["state_code"], "left")
        # One catch-all label at most: a left join keeps every row when the list lacks one.
        .join(F.broadcast(other_state), F.lit(True), "left")
    )
    return out.select(
        *[f[c] for c in fact.columns],
        F.col("country_name").alias("origin_country_name"),
        F.col("city_name").alias("port_name"),
        "mode_name",
        "visa_name",
        F.when(f["state_code"].isNull(), None)
        .otherwise(F.coalesce("state_name", "other_state_name"))
        .alias("state_name"),
    )


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    fact = build_fact(read_raw(spark, folder, "arrivals"))
    return decode(fact, L.latest_labels(spark, folder)).select(
        "cic_id", "origin_country_name", "port_name", "mode_name", "visa_name", "state_name"
    )


def arrivals_by_mode_and_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current records per travel mode label and intended state label."""
    fact = build_fact(current_arrivals(read_raw(spark, folder, "arrivals"), FACT_SOURCES))
    return (
        decode(fact, L.latest_labels(spark, folder))
        .groupBy("mode_name", "state_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def unknown_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival code values missing from their label lists, with the rows holding each.

    The checked columns are unpivoted and counted per (column, code) before the lists are
    consulted, so the anti join sees one row per distinct code.
    """
    a = read_raw(spark, folder, "arrivals")
    checked = [
        ("i94cit", L.COUNTRY_FORMAT, whole_number_text(F.col("i94cit"))),
        ("i94res", L.COUNTRY_FORMAT, whole_number_text(F.col("i94res"))),
        ("i94port", L.PORT_FORMAT, F.col("i94port")),
        ("i94addr", L.STATE_FORMAT, F.col("i94addr")),
        ("i94mode", L.MODE_FORMAT, whole_number_text(F.col("i94mode"))),
    ]
    values = a.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(fmt).alias("format"), c.alias("code"))
                      for n, fmt, c in checked])
        ).alias("v")
    ).select("v.*").filter(F.col("code").isNotNull())
    counts = values.groupBy("column_name", "format", "code").agg(F.count(F.lit(1)).alias("rows"))
    listed = L.latest_labels(spark, folder).select("format", "code")
    return counts.join(F.broadcast(listed), ["format", "code"], "left_anti").select("column_name", "code", "rows")


def port_state_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per port, the arrivals that state an intended state, and those whose state is not the
    one the port lies in: the first word after the last comma of the port's label.

    Text that is no code of the state list, or 99, names no state. Records are reduced to one
    row per port and id first, so a port with many rows spreads over tasks.
    """
    latest = L.latest_labels(spark, folder)
    states = L.state_list(latest).filter(F.col("state_code") != L.OTHER_STATE_CODE).select("state_code")
    ports = L.port_list(latest).select(
        "city_airport_code", F.regexp_extract("city_name", r",\s*([^\s,]+)[^,]*\z", 1).alias("port_state")
    )
    ports = ports.join(F.broadcast(states), F.col("port_state") == F.col("state_code"), "left_semi")
    a = read_raw(spark, folder, "arrivals").select(
        "cicid", F.col("i94port").alias("city_airport_code"), F.upper(F.trim("i94addr")).alias("state_code")
    )
    return (
        a.join(F.broadcast(ports), "city_airport_code")
        .join(F.broadcast(states), "state_code", "left_semi")
        .groupBy("city_airport_code", "port_state", "cicid")
        .agg(F.max(F.col("state_code") != F.col("port_state")).alias("differs"))
        .groupBy("city_airport_code", "port_state")
        .agg(F.count("cicid").alias("compared"), F.count_if("differs").alias("mismatched"))
    )


# Validation rules for raw arrival rows, each named; a row may fail several.
def validation_failures(arrivals: DataFrame, latest: DataFrame) -> DataFrame:
    """Raw rows with ``reasons``: the sorted names of the rules they fail (may be empty)."""
    ports = latest.filter(F.col("format") == L.PORT_FORMAT).select(F.col("code").alias("_port"), F.lit(True).alias("_port_ok"))
    countries = latest.filter(F.col("format") == L.COUNTRY_FORMAT).select(
        F.col("code").alias("_cty"), F.lit(True).alias("_cty_ok")
    )
    res = F.nanvl("i94res", F.lit(None).cast("double"))
    res_text = F.when(res == F.floor(res), whole_number_text(res))
    a = arrivals.select("*", res_text.alias("_res"))
    a = a.join(F.broadcast(ports), a["i94port"] == ports["_port"], "left").join(
        F.broadcast(countries), a["_res"] == countries["_cty"], "left"
    )
    arr_missing = is_missing(F.col("arrdate"))
    dep_missing = is_missing(F.col("depdate"))
    rules = [
        ("missing_id", is_missing(F.col("cicid"))),
        ("missing_arrival", arr_missing),
        ("bad_visa", ~F.coalesce(F.col("i94visa").isin(1.0, 2.0, 3.0), F.lit(False))),
        ("bad_mode", F.col("i94mode").isNotNull() & ~F.coalesce(F.col("i94mode").isin(1.0, 2.0, 3.0, 9.0), F.lit(False))),
        ("departs_before_arrival", ~arr_missing & ~dep_missing & (F.col("depdate") < F.col("arrdate"))),
        ("unknown_port", F.col("_port_ok").isNull()),
        ("unknown_country", F.col("_cty_ok").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules)]))
    return a.select(*[arrivals[c] for c in arrivals.columns], reasons.alias("reasons"))


def validate_arrivals(arrivals: DataFrame, latest: DataFrame, root: str) -> DataFrame:
    """Write passing rows to the table ``arrivals_clean`` and failing rows with their reasons
    to ``arrivals_quarantine``; return the latter as ``(cicid, reasons)``.

    Each outcome has a folder under ``<root>/validated`` and is written by itself: a single
    write into both would first sort all rows by outcome. Both tables are registered over
    these folders.
    """
    path = f"{root}/validated"
    judged = validation_failures(arrivals, latest)
    fails = F.size("reasons") > 0
    for outcome, rows in (("clean", judged.filter(~fails)), ("quarantine", judged.filter(fails))):
        rows.write.mode("overwrite").parquet(f"{path}/outcome={outcome}")
    clean, quarantine = (judged.sparkSession.read.schema(judged.schema).parquet(f"{path}/outcome={o}") for o in ("clean", "quarantine"))
    register_views({"arrivals_clean": clean.drop("reasons"), "arrivals_quarantine": quarantine})
    return quarantine.select("cicid", "reasons")


def arrivals_validate_quarantine(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    root = output_root or work_folder(spark, "validation")
    return validate_arrivals(read_raw(spark, folder, "arrivals"), L.latest_labels(spark, folder), root)


# Star join ------------------------------------------------------------------------------


def star(fact: DataFrame, dates: DataFrame, airports: DataFrame, demographics: DataFrame,
         country_temps: DataFrame) -> DataFrame:
    """The fact with attributes of its four dimensions, one row per fact row.

    Each dimension is first reduced to one row per key, so no join can multiply fact rows.
    The reduced dimensions hold a row per calendar day, three-letter site code, state or
    country, so they are broadcast, and the fact is not shuffled.
    """
    d = dates.select(
        F.col("arrival_date").alias("_d"), "arrival_year", "arrival_month", "arrival_season"
    )
    a = airports.filter(F.col("airport_code").isNotNull()).groupBy(F.col("airport_code").alias("_a")).agg(
        F.count(F.lit(1)).alias("airport_sites")
    )
    s = (
        demographics.filter(F.col("state_code").isNotNull())
        .groupBy("state_code", "city")
        .agg(F.max("total_population").alias("p"))
        .groupBy(F.col("state_code").alias("_s"))
        .agg(F.sum("p").cast("long").alias("state_population"))
    )
    c = country_temps.groupBy(F.col("country_code").alias("_c")).agg(
        F.avg(F.col("average_temperature").cast("double")).alias("country_avg_temperature")
    )
    f = fact.withColumn("_code", whole_number_text(F.col("origin_country_code")))
    out = (
        f.join(F.broadcast(d), f["arrive_date"] == d["_d"], "left")
        .join(F.broadcast(a), f["airport_code"] == a["_a"], "left")
        .join(F.broadcast(s), f["state_code"] == s["_s"], "left")
        .join(F.broadcast(c), f["_code"] == c["_c"], "left")
    )
    return out.select(
        *FACT_COLUMNS,
        "arrival_year", "arrival_month", "arrival_season",
        F.coalesce("airport_sites", F.lit(0)).alias("airport_sites"),
        "state_population",
        "country_avg_temperature",
    )


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    fact = build_fact(read_raw(spark, folder, "arrivals"))
    latest = L.latest_labels(spark, folder)
    return star(
        fact,
        build_arrival_dates(fact),
        build_airports(read_raw(spark, folder, "airport_codes")),
        build_demographics(read_raw(spark, folder, "city_demographics")),
        build_country_temperature(read_raw(spark, folder, "city_temperatures"), L.country_list(latest)),
    )


# Raw columns that stays are made of: current versions are sorted whole, so no others travel along.
STAY_SOURCES = ("cicid", "arrdate", "depdate", "i94visa", "visatype")


def stay_lengths(arrivals: DataFrame) -> DataFrame:
    """Current records with both dates and a stay of 0 days or more: ``stay`` in days."""
    fact = build_fact(current_arrivals(arrivals, STAY_SOURCES), STAY_SOURCES)
    stay = F.datediff("departure_date", "arrive_date")
    return fact.select("cic_id", "visa", "visa_type", stay.alias("stay")).filter(F.col("stay") >= 0)


def stay_length_by_visa_type(spark: SparkSession, folder: str) -> DataFrame:
    """Stay length per visa type: records, mean, exact median and longest stay.

    Stays are whole days, so the exact median's buffer holds one counter per distinct stay
    length, however many records there are.
    """
    return stay_lengths(read_raw(spark, folder, "arrivals")).groupBy("visa_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("stay").alias("mean_stay"),
        F.median("stay").cast("double").alias("median_stay"),
        F.max("stay").alias("max_stay"),
    )


def approx_stay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of stay per visa category from fixed-size sketches."""
    q = F.percentile_approx("stay", [0.5, 0.9, 0.99], accuracy)
    return stay_lengths(read_raw(spark, folder, "arrivals")).groupBy("visa").agg(
        F.count(F.lit(1)).alias("records"), q.alias("_q")
    ).select(
        "visa", "records",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )
