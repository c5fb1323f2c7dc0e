"""City profiles, forecasts and duplicate sites against plain versions. Sites are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starhouse.plans import cities, duplicate_sites, forecasts
from starhouse.plans.labels import port_lookup
from starhouse.plans.warehouse import AIRPORTS_CSV_SCHEMA
from starhouse.sources.raw import read_raw


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_city_profile(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"

    def form(city, state):
        return city and city.strip(" ").lower(), state and state.strip(" ").upper()

    people, ports, sites, arrived = {}, {}, {}, {}
    for r in read_raw(spark, folder, "city_demographics").collect():
        key = form(r.City, r.State_Code)
        people[key] = max([x for x in (people.get(key), r.Total_Population) if x is not None], default=None)
    for r in port_lookup(spark, folder).collect():
        city, comma, rest = (r.city_name or "").rpartition(",")
        if comma and rest.split(" ") and rest.strip(" "):
            ports[r.city_airport_code] = form(city, rest.strip(" ").split(" ")[0])
    for r in read_raw(spark, folder, "airport_codes").select("municipality", "iso_region").collect():
        key = form(r.municipality, (r.iso_region or "").partition("-")[2])
        sites[key] = sites.get(key, 0) + 1
    for r in read_raw(spark, folder, "arrivals").select("i94port", "cicid").distinct().collect():
        if r.i94port in ports:
            arrived.setdefault(ports[r.i94port], set()).add(r.cicid)
    want = {(*k, n, sum(p == k for p in ports.values()), len(arrived.get(k, ())), sites.get(k, 0)) for k, n in people.items()}
    got = cities.city_profile(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert tables == "odd" or sum(r.arrivals for r in got) > 0


@pytest.mark.parametrize("first_day", ["2016-10-01", "2016-12-01"])
def test_forecast_beats_last_week(spark, sf001, first_day):
    first = dt.date.fromisoformat(first_day)
    got = forecasts.port_arrivals_forecast(spark, sf001, first_day).collect()
    seen, known = {}, set()
    for r in read_raw(spark, sf001, "arrivals").selectExpr("i94port", "cicid", "date_add(DATE'1960-01-01', int(arrdate)) AS day", "i94mon").distinct().collect():
        past = r.i94mon < first.month and r.day < first
        if past:
            known.add(r.i94port)
        seen.setdefault((r.i94port, r.day, past), set()).add(r.cicid)
        seen.setdefault((r.i94port, r.day, None), set()).add(r.cicid)
    known.discard(None)
    ours = plain = 0
    for r in got:
        assert r.actual == len(seen.get((r.i94port, r.day, None), ())) and r.predicted >= 0
        week_before = first - dt.timedelta((first - r.day).days % 7 or 7)
        ours += (r.predicted - r.actual) ** 2
        plain += (len(seen.get((r.i94port, week_before, True), ())) - r.actual) ** 2
    assert {(r.i94port, r.day.month) for r in got} == {(p, first.month) for p in known} and len(got) == 31 * len(known)
    assert ours <= 0.6 * plain


def test_planted_duplicate_sites_are_found(spark):
    rng = random.Random(4)

    def word():
        return "".join(rng.choices("abdeilnorst", k=rng.randint(4, 8))).title()

    def row(ident, name, longitude, latitude, code, town, kind):
        return {"ident": ident, "name": name, "coordinates": f"{longitude:.5f}, {latitude:.5f}", "local_code": code, "municipality": town, "type": kind}

    rows, planted = [], set()
    for i in range(1500):
        lon, lat = rng.uniform(179.6, 180.4), rng.uniform(60, 60.4)
        lon = lon - 360 if lon > 180 else lon  # across the date line
        name, town, code, kind = f"{word()} {word()} Airfield", word(), rng.choice([None, f"L{i}"]), rng.choice(["small_airport", "heliport"])
        rows.append(row(f"A{i:04}", name, lon, lat, code, town, kind))
        if i % 20 == 0:
            other = name.replace("Airfield", "Airfeld") if i % 40 else name.upper()
            rows.append(row(f"B{i:04}", other, lon + rng.uniform(-0.004, 0.004), lat + 0.001, code, town if i % 60 else None, kind))
            planted.add((f"A{i:04}", f"B{i:04}"))
    rows += [rows[0] | {"ident": "C1"}, rows[0] | {"ident": "C2"}, row("D", "x", 500, 5, None, None, None), {"ident": "E"}]
    frame = spark.createDataFrame([tuple(r.get(n) for n in AIRPORTS_CSV_SCHEMA.fieldNames()) for r in rows], AIRPORTS_CSV_SCHEMA)
    found = {(r.ident, r.other_ident) for r in duplicate_sites.duplicate_sites(frame).collect()}
    assert {("A0000", "C1"), ("A0000", "C2")} <= found
    found -= {("A0000", "C1"), ("A0000", "C2")}
    assert len(found & planted) >= 0.95 * len(planted) and len(found - planted) <= 0.05 * len(planted)
    assert duplicate_sites.duplicate_sites(frame.limit(0)).count() == 0


def test_sites_are_not_broadcast(spark):
    rows = [(f"S{i}", "Made up", f"{i / 100}, 50.0") for i in range(300)]
    named = spark.createDataFrame(rows, "ident string, name string, coordinates string")
    sites = named.select("*", *[F.lit(None).cast("string").alias(c) for c in ("type", "municipality", "iata_code", "local_code", "gps_code")])
    plan = duplicate_sites.duplicate_sites(sites)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
