"""Laws and brute-force checks of the warehouse jobs on the shared sf0.01 tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starhouse.plans import airports, codes, labels, loads, quality, warehouse
from starhouse.sources.raw import read_raw


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_raw(spark, sf001, "arrivals").toPandas()


def current_versions(raw: pd.DataFrame) -> tuple[pd.DataFrame, set]:
    """Brute force: the current row per cicid, and the ids whose top versions differ."""
    r = raw.copy()
    r["_dep"] = ~r["depdate"].isna()
    r["_file"] = r["dtadfile"].fillna("")
    r = r.sort_values(["cicid", "_file", "_dep"], ascending=[True, False, False], na_position="last")
    top = r.groupby("cicid").head(1)
    tied = r.merge(top[["cicid", "_file", "_dep"]], on=["cicid", "_file", "_dep"])
    cols = [c for c in raw.columns]
    ambiguous = set(
        tied.drop_duplicates(subset=cols).groupby("cicid").size().loc[lambda s: s > 1].index
    )
    return top.drop(columns=["_dep", "_file"]), ambiguous


def test_warehouse_load_is_idempotent_and_typed(spark, sf001, scratch):
    first = {r.table_name: r.row_count for r in warehouse.warehouse_load(spark, sf001, scratch).collect()}
    second = {r.table_name: r.row_count for r in warehouse.warehouse_load(spark, sf001, scratch).collect()}
    assert first == second
    assert first["fact_immigration_table"] == read_raw(spark, sf001, "arrivals").count()
    for name, schema in warehouse.TABLE_SCHEMAS.items():
        stored = spark.read.parquet(f"{scratch}/{name}")
        assert [(f.name, f.dataType) for f in stored.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
        assert spark.table(name).count() == first[name]
    dates = spark.read.parquet(f"{scratch}/dimension_arrival_date_table")
    assert dates.count() == dates.select("arrival_date").distinct().count()


def test_reopen_check_equals_quality_report(spark, sf001, scratch):
    a = quality.quality_report(spark, sf001, f"{scratch}/a").collect()
    b = quality.warehouse_reopen_check(spark, sf001, f"{scratch}/b").collect()

    def key(r):
        return (r.table_name, r.check, r.column_name or "")

    assert sorted(a, key=key) == sorted(b, key=key)
    missing = {r.column_name: r.violations for r in a if r.check == "missing" and r.table_name == "fact_immigration_table"}
    sums = quality.check_missing(spark, sf001).select(
        [F.sum(F.col(c).cast("long")).alias(c) for c in warehouse.FACT_COLUMNS]
    ).first().asDict()
    assert missing == sums
    types = [r for r in a if r.check == "type"]
    assert types and all(r.violations == 0 and r.passed for r in types)
    refs = {r.column_name: r.violations for r in a if r.check == "reference"}
    assert refs["airport_code"] == quality.check_airport_references(spark, sf001).count()
    assert refs["state_code"] == quality.check_state_references(spark, sf001).count()
    assert refs["origin_country_code"] == quality.check_country_references(spark, sf001).count()


def test_check_samples(spark, sf001):
    samples = quality.check_samples(spark, sf001).toPandas()
    for name, fn in [("check_airport_references", quality.check_airport_references),
                     ("check_state_references", quality.check_state_references),
                     ("check_country_references", quality.check_country_references)]:
        ids = set(fn(spark, sf001).toPandas()["cic_id"])
        got = samples[samples.check_name == name]
        assert len(got) == min(100, len(ids)) and set(got.cic_id) <= ids


def test_star_join_keeps_fact_rows(spark, sf001):
    star = codes.star_join(spark, sf001)
    assert star.count() == warehouse.fact_immigration(spark, sf001).count()


def test_long_chain_components(spark):
    from starhouse.operators.components import connected_components

    n = 300
    nodes = spark.range(n).select(F.col("id").cast("double").alias("node"))
    edges = spark.range(n - 1).select(F.col("id").cast("double").alias("src"), (F.col("id") + 1).cast("double").alias("dst"))
    got = connected_components(nodes, edges).agg(F.max("component"), F.min("component_size")).first()
    assert got[0] == 0.0 and got[1] == n


def test_nearest_city_brute_force(spark, sf001):
    got = airports.airport_nearest_temperature_city(spark, sf001).toPandas().set_index("ident")
    ap = read_raw(spark, sf001, "airport_codes").filter("type = 'large_airport'").toPandas()
    cities = read_raw(spark, sf001, "city_temperatures").select("City", "Country", "Latitude", "Longitude").distinct().toPandas()

    def deg(t):
        v = float(t[:-1])
        return -v if t[-1] in "SW" else v

    clat = np.radians(cities.Latitude.map(deg).values)
    clon = np.radians(cities.Longitude.map(deg).values)
    assert len(got) == len(ap)
    for r in ap.itertuples():
        lon, lat = (float(x) for x in r.coordinates.split(","))
        p1, l1 = math.radians(lat), math.radians(lon)
        h = np.sin((clat - p1) / 2) ** 2 + math.cos(p1) * np.cos(clat) * np.sin((clon - l1) / 2) ** 2
        d = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(1, h)))
        i = int(np.argmin(d))
        assert got.loc[r.ident].City == cities.City[i]
        assert got.loc[r.ident].distance_km == pytest.approx(d[i], rel=1e-9)


def test_nearest_points_finds_far_and_polar_points(spark):
    queries = spark.createDataFrame(
        [("a", 89.9, 10.0), ("b", 0.0, 179.9), ("c", -45.0, 0.0)], "qid string, qlat double, qlon double"
    )
    points = spark.createDataFrame(
        [("x", 89.5, -170.0), ("y", 0.0, -179.9), ("z", 45.0, 90.0)], "name string, plat double, plon double"
    )
    got = {r.qid: r.name for r in airports.nearest_points(queries, points, ["name"]).collect()}
    assert got == {"a": "x", "b": "y", "c": "z"}


def test_fact_monthly_merge_brute_force(spark, sf001, scratch, raw):
    got = loads.fact_monthly_merge(spark, sf001, scratch).toPandas().sort_values("batch_month", na_position="last")
    assert got.inserted.sum() == raw.cicid.nunique()
    assert list(got.table_rows) == list(got.inserted.cumsum())
    per_month = raw.groupby(raw.i94mon.fillna(-1)).cicid.nunique().sort_index()
    assert list((got.inserted + got.updated + got.unchanged).values) == list(per_month.values)
    before = spark.read.parquet(f"{scratch}/fact_changes").count()
    batch = loads.batch_versions(read_raw(spark, sf001, "arrivals").filter("i94mon = 1"))
    counts = loads.merge_batch(spark, f"{scratch}/fact_changes", batch, 0)
    assert spark.read.parquet(f"{scratch}/fact_changes").count() == before
    assert counts["inserted"] == got.inserted.iloc[0]


def test_partitioned_export_rewrites_present_partitions(spark, sf001, scratch):
    first = loads.fact_partitioned_export(spark, sf001, scratch).collect()
    assert sum(r.row_count for r in first) == read_raw(spark, sf001, "arrivals").count()
    again = loads.fact_partitioned_export(spark, sf001, scratch).collect()

    def key(r):
        return (r.arrive_year or 0, r.arrive_month or 0)

    assert sorted(first, key=key) == sorted(again, key=key)


def test_validation_brute_force(spark, sf001, raw):
    latest = labels.latest_labels(spark, sf001).toPandas()
    ports = set(latest[latest.format == "i94prtl"].code)
    countries = set(latest[latest.format == "i94cntyl"].code)
    want = {}
    for i, r in enumerate(raw.itertuples()):
        reasons = []
        if pd.isna(r.cicid):
            reasons.append("missing_id")
        if pd.isna(r.arrdate):
            reasons.append("missing_arrival")
        if r.i94visa not in (1.0, 2.0, 3.0):
            reasons.append("bad_visa")
        if r.i94mode is not None and not pd.isna(r.i94mode) and r.i94mode not in (1.0, 2.0, 3.0, 9.0):
            reasons.append("bad_mode")
        if not pd.isna(r.arrdate) and not pd.isna(r.depdate) and r.depdate < r.arrdate:
            reasons.append("departs_before_arrival")
        if r.i94port not in ports:
            reasons.append("unknown_port")
        if pd.isna(r.i94res) or r.i94res != int(r.i94res) or str(int(r.i94res)) not in countries:
            reasons.append("unknown_country")
        if reasons:
            want.setdefault(r.cicid, []).append(tuple(sorted(reasons)))
    got = {}
    for r in codes.arrivals_validate_quarantine(spark, sf001).collect():
        got.setdefault(r.cicid, []).append(tuple(r.reasons))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_label_lookups(spark, sf001):
    ports = {r.city_airport_code: r.city_name for r in labels.port_lookup(spark, sf001).collect()}
    assert ports["ZZ9"] == "NEW CROSSING = NORTH; LANE 2, IH"
    assert ports["KOK"] == "RENAMED GATE, KA"
    countries = {r.country_code: r.country_name for r in labels.country_lookup(spark, sf001).collect()}
    assert countries["375"].startswith("FALVER") and countries["549"] == "RETIRED: PALQUEN"
    states = {r.state_code: r.state_name for r in labels.state_lookup(spark, sf001).collect()}
    assert "99" in states and "RO" in states


def test_decode_codes(spark, sf001, raw):
    got = codes.decode_codes(spark, sf001).toPandas()
    assert len(got) == len(raw)
    states = {r.state_code: r.state_name for r in labels.state_lookup(spark, sf001).collect()}
    merged = pd.concat([raw.reset_index(drop=True), got.reset_index(drop=True)], axis=1)
    assert (merged.cicid == merged.cic_id).all()
    for r in merged.itertuples():
        if r.i94addr is None:
            assert r.state_name is None
        else:
            assert r.state_name == states.get(r.i94addr, states["99"])
    assert set(got.visa_name.dropna()) <= {"Business", "Pleasure", "Student"}


def test_unknown_codes(spark, sf001, raw):
    got = {(r.column_name, r.code): r.rows for r in codes.unknown_code_report(spark, sf001).collect()}
    ports = set(labels.port_lookup(spark, sf001).toPandas().city_airport_code)
    want = raw[~raw.i94port.isin(ports) & raw.i94port.notna()].groupby("i94port").size()
    assert {k[1]: v for k, v in got.items() if k[0] == "i94port"} == want.to_dict()


def test_approximate_bounds(spark, sf001, raw):
    from starhouse.plans import arrivals as A

    n = len(raw)
    hh = {r.airport_code: r.approx_rows for r in A.approx_heavy_hitter_ports(spark, sf001).collect()}
    exact = raw.i94port.value_counts()
    assert set(exact[exact >= 0.011 * n].index) <= set(hh) and all(exact[p] >= 0.009 * n for p in hh)
    assert all(abs(hh[p] - exact[p]) <= 0.001 * n for p in hh)
    est = A.approx_distinct_travellers_by_port(spark, sf001).toPandas().set_index("airport_code")
    true = raw.dropna(subset=["admnum"]).groupby("i94port").admnum.nunique()
    errors = (est.loc[true.index].approx_travellers - true).abs() / true
    assert (errors <= 0.10).all() and (errors <= 0.05).mean() >= 0.95


def same_features(spark, stays):
    """Made-up records that differ in nothing but their ids and stays (None: not departed)."""
    rows = [(float(i), 20454.0, None if d is None else 20454.0 + d, "07012016", 1.0, 2.0, 30.0, 111.0, "AF", None, "B2", "F", "G")
            for i, d in enumerate(stays)]
    return spark.createDataFrame(rows, "cicid double, arrdate double, depdate double, dtaddto string, i94mode double, i94visa double, "
                                 "i94bir double, i94res double, airline string, insnum string, visatype string, gender string, entdepa string")


def test_load_from_raw_files_matches_parquet_load(spark, sf001, scratch):
    """Files -> warehouse -> Parquet, then the quality report, as a user of raw files runs it."""
    import os

    files = f"{scratch}/files"
    for name, sep in [("arrivals", ","), ("city_temperatures", ","), ("city_demographics", ";"), ("airport_codes", ",")]:
        (read_raw(spark, sf001, name).coalesce(1).write.option("header", True).option("sep", sep)
         .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(f"{files}/{name}"))
    os.makedirs(f"{files}/labels")
    for r in read_raw(spark, sf001, "label_files").collect():
        with open(f"{files}/labels/{os.path.basename(r.file_name)}", "w") as f:
            f.write(r.content)
    got = {r.table_name: r.row_count for r in warehouse.load_from_files(
        spark, f"{files}/arrivals", f"{files}/city_temperatures", f"{files}/city_demographics",
        f"{files}/airport_codes", f"{files}/labels/*.sas", f"{scratch}/from_files").collect()}
    want = {r.table_name: r.row_count for r in warehouse.warehouse_load(spark, sf001, f"{scratch}/from_parquet").collect()}
    assert got == want
    fact_csv = spark.read.parquet(f"{scratch}/from_files/fact_immigration_table")
    fact_pq = spark.read.parquet(f"{scratch}/from_parquet/fact_immigration_table")
    assert fact_csv.exceptAll(fact_pq).isEmpty() and fact_pq.exceptAll(fact_csv).isEmpty()
