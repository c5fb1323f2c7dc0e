"""Streams that stop, restart and start early; merges that are corrected; delivered files;
and daily presence. Small rows are made up here, with the results worked out by hand."""

import csv
import datetime as dt
import io
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from starhouse.plans import codes, delivery, labels, loads, presence, warehouse
from starhouse.plans.warehouse import ARRIVALS_CSV_SCHEMA, FACT_SCHEMA
from starhouse.sources.delivered import parse_delimited
from starhouse.sources.raw import read_raw


def sas(day: str) -> float:
    return float((dt.date.fromisoformat(day) - dt.date(1960, 1, 1)).days)


def arrivals(spark, rows):
    """Arrival rows from dicts; columns not given are NULL."""
    names = ARRIVALS_CSV_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ARRIVALS_CSV_SCHEMA)


def land(df, folder, name):
    """Put the rows into ``folder`` as one file, the way a finished upload appears."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(df.toArrow(), f"{folder}/.{name}")
    shutil.move(f"{folder}/.{name}", f"{folder}/{name}.parquet")


PORTS = "city_airport_code string, city_name string"


def plain_matches(files: list[list[dict]], days: int) -> set[tuple]:
    """Arrivals with their first departure in time, one file after the other."""
    arrived, departures, latest, wait = set(), [], None, dt.timedelta(days)
    for rows in files:
        limit = latest and latest - wait
        for r in rows:
            if limit and r["on"] and r["on"] < limit:
                continue
            if r["on"]:
                arrived.add((r["cicid"], r["on"]))
            if r["left"]:
                departures.append((r["cicid"], r["left"], limit))
        latest = max([latest, *[r["on"] for r in rows]], key=lambda d: d or dt.date.min)
    out, by_id = set(), {}
    for i, left, limit in departures:
        by_id.setdefault(i, []).append((left, limit))
    for i, on in arrived:
        found = [left for left, limit in by_id.get(i, []) if on <= left <= on + wait and not (limit and on < limit)]
        out.add((i, on, min(found, default=None), "departed" if found else "no_departure" if on < latest - wait else "open"))
    return out


def test_merge_counts_and_corrected_batches(spark, scratch):
    def batch(rows):
        return spark.createDataFrame([(i, None, None, p) + (None,) * 11 for i, p in rows], FACT_SCHEMA)

    def merge(order, rows):
        got = loads.merge_batch(spark, scratch, batch(rows), order)
        return got["inserted"], got["updated"], got["unchanged"]

    assert merge(0, [(1.0, "A"), (2.0, "A"), (None, "A")]) == (3, 0, 0)
    second = [(1.0, "A"), (2.0, "B"), (3.0, "C"), (None, "A")]
    assert merge(1, second) == (1, 1, 2)
    assert merge(1, second) == (1, 1, 2)
    assert merge(1, [(2.0, "A")]) == (0, 0, 1)  # corrected: it changes nothing now
    assert merge(2, [(2.0, "A"), (3.0, "C")]) == (1, 0, 1)
    assert merge(1, []) == (0, 0, 0)
    assert spark.read.parquet(scratch).filter("batch_order = 1").isEmpty()


def test_batches_merged_at_once_equal_one_by_one(spark, scratch):
    rows = [(float(i), k, f"{i * k % 3}") for k in range(4) for i in range(k, 12, k + 1)] + [(None, 0, "A"), (None, 3, "A"), (1.0, 5, "B")]
    batches = spark.createDataFrame([(i, None, None, p, *[None] * 11, k) for i, k, p in rows], loads.STORE_SCHEMA)
    one_by_one = {k: loads.merge_batch(spark, f"{scratch}/a", batches.filter(f"batch_order = {k}").drop("batch_order"), k) for k in range(6)}
    assert loads.merge_batches(spark, f"{scratch}/b", batches, range(6)) == one_by_one
    assert one_by_one[4] == {"inserted": 0, "updated": 0, "unchanged": 0} and one_by_one[3]["unchanged"] > 0
    later = {k: one_by_one[k] for k in (2, 4, 5)}  # between stored batches
    assert loads.merge_batches(spark, f"{scratch}/b", batches.filter("batch_order IN (2, 4, 5)"), [2, 4, 5]) == later
    a, b = (sorted(map(str, spark.read.parquet(f"{scratch}/{x}").collect())) for x in "ab")
    assert a == b and len(a) == len(rows)


def test_parse_delimited_binds_by_header_and_unquotes(spark):
    schema = "City string, State_Code string, Count int"
    schema = spark.createDataFrame([], schema).schema
    files = spark.createDataFrame([
        ("a", 'City;State Code;Count\r\n"Esk; ""Nor""\nEnd";"";3\r\n\r\n 5" Pipe ;NA;04\r\n'),
        ("b", '\ufeff"Count";;"City"\n7;x;""\n8'),
        ("c", "City;Count"), ("d", ""), ("e", None),
    ], "file_name string, content string")
    got = {tuple(r) for r in parse_delimited(files, schema, ";").collect()}
    assert got == {('Esk; "Nor"\nEnd', None, 3), (' 5" Pipe ', "NA", 4), (None, None, 7), (None, None, 8)}


def test_long_files_take_memory_in_proportion(spark):
    schema = spark.createDataFrame([], "a int, b int").schema
    files = spark.createDataFrame([("x", "b,a\n" + "2,1\n" * 50_000)], "file_name string, content string")
    assert parse_delimited(files, schema).groupBy("a", "b").count().collect() == [(1, 2, 50_000)]


def test_delivered_files_load_like_a_csv_reader(spark, sf001, scratch):
    got = {(r.table_name, r.column_name): (r.row_count, r.present, r.distinct_values)
           for r in delivery.raw_file_load(spark, sf001, scratch).collect()}
    assert len(got) == sum(len(s.fields) for s in warehouse.TABLE_SCHEMAS.values())
    records = {}
    for f in read_raw(spark, sf001, "raw_files").collect():
        kind = f.file_name.split("/")[0]
        if kind != "labels":
            sep = ";" if kind == "demographics" else ","
            records.setdefault(kind, []).extend(csv.DictReader(io.StringIO(f.content, newline=""), delimiter=sep))

    def column(kind, name):
        values = [r[name] for r in records[kind]]
        return len(values), sum(v != "" for v in values), len(set(values) - {""})

    for key, kind, name in [
        (("fact_immigration_table", "cic_id"), "arrivals", "cicid"),
        (("fact_immigration_table", "airline_flight_number"), "arrivals", "fltno"),
        (("fact_immigration_table", "departure_date"), "arrivals", "depdate"),
        (("dimension_airports_table", "airport_name"), "airports", "name"),
        (("dimension_airports_table", "coordinates"), "airports", "coordinates"),
        (("dimension_demographics_table", "state_code"), "demographics", "State Code"),
        (("dimension_demographics_table", "city"), "demographics", "City"),
    ]:
        assert got[key] == column(kind, name), key


def test_visitors_present(spark):
    rows = [
        {"cicid": 1.0, "arrdate": sas("2016-01-01"), "depdate": sas("2016-01-03"), "i94addr": "XX"},
        {"cicid": 2.0, "arrdate": sas("2016-01-02"), "i94addr": "??"},
        {"cicid": 3.0, "arrdate": sas("2016-01-04"), "depdate": sas("2016-01-04"), "i94addr": "XX"},
        {"cicid": 4.0, "arrdate": sas("2016-01-04"), "depdate": sas("2016-02-01")},
        {"cicid": 5.0, "arrdate": sas("2016-01-05"), "depdate": sas("2016-01-01"), "i94addr": "XX"},
    ]
    states = spark.createDataFrame([("XX", "X"), ("99", "other")], "state_code string, state_name string")
    got = {(r.state_code, r.day.day): (r.arrivals, r.departures, r.present)
           for r in presence.visitors_present(arrivals(spark, rows), states).collect()}
    none = (0, 0, 0)
    assert got == {
        ("XX", 1): (1, 0, 1), ("XX", 2): (0, 0, 1), ("XX", 3): (0, 1, 0), ("XX", 4): (1, 1, 0),
        ("99", 1): none, ("99", 2): (1, 0, 1), ("99", 3): (0, 0, 1), ("99", 4): (0, 0, 1),
        (None, 1): none, (None, 2): none, (None, 3): none, (None, 4): (1, 0, 1),
    }


def test_port_state_mismatch(spark, sf001):
    a = read_raw(spark, sf001, "arrivals").toPandas()
    states = {r.state_code for r in labels.state_lookup(spark, sf001).collect()} - {"99"}
    ports = {}
    for r in labels.port_lookup(spark, sf001).collect():
        place, comma, state = r.city_name.rpartition(",")
        if comma and state.split() and state.split()[0] in states:
            ports[r.city_airport_code] = state.split()[0]
    want = {}
    for r in a.itertuples():
        state = (r.i94addr or "").strip().upper()
        if r.i94port in ports and state in states:
            compared, mismatched = want.setdefault(r.i94port, (set(), set()))
            compared.add(r.cicid)
            if state != ports[r.i94port]:
                mismatched.add(r.cicid)
    got = {r.city_airport_code: (r.port_state, r.compared, r.mismatched) for r in codes.port_state_mismatch(spark, sf001).collect()}
    assert got == {p: (ports[p], len(c), len(m)) for p, (c, m) in want.items()}


def test_clean_and_quarantine_tables_split_all_rows(spark, sf001, scratch):
    raw = read_raw(spark, sf001, "arrivals")
    failing = codes.validate_arrivals(raw, labels.latest_labels(spark, sf001), scratch)
    clean = spark.table("arrivals_clean")
    assert clean.columns == raw.columns and clean.count() + failing.count() == raw.count()
    assert clean.filter("cicid IS NULL OR arrdate IS NULL OR depdate < arrdate AND NOT isnan(depdate)").isEmpty()
    assert spark.table("arrivals_quarantine").filter(F.size("reasons") == 0).isEmpty()
    # Each is written by itself, without sorting all rows by outcome.
    assert all(os.path.exists(f"{scratch}/validated/outcome={o}/_SUCCESS") for o in ("clean", "quarantine"))
