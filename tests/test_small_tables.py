"""Reports over a few made-up rows, with the results worked out by hand."""

import datetime as dt

import pytest

from starhouse.operators import quality
from starhouse.plans import airports, arrivals, codes, warehouse
from starhouse.sources.raw import read_raw
from starhouse.plans.warehouse import AIRPORTS_CSV_SCHEMA, ARRIVALS_CSV_SCHEMA, TEMPERATURES_CSV_SCHEMA

LABELS = """
value i94cntyl 101 = 'ALFA' 102 = 'BETA' 103 = 'Beta' ;
value $i94prtl 'AAA' = 'FIRST, XX' 'BBB' = 'SECOND, YY' ;
value i94model 1 = 'Air' 2 = 'Sea' ;
value i94addrl 'XX' = 'EXAMPLE' '99' = 'All Other Codes' ;
"""


def sas(day: str) -> float:
    return float((dt.date.fromisoformat(day) - dt.date(1960, 1, 1)).days)


def arrival(cicid, filed, arrived, departed=None, **more):
    return {"cicid": cicid, "dtadfile": filed, "arrdate": sas(arrived), "depdate": departed and sas(departed), **more}


ARRIVALS = [
    arrival(1.0, "20160102", "2016-01-01", i94visa=2.0, visatype="B2", i94port="AAA", i94addr="XX", i94mode=1.0, i94res=101.0),
    # The current version of record 1 has a departure.
    arrival(1.0, "20160110", "2016-01-01", "2016-01-05", i94visa=2.0, visatype="B2", entdepd="O", i94port="AAA",
            i94addr="XX", i94mode=1.0, i94res=101.0, dtaddto="02012016"),
    arrival(2.0, "20160102", "2016-01-01", "2016-01-11", i94visa=2.0, visatype="B2", entdepd="O", i94port="AAA",
            i94addr="??", i94mode=1.0, i94res=102.0),
    arrival(3.0, "20160203", "2016-02-01", i94visa=1.0, visatype="B1", i94port="CCC", i94addr="XX", i94mode=2.0, dtaddto="12302016"),
    arrival(4.0, "20160203", "2016-02-01", i94visa=1.0, visatype="B1", i94port="BBB", i94addr="XX", i94mode=2.0, dtaddto="D/S"),
    # Departs before it arrives: no stay.
    arrival(5.0, None, "2016-02-02", "2016-02-01", i94visa=1.0, visatype="B1", i94addr="XX", i94mode=2.0, i94res=102.0),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("small"))

    def write(name, schema, rows):
        data = [tuple(r.get(n) for n in schema.fieldNames()) for r in rows]
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")

    write("arrivals", ARRIVALS_CSV_SCHEMA, ARRIVALS)
    write("airport_codes", AIRPORTS_CSV_SCHEMA, [{"ident": "1", "iata_code": "AAA"}, {"ident": "2", "iata_code": "AAA"}, {"ident": "3"}])
    write("city_temperatures", TEMPERATURES_CSV_SCHEMA, [
        {"dt": "1999-12-01", "AverageTemperature": 50.0, "City": "C", "Country": "Alfa", "Latitude": "1N", "Longitude": "2E"},
        {"dt": "2000-01-01", "AverageTemperature": 10.0, "City": "C", "Country": "Alfa", "Latitude": "1N", "Longitude": "2E"},
        {"dt": "2000-02-01", "AverageTemperature": 20.0, "City": "C", "Country": "Alfa", "Latitude": "1N", "Longitude": "2E"},
        {"dt": "2000-01-01", "AverageTemperature": 5.0, "City": "D", "Country": "Beta", "Latitude": "1S", "Longitude": "2W"},
        {"dt": "2000-01-01", "AverageTemperature": 7.0, "City": "E", "Country": "Gamma", "Latitude": "1S", "Longitude": "2W"},
    ])
    spark.createDataFrame([("labels.sas", LABELS)], "file_name string, content string").write.parquet(f"{root}/label_files.parquet")
    return root


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stay_lengths(spark, folder):
    assert rows(codes.stay_length_by_visa_type(spark, folder)) == [("B2", 2, 7.0, 7.0, 10)]
    assert rows(codes.approx_stay_quantiles(spark, folder)) == [(2.0, 2, 4, 10, 10)]


def test_arrivals_by_mode_and_state(spark, folder):
    assert rows(codes.arrivals_by_mode_and_state(spark, folder)) == [
        ("Air", "All Other Codes", 1), ("Air", "EXAMPLE", 1), ("Sea", "EXAMPLE", 3),
    ]


def test_port_airport_match_report(spark, folder):
    assert rows(airports.port_airport_match_report(spark, folder)) == [
        ("AAA", "FIRST, XX", 3, 2), ("BBB", "SECOND, YY", 1, 0),
    ]


def test_country_temperatures_join_every_code_of_a_name(spark, folder):
    got = rows(warehouse.dim_country_temperature(spark, folder).select("temperature_date", "city", "country", "country_code"))
    first, second = dt.date(2000, 1, 1), dt.date(2000, 2, 1)
    assert got == sorted([
        (dt.date(1999, 12, 1), "C", "alfa", "101"), (first, "C", "alfa", "101"), (second, "C", "alfa", "101"),
        (first, "D", "beta", "102"), (first, "D", "beta", "103"),
    ], key=str)
    preview = rows(warehouse.country_temperature_preview(spark, folder))
    assert ("102", "beta", 5.0, "1S", "2W") in preview and len(preview) == 5


def test_monthly_arrivals_report(spark, folder):
    got = rows(arrivals.monthly_arrivals_report(spark, folder))
    january, february = dt.date(2016, 1, 1), dt.date(2016, 2, 1)
    assert got == sorted([
        (january, "total", "all", None, 2), (february, "total", "all", None, 3),
        (january, "country", "101", None, 1), (january, "country", "102", None, 1),
        (february, "country", None, None, 2), (february, "country", "102", None, 1),
        (january, "visa_type", "B2", None, 2), (february, "visa_type", "B1", None, 3),
        (january, "mode", "1", None, 2), (february, "mode", "2", None, 3),
        (january, "age_group", None, None, 2), (february, "age_group", None, None, 3),
        (january, "state", "XX", None, 1), (january, "state", "??", None, 1), (february, "state", "XX", None, 3),
        (january, "country_port", "101", "AAA", 1), (january, "country_port", "102", "AAA", 1),
        (february, "country_port", None, "BBB", 1), (february, "country_port", None, "CCC", 1),
        (february, "country_port", "102", None, 1),
    ], key=str)


def test_monthly_report_counts_a_record_once_for_each_value(spark, tmp_path):
    day = "2016-01-01"
    versions = [
        arrival(1.0, None, day, visatype="B2", i94port="AAA", i94addr="XX", i94res=101.0),
        arrival(1.0, None, day, visatype="B1", i94port="AAA", i94addr="XX", i94res=101.0),
        arrival(1.0, None, day, visatype="B2", i94port="BBB", i94addr="XX", i94res=101.0),
        arrival(2.0, None, day, visatype="B2", i94port="BBB", i94res=float("nan")),
        arrival(None, None, day, visatype="F1", i94port="BBB", i94addr="XX", i94res=101.0),
    ]
    data = [tuple(r.get(n) for n in ARRIVALS_CSV_SCHEMA.fieldNames()) for r in versions]
    spark.createDataFrame(data, ARRIVALS_CSV_SCHEMA).write.parquet(f"{tmp_path}/arrivals.parquet")
    report = arrivals.monthly_arrivals_report(spark, str(tmp_path))
    assert rows(report.drop("arrival_month")) == sorted([
        ("total", "all", None, 2), ("country", "101", None, 1), ("country", None, None, 1),
        ("visa_type", "B1", None, 1), ("visa_type", "B2", None, 2), ("visa_type", "F1", None, 0),
        ("mode", None, None, 2), ("age_group", None, None, 2), ("state", "XX", None, 1), ("state", None, None, 1),
        ("country_port", "101", "AAA", 1), ("country_port", "101", "BBB", 1), ("country_port", None, "BBB", 1),
    ], key=str)
    # No task gathers record ids, nor are the records dealt out twice.
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    assert not [step for step in plan if "Aggregate(keys=" in step and "cicid" in step]
    assert len([step for step in plan if "Exchange" in step and "_hash#" in step]) == 1


def test_references_of_an_empty_fact(spark):
    fact, dim = spark.createDataFrame([], "k string"), spark.createDataFrame([("a",)], "p string")
    got = quality.reference_counts("f", fact, [(dim, fact["k"], "k", "p")]).collect()
    assert [tuple(r) for r in got] == [("f", "reference", "k", 0, False)]


def test_stays_read_no_other_columns(spark, folder):
    plan = codes.stay_lengths(read_raw(spark, folder, "arrivals"))._jdf.queryExecution().executedPlan().toString()
    scan = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in scan.split(",")} == {"cicid", "arrdate", "depdate", "i94visa", "visatype", "dtadfile"}
