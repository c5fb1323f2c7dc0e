"""Edge cases of the column functions, the label parser, CSV reading and profiling."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from starhouse.functions import date_key, iso_week_date, sas_date, strict_date, whole_number_text
from starhouse.operators import latest, quality
from starhouse.operators.latest import latest_per_key
from starhouse.plans.labels import label_catalog, last_per_key
from test_plans import executed

# SAS day number -> (date, ISO week date, quarter, date key)
SAS_DAYS = [
    (0.0, dt.date(1960, 1, 1), "1959-53-5", 1, "19600101"),
    (-0.5, dt.date(1959, 12, 31), "1959-53-4", 4, "19591231"),
    (20454.0, dt.date(2016, 1, 1), "2015-53-5", 1, "20160101"),
    (20513.0, dt.date(2016, 2, 29), "2016-09-1", 1, "20160229"),
    (20545.75, dt.date(2016, 4, 1), "2016-13-5", 2, "20160401"),
    (21548.0, dt.date(2018, 12, 30), "2018-52-7", 4, "20181230"),
    (21549.0, dt.date(2018, 12, 31), "2019-01-1", 4, "20181231"),
]


def test_sas_dates(spark):
    rows = [(d,) for d, *_ in SAS_DAYS] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "d double")
    d = sas_date(F.col("d"))
    got = df.select(d.alias("date"), iso_week_date(d).alias("iso"), F.quarter(d).alias("q"), date_key(d).alias("k")).collect()
    for row, (_, date, iso, q, key) in zip(got, SAS_DAYS):
        assert (row.date, row.iso, row.q, row.k) == (date, iso, q, key)
    for row in got[len(SAS_DAYS):]:
        assert (row.date, row.iso, row.q, row.k) == (None, None, None, None)


def test_strict_dates(spark):
    df = spark.createDataFrame(
        [("20160230",), ("20160229",), (" 20160101",), ("2016011",), ("D/S",), (None,)], "t string"
    )
    got = [r.d for r in df.select(strict_date(F.col("t"), "yyyyMMdd").alias("d")).collect()]
    assert got == [None, dt.date(2016, 2, 29), None, None, None, None]
    us = spark.createDataFrame([("02292016",), ("13012016",)], "t string")
    got = [r.d for r in us.select(strict_date(F.col("t"), "MMddyyyy").alias("d")).collect()]
    assert got == [dt.date(2016, 2, 29), None]


def test_whole_number_text(spark):
    df = spark.createDataFrame([(317.0,), (None,), (float("nan"),), (5.0,)], "c double")
    assert [r.t for r in df.select(whole_number_text(F.col("c")).alias("t")).collect()] == ["317", None, None, "5"]


# An invented label file with the irregularities of real ones: comments holding pairs,
# padding inside quotes, doubled quotes, ';' '=' and '/*' inside quotes, tabs, a repeated
# code, a closing ';' on its own line and a list given only inside a comment.
LABEL_TEXT = """/* ORIGIN - it's a comment; 7 = 'NOT A PAIR' */
value origin
  11 = 'NORLAND Air, and Sea'
  12 = 'ESTOVIA '
   0 = 'INVALID: NOWHERE'
  13 = 'INVALID: NOWHERE'
  14 = 'OLD NAME'
  14 = 'SUDMARK'
  15 = 'No Country Code (15)' ;
value $gate
  'AAA' = 'ALDER, AK      '
  'BB ' = 'O''HARA BAY, MN (BPS)'
  '007' = 'A=B; C /* D */, TX'
  'CCC'\t=\t'Collapsed (AAA) 01/20'
;
/* PURPOSE - Trip purpose:
   1 = Work
   2 = Leisure
*/
run ;
"""

EXPECTED_LABELS = [
    ("origin", "11", "NORLAND Air, and Sea"),
    ("origin", "12", "ESTOVIA"),
    ("origin", "0", "INVALID: NOWHERE"),
    ("origin", "13", "INVALID: NOWHERE"),
    ("origin", "14", "OLD NAME"),
    ("origin", "14", "SUDMARK"),
    ("origin", "15", "No Country Code (15)"),
    ("gate", "AAA", "ALDER, AK"),
    ("gate", "BB", "O'HARA BAY, MN (BPS)"),
    ("gate", "007", "A=B; C /* D */, TX"),
    ("gate", "CCC", "Collapsed (AAA) 01/20"),
]


def test_label_catalog(spark):
    files = spark.createDataFrame([("a.sas", LABEL_TEXT)], "file_name string, content string")
    got = label_catalog(files).orderBy("position").collect()
    assert [(r.format, r.code, r.label) for r in got] == EXPECTED_LABELS
    assert [r.position for r in got] == list(range(1, 12))


def test_label_last_per_key_across_files(spark):
    correction = "value origin 14 = 'NEW NAME' 16 = 'ADDED' ;"
    files = spark.createDataFrame(
        [("b.sas", correction), ("a.sas", LABEL_TEXT)], "file_name string, content string"
    )
    got = {(r.format, r.code): (r.label, r.file_name) for r in last_per_key(label_catalog(files)).collect()}
    assert got[("origin", "14")] == ("NEW NAME", "b.sas")
    assert got[("origin", "16")] == ("ADDED", "b.sas")
    assert got[("origin", "11")] == ("NORLAND Air, and Sea", "a.sas")
    assert len(got) == 11


ROWS = [(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "b"), (None, "c")]


def groups_by_hashes(df):
    shuffles = [line for line in executed(df).splitlines() if "Exchange hashpartitioning" in line]
    return bool(shuffles) and all("hashpartitioning(_h1#" in line for line in shuffles)


def test_duplicate_check_keeps_no_whole_rows(spark):
    found = quality.duplicate_check("t", spark.createDataFrame(ROWS, "k int, v string").repartition(3))
    assert found.first().violations == 3 and groups_by_hashes(found)


def test_versions_are_sorted_after_the_shuffle(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d")], "k int, v string").repartition(3)
    newest = latest_per_key(df, ["k"], F.col("v"))
    assert {tuple(r) for r in newest.collect()} == {(1, "b"), (None, "d")}
    assert "Sort" not in executed(newest).split("Exchange hashpartitioning")[-1]


def test_tasks_that_sort_versions_grow_in_number(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(latest, "TASK_ROWS", 50)
    df = spark.range(200 * cores).selectExpr("id % 7000 AS k", "id AS v")
    newest = latest_per_key(df, ["k"], F.col("v"))
    assert newest.rdd.getNumPartitions() == 4 * cores
    assert newest.count() == min(7000, 200 * cores)


def test_quality_report_counts_all_violations(spark):
    from starhouse.operators.quality import quality_report

    df = spark.createDataFrame([(i % 2, None) for i in range(250)], "k int, v string")
    rows = {(r.check, r.column_name): r for r in quality_report({"t": df}, required={"t": ("v",)}).collect()}
    assert rows[("missing", "v")].violations == 250 and not rows[("missing", "v")].passed
    assert rows[("missing", "k")].violations == 0 and rows[("missing", "k")].passed
    assert rows[("duplicate", None)].violations == 248


def test_sas_date_out_of_range(spark):
    days = spark.createDataFrame([(1e300,), (-1e12,), (2936549.0,), (2936550.0,), (-715509.0,)], "d double")
    got = [str(r[0]) for r in days.select(sas_date("d").cast("string")).collect()]
    assert got == ["None", "None", "9999-12-31", "None", "0001-01-01"]
