"""Running profiles and drift of monthly files against plain calculations."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starhouse.plans import monthly_files
from starhouse.sources.raw import read_raw


@pytest.fixture(scope="module")
def raw(spark, odd):
    frame = read_raw(spark, odd, "arrivals").toPandas()
    return frame.assign(file=list(zip(frame.i94yr, frame.i94mon, strict=True)))


def check_profiles(got: pd.DataFrame, raw: pd.DataFrame) -> None:
    files = sorted(set(raw.file))
    assert len(got) == len(files) * (len(raw.columns) - 1)
    got = got.set_index(["report_year", "report_month", "column_name"])
    for k, file in enumerate(files):
        rows = raw[raw.file.isin(files[:k + 1])]
        for c in rows.columns.drop("file"):
            r, v = got.loc[(int(file[0]), int(file[1]), c)], rows[c].dropna()
            assert (r.rows, r.missing) == (len(rows), len(rows) - len(v))
            assert abs(r.distinct_values - v.nunique()) <= max(0.05 * v.nunique(), 1)
            if len(v) and v.dtype == float:
                assert (r["min"], r["max"]) == (v.min(), v.max()) and r["mean"] == pytest.approx(v.mean())
                low, high, middle = (v < r["median"]).sum() + 1, (v <= r["median"]).sum(), (len(v) + 1) / 2
                assert low <= high and low - 0.02 * len(v) - 1 <= middle <= high + 0.02 * len(v) + 1
            else:
                assert r[["min", "max", "mean", "median"]].isna().all()


def test_running_profile(spark, odd, raw, scratch):
    check_profiles(monthly_files.arrivals_running_profile(spark, odd, scratch).toPandas(), raw)


def test_files_come_one_by_one_and_again(spark, odd, raw, scratch):
    arrivals, store = read_raw(spark, odd, "arrivals"), f"{scratch}/profiles"
    monthly_files.add_files(arrivals.filter("i94mon = 2"), store)
    monthly_files.add_files(arrivals.filter("i94mon = 1").limit(10), store)  # corrected below
    monthly_files.add_files(arrivals.filter("i94mon IN (1, 3)"), store)
    monthly_files.add_files(arrivals.filter("i94mon = 3"), store)
    check_profiles(monthly_files.running_profile(spark.read.parquet(store)).toPandas(), raw[raw.i94mon <= 3])


@pytest.mark.parametrize("sorted_values", [300, 10**6])
def test_drift(spark, odd, raw, monkeypatch, sorted_values):
    monkeypatch.setattr(monthly_files, "SORTED_VALUES", sorted_values)
    got = monthly_files.monthly_file_drift(spark, odd).toPandas().set_index(["report_year", "report_month", "column_name"])
    files = sorted(set(raw.file))
    assert len(got) == (len(files) - 1) * (len(raw.columns) - 3)
    for old, new in zip(files, files[1:], strict=False):
        for c in raw.columns.drop(["file", "i94yr", "i94mon"]):
            a, b = raw[raw.file == old][c], raw[raw.file == new][c]
            r = got.loc[(int(new[0]), int(new[1]), c)]
            assert r.missing_change == pytest.approx(b.isna().mean() - a.isna().mean(), abs=1e-12)
            a, b = a.dropna(), b.dropna()
            if not len(a) or not len(b):
                assert np.isnan(r.distance)
            elif a.dtype == float:
                at = np.union1d(a, b)
                shares = [np.searchsorted(np.sort(x), at, "right") / len(x) for x in (a, b)]
                assert r.distance == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=1e-12), c
            else:
                shares = a.value_counts(normalize=True).sub(b.value_counts(normalize=True), fill_value=0)
                assert r.distance == pytest.approx(shares.abs().sum() / 2, abs=1e-12), c


def test_drift_of_one_file_or_none(spark, odd):
    arrivals = read_raw(spark, odd, "arrivals")
    assert monthly_files.file_drift(arrivals.filter("i94mon = 1")).count() == 0
    assert monthly_files.file_drift(arrivals.limit(0)).count() == 0


def test_drift_of_ties_and_missing_values(spark):
    rows = [
        (1.0, 1.0, "a"), (1.0, 1.0, "a"), (1.0, 2.0, "b"), (1.0, float("nan"), None),
        (2.0, 1.0, "b"), (2.0, 2.0, "b"), (2.0, 2.0, None), (2.0, 2.0, None), (None, 9.0, "c"),
    ]
    arrivals = spark.createDataFrame([(2016.0, *r) for r in rows], "i94yr double, i94mon double, x double, t string")
    got = {r.column_name: (r.report_month, r.missing_change, r.distance) for r in monthly_files.file_drift(arrivals).collect()}
    assert got == {"x": (2, -0.25, pytest.approx(2 / 3 - 1 / 4)), "t": (2, 0.25, pytest.approx(2 / 3))}


def test_sorting_tasks_follow_the_values(spark, odd, raw, monkeypatch):
    monkeypatch.setattr(monthly_files, "SORTED_VALUES", 2000)
    plan = monthly_files.monthly_file_drift(spark, odd)._jdf.queryExecution().executedPlan().toString()
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(file#\d+, column_name#\d+, part#\d+, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert tasks and min(tasks) >= 2 * raw.cicid.nunique() / 2000


def test_ranges_are_found_by_halving(spark):
    cuts = [-2.0, 0.0, 0.0, 1.5, 7.0]
    values = [-3.0, -2.0, -1.0, 0.0, 0.5, 1.5, 6.0, 7.0, 8.0]
    for n in range(1, len(cuts) + 1):
        df = spark.createDataFrame([(v, cuts[:n]) for v in values], "v double, cuts array<double>")
        found = df.select(monthly_files.places_below(F.col("cuts"), F.col("v"), n)).collect()
        assert [r[0] for r in found] == [sum(c < v for c in cuts[:n]) for v in values]
