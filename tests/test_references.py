"""Discovered references against sets of values."""

import pandas as pd
import pytest

from starhouse.operators.references import column_references, column_values


def comparable(v):
    if isinstance(v, str):
        return v
    return str(int(v)) if v == int(v) else ("number", v)


def test_numbers_and_texts(spark):
    a = spark.createDataFrame(pd.DataFrame({"n": [101.0, -5.0, -0.0], "f": [0.5, 0.5, 0.25]}))
    b = spark.createDataFrame([("101", "0101", 0.5), ("-5", "-5", 0.25), ("0", "0", None)], "t string, u string, g double")
    none = spark.createDataFrame([], "table string, column string, value string")
    got = {(r.from_column, r.to_column): (r.matched_rows, r.to_values) for r in column_references({"a": a, "b": b}, none).collect()}
    assert got == {("n", "t"): (3, 3), ("t", "n"): (3, 3), ("f", "g"): (3, 2), ("g", "f"): (2, 2)}


def test_columns_are_read_one_by_one(spark):
    wide = spark.createDataFrame([(1.0, "x", None), (2.5, None, 3)], "a double, b string, c int")
    cells = column_values("wide", wide)
    assert sorted(tuple(r) for r in cells.collect()) == [
        ("wide", "a", "\x002.5"), ("wide", "a", "1"), ("wide", "b", "x"), ("wide", "c", "3"),
    ]
    assert "Generate" not in cells._jdf.queryExecution().executedPlan().toString()
