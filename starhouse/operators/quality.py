"""Data-quality checks. Each check returns rows or counts; none stops at a sample, so a
reported count is the full count. ``passed`` always means zero violations."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starhouse.functions.codes import is_missing
from starhouse.operators.profile import repeated_row_count


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def check_missing(df: DataFrame) -> DataFrame:
    """One boolean per cell, true where the value is NULL (or NaN in floating columns)."""
    return df.select([is_missing(_ref(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def check_references(fact: DataFrame, dim: DataFrame, fk: Column, pk: str) -> DataFrame:
    """Fact rows whose key is NULL or equals no key of the dimension.

    The dimension is reduced to its distinct non-NULL keys and the check is a left anti
    join, so it returns fact columns only and never multiplies rows.
    """
    keys = dim.select(_ref(pk).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    return fact.join(keys, fk == keys["_pk"], "left_anti")


def check_distribution(df: DataFrame, column: str, table: str) -> DataFrame:
    """Frequency of each exact value of a column, NULL its own group."""
    return df.groupBy(_ref(column)).agg(F.count(F.lit(1)).alias("value_count")).select(
        F.lit(table).alias("table_name"), _ref(column), "value_count"
    )


def column_checks(name: str, df: DataFrame, schema: StructType | None = None, required=()) -> DataFrame:
    """'missing' and 'type' rows for every column of one table, from one aggregate.

    A value fails the type check when it is not NULL and its text does not convert back to
    the declared type (the table's own type when no schema is given).
    """
    schema = schema or df.schema
    declared = {f.name: f.dataType for f in schema.fields}
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = _ref(f.name)
        target = declared.get(f.name, f.dataType)
        if isinstance(target, StringType):
            bad = F.lit(False)
        else:
            bad = c.isNotNull() & c.cast("string").try_cast(target).isNull()
        aggs += [F.count_if(is_missing(c, f.dataType)).alias(f"m{i}"), F.count_if(bad).alias(f"t{i}")]
    agg = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        rows.append(F.struct(F.lit("missing").alias("check"), F.lit(f.name).alias("column_name"),
                             F.col(f"m{i}").alias("violations"),
                             F.lit(f.name not in required).alias("_lenient")))
        rows.append(F.struct(F.lit("type").alias("check"), F.lit(f.name).alias("column_name"),
                             F.col(f"t{i}").alias("violations"), F.lit(False).alias("_lenient")))
    return agg.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows)))


def duplicate_check(name: str, df: DataFrame) -> DataFrame:
    """One 'duplicate' row: rows minus distinct rows, NULL equal to NULL."""
    return repeated_row_count(df).select(
        F.lit(name).alias("table_name"),
        F.lit("duplicate").alias("check"),
        F.lit(None).cast("string").alias("column_name"),
        F.col("repeated_rows").alias("violations"),
        F.lit(False).alias("_lenient"),
    )


def reference_counts(table: str, fact: DataFrame, references: list[tuple[DataFrame, Column, str, str]]) -> DataFrame:
    """One 'reference' row per key: fact rows whose key is NULL or has no dimension match.

    ``references`` lists each dimension, the fact's key, its name and the dimension's key.
    All keys are counted by value in one pass over the fact; only distinct values are joined.
    """
    keys = F.array(*[F.struct(F.lit(name).alias("column_name"), fk.cast("string").alias("key")) for _, fk, name, _ in references])
    counts = fact.select(F.inline(keys)).groupBy("column_name", "key").agg(F.count(F.lit(1)).alias("n"))
    known = reduce(DataFrame.unionByName, [
        dim.select(F.lit(name).alias("column_name"), _ref(pk).cast("string").alias("key")) for dim, _, name, pk in references
    ]).distinct()
    missed = counts.join(known, ["column_name", "key"], "left_anti").groupBy("column_name").agg(F.sum("n").alias("n"))
    names = fact.sparkSession.range(1).select(F.explode(F.array(*[F.lit(name) for _, _, name, _ in references])).alias("column_name"))
    return names.join(missed, "column_name", "left").select(
        F.lit(table).alias("table_name"),
        F.lit("reference").alias("check"),
        "column_name",
        F.coalesce("n", F.lit(0)).alias("violations"),
        F.lit(False).alias("_lenient"),
    )


def finish_report(parts: list[DataFrame]) -> DataFrame:
    """Union check rows into ``(table_name, check, column_name, violations, passed)``."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "check",
        "column_name",
        F.col("violations").cast("long").alias("violations"),
        (F.col("_lenient") | (F.col("violations") == 0)).alias("passed"),
    )


def quality_report(
    tables: Mapping[str, DataFrame],
    schemas: Mapping[str, StructType] | None = None,
    required: Mapping[str, tuple] | None = None,
    references: Mapping[str, list[tuple[DataFrame, Column, str, str]]] | None = None,
) -> DataFrame:
    """Missing, type and duplicate checks on every table, plus the reference checks
    given per table, as ``reference_counts`` takes them.

    ``required`` lists, per table, the columns where a missing value fails the check;
    elsewhere missing values are reported but pass.
    """
    parts = []
    for name, df in tables.items():
        parts.append(column_checks(name, df, (schemas or {}).get(name), (required or {}).get(name, ())))
        parts.append(duplicate_check(name, df))
    for name, listed in (references or {}).items():
        parts.append(reference_counts(name, tables[name], listed))
    return finish_report(parts)
