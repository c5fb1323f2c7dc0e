"""Monthly arrivals files over time: a running profile, and drift from one file to the next.

A file is the arrivals rows of one ``i94yr`` and ``i94mon``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from starhouse.functions.codes import is_missing, nan_to_null
from starhouse.sources.raw import read_raw
from starhouse.sources.workspace import shared_root, work_folder

FILE = ("report_year", "report_month")
DISTINCT_BITS = 15  # 2**15 registers: distinct counts are off by 0.6 % (one deviation)
RANK_ITEMS = 1000  # ranks in a quantile sketch are off by less than 0.5 %
SORTED_VALUES = 250_000  # values that one task puts in order, about


def file_columns() -> list[Column]:
    return [nan_to_null(F.col(c)).cast("int").alias(name) for c, name in zip(("i94yr", "i94mon"), FILE, strict=True)]


def file_profiles(arrivals: DataFrame) -> DataFrame:
    """One row per file and column: counts, extremes, sum, and two sketches that merge.

    One pass and one small aggregate, whatever the number of files. ``low``, ``high``,
    ``total`` and ``ranks`` are NULL for columns that hold no numbers.
    """
    def profile(f: StructField) -> Column:
        value = F.when(~is_missing(F.col(f"`{f.name}`"), f.dataType), F.col(f"`{f.name}`"))
        number = value.cast("double") if isinstance(f.dataType, NumericType) else F.lit(None).cast("double")
        text = (value + F.lit(0.0) if isinstance(f.dataType, NumericType) else value).cast("string")  # one zero, not two
        return F.struct(
            F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count(value).alias("present"),
            F.min(number).alias("low"), F.max(number).alias("high"), F.sum(number).alias("total"),
            F.hll_sketch_agg(text, DISTINCT_BITS).alias("values"), F.kll_sketch_agg_double(number, RANK_ITEMS).alias("ranks"),
        )

    grouped = arrivals.groupBy(*file_columns()).agg(F.array(*[profile(f) for f in arrivals.schema]).alias("profiles"))
    return grouped.select(*FILE, F.inline("profiles"))


def add_files(delivered: DataFrame, store: str) -> None:
    """Store the profiles of the delivered files, each in a folder of its own. A file that
    comes again replaces its profile; all others stay, and no earlier file is read."""
    (
        file_profiles(delivered).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*FILE).parquet(store)
    )


def running_profile(profiles: DataFrame) -> DataFrame:
    """What each column holds in a file and all earlier ones together, from stored profiles.

    ``rows``, ``missing``, ``min``, ``max`` and ``mean`` are exact; ``distinct_values`` and
    ``median`` come from merged sketches. Files without a year or month count as the last.
    """
    so_far = Window.partitionBy("column_name").orderBy(*[F.col(c).asc_nulls_last() for c in FILE]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = profiles.select(
        *[F.col(c).cast("int").alias(c) for c in FILE], "column_name",
        *[F.sum(c).over(so_far).alias(c) for c in ("rows", "present", "total")],
        F.min("low").over(so_far).alias("min"), F.max("high").over(so_far).alias("max"),
        F.hll_union_agg("values").over(so_far).alias("values"), F.kll_merge_agg_double("ranks").over(so_far).alias("ranks"),
    )
    return merged.select(
        *FILE, "column_name", "rows", (F.col("rows") - F.col("present")).alias("missing"), "min", "max",
        F.try_divide("total", "present").alias("mean"), F.hll_sketch_estimate("values").alias("distinct_values"),
        F.when(F.col("min").isNotNull(), F.kll_sketch_get_quantile_double("ranks", F.lit(0.5))).alias("median"),
    )


def arrivals_running_profile(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """The running profile of all monthly files, kept under the output root."""
    store = f"{(output_root or work_folder(spark, 'file_profiles')).rstrip('/')}/arrivals"
    add_files(read_raw(spark, folder, "arrivals"), store)
    return running_profile(spark.read.parquet(store))


def places_below(cuts: Column, value: Column, most: int) -> Column:
    """How many of the ascending ``cuts``, ``most`` of them at most, lie below ``value``: found
    by halving, since there are more cuts the more values there are."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    return F.reduce(steps, F.lit(0), lambda found, step: F.when(
        F.get(cuts, found + step - 1) < value, found + step
    ).otherwise(found))


def file_drift(arrivals: DataFrame) -> DataFrame:
    """How far each column's values shifted from the file before: one row per file but the
    first, and column.

    ``distance`` is, for numbers, the greatest difference between the two files' shares of
    values up to some value (Kolmogorov-Smirnov), and for text half the summed difference
    of all shares; NULL if either file has no value. ``missing_change`` compares the shares of
    missing values.

    Values are counted first, so only distinct ones are compared. To sum shares in order, a
    column is cut into ranges of about ``SORTED_VALUES`` values, each summed by itself and
    then moved up by what lies before it.
    """
    columns = [f for f in arrivals.schema if f.name not in ("i94yr", "i94mon")]
    numeric = [f.name for f in columns if isinstance(f.dataType, NumericType)]
    cells = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            (nan_to_null(F.col(f"`{f.name}`").cast("double")) + 0.0 if f.name in numeric else F.lit(None)).cast("double").alias("number"),
            (F.lit(None) if f.name in numeric else F.col(f"`{f.name}`")).cast("string").alias("text"),
        )
        for f in columns
    ])
    counts = arrivals.select(*file_columns(), F.inline(cells)).groupBy(*FILE, "column_name", "number", "text").agg(
        F.count(F.lit(1)).alias("n")
    ).dropna(subset=list(FILE))
    shared_root(arrivals.sparkSession)
    counts = counts.checkpoint()  # read several times below

    # Each file stands once as the new one and once as the one before the next.
    in_time = Window.orderBy(*FILE)  # over files, not rows
    files = counts.select(*FILE).distinct().withColumns({
        "later": F.lead(F.struct(*FILE)).over(in_time), "place": F.row_number().over(in_time),
    })
    pairs = files.select(*FILE, F.inline(F.array(
        F.struct(F.when(F.col("place") > 1, F.struct(*FILE)).alias("file"), F.lit(True).alias("new")),
        F.struct(F.col("later").alias("file"), F.lit(False).alias("new")),
    ))).filter("file IS NOT NULL")

    def sides(counted: DataFrame, *amounts: str) -> DataFrame:
        """The rows of each file as ``new`` and as ``old`` amounts of the comparisons it is part of."""
        others = [c for c in counted.columns if c not in (*FILE, *amounts)]
        return counted.join(F.broadcast(pairs), list(FILE)).select("file", *others, *[
            F.when(F.col("new") == new, F.col(c)).otherwise(0).alias(f"{side}_{c}")
            for side, new in (("new", True), ("old", False)) for c in amounts
        ])

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])

    value = F.col("number").isNotNull() | F.col("text").isNotNull()
    sizes = counts.groupBy(*FILE, "column_name").agg(*[
        F.sum(F.when(test, F.col("n")).otherwise(0)).alias(name) for test, name in ((value, "values"), (~value, "missing"))
    ])
    totals = summed(sides(sizes, "values", "missing"), "file", "column_name")

    def difference() -> Column:
        return F.abs(F.try_divide("new_n", "new_values") - F.try_divide("old_n", "old_values"))

    parts = max(1, math.ceil(counts.count() / SORTED_VALUES))
    cuts = counts.filter("number IS NOT NULL").groupBy("column_name").agg(
        F.percentile_approx("number", [i / parts for i in range(1, parts)] or [0.5], 10 * parts + 1000).alias("cuts")
    )
    ranged = counts.filter("number IS NOT NULL").join(F.broadcast(cuts), "column_name").select(
        *FILE, "column_name", places_below(F.col("cuts"), F.col("number"), parts).alias("part"), "number", "n"
    )
    by_part = Window.partitionBy("file", "column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_sizes = summed(ranged.drop("number"), *FILE, "column_name", "part")
    before = summed(sides(part_sizes, "n"), "file", "column_name", "part").select(
        "file", "column_name", "part", *[F.coalesce(F.sum(f"{c}_n").over(by_part), F.lit(0)).alias(f"{c}_before") for c in ("new", "old")]
    ).join(totals, ["file", "column_name"])
    # Each value is part of two comparisons. The number of tasks follows from that, so that what
    # one of them sorts stays the same size; few values are dealt as the session sees fit.
    tasks = [2 * parts] if 2 * parts > arrivals.sparkSession.sparkContext.defaultParallelism else []
    dealt = sides(ranged, "n").repartition(*tasks, "file", "column_name", "part")
    # Equal values of both files count together, as the sums run up to a value and not to a row.
    inside = Window.partitionBy("file", "column_name", "part").orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    numbers = (
        dealt.select("file", "column_name", "part", *[F.sum(c).over(inside).alias(c) for c in ("new_n", "old_n")])
        .join(before, ["file", "column_name", "part"])
        .withColumns({f"{c}_n": F.col(f"{c}_n") + F.col(f"{c}_before") for c in ("new", "old")})
        .groupBy("file", "column_name").agg(F.max(difference()).alias("distance"))
    )
    texts = (
        summed(sides(counts.filter("text IS NOT NULL").drop("number"), "n"), "file", "column_name", "text")
        .join(totals, ["file", "column_name"]).groupBy("file", "column_name").agg((F.sum(difference()) / 2).alias("distance"))
    )

    def missing(c: str) -> Column:
        return F.try_divide(F.col(f"{c}_missing"), F.col(f"{c}_missing") + F.col(f"{c}_values"))

    return totals.join(numbers.unionByName(texts), ["file", "column_name"], "left").select(
        "file.*", "column_name", (missing("new") - missing("old")).alias("missing_change"), "distance"
    )


def monthly_file_drift(spark: SparkSession, folder: str) -> DataFrame:
    return file_drift(read_raw(spark, folder, "arrivals"))
