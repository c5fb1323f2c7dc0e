"""Forecast of daily arrivals per port of entry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions import nan_to_null, sas_date
from starhouse.sources.raw import read_raw

LEVEL_DAYS = 28  # days that tell how many arrivals to expect in all
WEEKDAY_DAYS = 84  # days that tell how weekdays differ


def arrivals_forecast(arrivals: DataFrame, first_day: dt.date) -> DataFrame:
    """``(i94port, day, predicted, actual)`` for each known port and day of a calendar month.

    Only monthly files before that month, and arrivals before ``first_day``, count as the
    past. All ports together set the level and the weekdays' pattern, from recent weeks; each
    port takes its share of the whole past. A port by itself has too few arrivals on most days
    to tell a trend from chance. ``actual`` is taken from the whole table.
    """
    first = F.lit(first_day)
    file = nan_to_null(F.col("i94yr")) * 12 + nan_to_null(F.col("i94mon"))
    rows = arrivals.filter("i94port IS NOT NULL").select("i94port", "cicid", sas_date("arrdate").alias("day"), file.alias("file"))
    daily = rows.filter((F.col("file") < first_day.year * 12 + first_day.month) & (F.col("day") < first)).groupBy("i94port", "day").agg(
        F.count_distinct("cicid").alias("n")
    )
    ports = daily.groupBy("i94port").agg(F.sum("n").alias("n")).withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
    by_day = daily.filter(F.col("day") >= F.date_sub(first, WEEKDAY_DAYS)).groupBy("day").agg(F.sum("n").alias("n"))
    weekday = F.weekday("day").alias("weekday")
    pattern = by_day.groupBy(weekday).agg((7 * F.sum("n") / F.sum(F.sum("n")).over(Window.partitionBy())).alias("factor"))
    level = by_day.agg((F.sum(F.when(F.col("day") >= F.date_sub(first, LEVEL_DAYS), F.col("n"))) / LEVEL_DAYS).alias("level"))
    month = arrivals.sparkSession.range(1).select(F.explode(F.sequence(first, F.last_day(first))).alias("day"))
    # At most 31 days, with one factor each and one level for all.
    days = month.withColumn("weekday", F.weekday("day")).join(pattern, "weekday", "left").crossJoin(level).select(
        "day", (F.coalesce("factor", F.lit(0.0)) * F.coalesce("level", F.lit(0.0))).alias("expected")
    )
    actual = rows.filter(F.col("day").between(first, F.last_day(first))).groupBy("i94port", "day").agg(F.count_distinct("cicid").alias("actual"))
    return ports.crossJoin(F.broadcast(days)).join(actual, ["i94port", "day"], "left").select(
        "i94port", "day", (F.col("share") * F.col("expected")).alias("predicted"), F.coalesce("actual", F.lit(0)).alias("actual")
    )


def port_arrivals_forecast(spark: SparkSession, folder: str, first_day: str = "2016-12-01") -> DataFrame:
    return arrivals_forecast(read_raw(spark, folder, "arrivals"), dt.date.fromisoformat(first_day))
