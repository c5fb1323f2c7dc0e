"""Visitors in the country per day and intended state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions import sas_date
from starhouse.plans.labels import OTHER_STATE_CODE, latest_labels, state_list
from starhouse.plans.records import current_arrivals
from starhouse.sources.raw import read_raw


def visitors_present(arrivals: DataFrame, states: DataFrame) -> DataFrame:
    """Arrivals, departures and visitors present per state code and calendar day.

    Current records count from their arrival date to the day before their departure; those
    that depart before they arrive are left out. Codes that ``states`` lacks become 99. Every
    state has every day from the first to the last arrival.

    Records are reduced to one row per state and day with movement. Each of these rows then
    stands for the days up to the state's next one, so the calendar needs no join.
    """
    known = states.select(F.col("state_code").alias("_known"))
    records = (
        current_arrivals(arrivals, ["arrdate", "depdate", "i94addr"])
        .select(sas_date("arrdate").alias("arrived"), sas_date("depdate").alias("departed"), "i94addr")
        .filter("arrived IS NOT NULL AND (departed IS NULL OR departed >= arrived)")
        .join(F.broadcast(known), F.col("i94addr") == F.col("_known"), "left")
        .withColumn("state_code", F.when(F.col("i94addr").isNotNull(), F.coalesce("_known", F.lit(OTHER_STATE_CODE))))
    )
    moves = (
        records.select(
            "state_code",
            F.inline(F.array(
                F.struct(F.col("arrived").alias("moved"), F.lit(1).alias("came"), F.lit(0).alias("left")),
                F.struct(F.col("departed").alias("moved"), F.lit(0).alias("came"), F.lit(1).alias("left")),
            )),
        )
        .filter("moved IS NOT NULL")
        .groupBy("state_code", "moved")
        .agg(F.sum("came").alias("came"), F.sum("left").alias("left"))
    )
    # One task sees all moves here: a row per state code and day, however many records.
    everything = Window.partitionBy(F.lit(0))
    arrival_day = F.when(F.col("came") > 0, F.col("moved"))
    by_day = Window.partitionBy("state_code").orderBy("moved")
    spans = (
        moves.withColumns({"first_day": F.min(arrival_day).over(everything), "last_day": F.max(arrival_day).over(everything)})
        .filter("moved <= last_day")
        .withColumns({
            "stay": F.sum(F.col("came") - F.col("left")).over(by_day),
            "from_day": F.when(F.row_number().over(by_day) == 1, F.col("first_day")).otherwise(F.col("moved")),
            "to_day": F.coalesce(F.date_sub(F.lead("moved").over(by_day), 1), F.col("last_day")),
        })
    )
    return spans.withColumn("day", F.explode(F.sequence("from_day", "to_day"))).select(
        "day",
        "state_code",
        F.when(F.col("day") == F.col("moved"), F.col("came")).otherwise(0).alias("arrivals"),
        F.when(F.col("day") == F.col("moved"), F.col("left")).otherwise(0).alias("departures"),
        F.when(F.col("day") >= F.col("moved"), F.col("stay")).otherwise(0).alias("present"),
    )


def visitors_present_daily(spark: SparkSession, folder: str) -> DataFrame:
    return visitors_present(read_raw(spark, folder, "arrivals"), state_list(latest_labels(spark, folder)))
