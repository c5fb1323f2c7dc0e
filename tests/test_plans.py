"""Physical-plan properties: no Python evaluation, anti joins, broadcast code lists, pruning."""

import pytest

from starhouse.plans import arrivals, codes, quality, warehouse


def executed(df) -> str:
    """The final plan, as adaptive execution left it after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_reference_checks_are_anti_joins(spark, sf001):
    for job in (quality.check_airport_references, quality.check_state_references, quality.check_country_references):
        plan = executed(job(spark, sf001))
        assert "LeftAnti" in plan and "LeftOuter" not in plan


def test_code_lists_are_broadcast(spark, sf001):
    plan = executed(warehouse.dim_country_temperature(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan.split("BroadcastHashJoin")[0]


def test_scan_prunes_columns(spark, sf001):
    plan = executed(arrivals.arrivals_per_port(spark, sf001))
    assert "ReadSchema: struct<i94port:string>" in plan


def test_star_join_never_shuffles_the_fact(spark, sf001):
    """With broadcasts by size switched off, as for a fact too large to measure up."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed(codes.star_join(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
