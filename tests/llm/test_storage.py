"""Tables written between the steps of a job."""

import time

from pyspark.sql import functions as F

from starhouse.llm.storage import CLEANUP, stored


def test_shuffled_rows_are_deleted_once_written(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before, setting = shuffled(), spark.conf.get(CLEANUP, None)
    df = stored(spark.range(10_000).groupBy((F.col("id") % 1000).alias("k")).count(), "storage_test")
    for _ in range(50):  # files are deleted in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert spark.conf.get(CLEANUP, None) == setting
    assert df.agg(F.count("k"), F.sum("count")).first() == (1000, 10_000)
