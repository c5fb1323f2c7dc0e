"""Tables that a job writes between its steps, in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starhouse.sources.workspace import work_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: later steps reread files instead of
    computing it again, also after the loss of an executor.

    What was shuffled for it is deleted as soon as it is written. Otherwise the shuffled rows
    of all steps of a long job would stay on disk together.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
