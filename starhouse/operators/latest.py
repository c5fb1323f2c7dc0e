"""Latest version per key: one row per key, chosen by an ordering, as a grouped aggregate.

Rows are dealt by key before they are grouped. ``max_by`` over a struct of the row needs sorted
input, and keys rarely repeat much: combining rows before the shuffle would sort each task's
whole share of the table, only to sort nearly all of it again. Of a key with many rows, a task
holds the best one so far. The number of tasks follows the number of rows, so that what one of
them sorts stays the same size however large the table is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 250_000  # rows that one task sorts, about


def dealt_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with all rows of a key in one task, and about ``TASK_ROWS`` rows in each task.

    A table too small to give every core that many is dealt as the session sees fit.
    """
    tasks = math.ceil(df.count() / TASK_ROWS)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str] | None = None
) -> DataFrame:
    """For each key, the row (``columns``, default all) with the greatest ``order``.

    ``order`` should be a struct whose fields never make it NULL; NULL fields sort lowest.
    Rows whose key is NULL form one group, like any other key value.
    """
    columns = list(columns or df.columns)
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    picked = dealt_by(df, keys).groupBy(*keys).agg(F.max_by(row, order).alias("_row"))
    return picked.select("_row.*")
