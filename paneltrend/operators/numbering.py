"""Numbering all rows of a table in an order, without a task that sees them all."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneltrend.sources.tables import stored


def number_rows(df: DataFrame, order: list[str | Column], name: str, first: int = 0) -> DataFrame:
    """``df`` with its rows numbered ``first``, ``first`` + 1, ... in ``order``, as ``name``.

    The rows are sorted by ranges over all tasks and written once, so numbers stay as given. Each task's
    rows are then moved up by the number of rows before them. Equal rows get numbers in any order.
    """
    # The high bits of a row id name its task, the low 33 its place there.
    rows = stored(df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()), "numbered-rows")
    rows = rows.withColumn("_task", F.shiftright(name, 33))
    sizes = rows.groupBy("_task").count().orderBy("_task").collect()  # one row per task
    before = [(task, start) for (task, _), start in zip(sizes, accumulate((n for _, n in sizes), initial=first), strict=False)]
    starts = df.sparkSession.createDataFrame(before, "_task long, _start long")
    place = F.col(name).bitwiseAND((1 << 33) - 1) + F.col("_start")
    return rows.join(F.broadcast(starts), "_task").withColumn(name, place).select(*df.columns, name)
