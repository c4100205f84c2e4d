"""Arrival-order operators: first arrivals, arrival levels and late arrivals.

Arrival order is a total order on rows (append time, partition, offset, line).
Running computations in that order are split into time buckets so that a key
that receives a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str = "latest_before",
) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows of the same key, in ``order``.

    ``bucket`` must be non-decreasing in ``order`` (for example the hour of the
    first order column). The running maximum is taken in two levels: per (key,
    bucket) a maximum, whose prefix over earlier buckets is a small window per
    key, then a running maximum within each (key, bucket). No single task ever
    holds a whole key.
    """
    tagged = df.select("*", bucket.alias("_bucket"))
    per_bucket = tagged.groupBy(key, "_bucket").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(key, "_bucket", F.max("_bmax").over(before).alias("_prior"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.select("*", F.max(value).over(inside).alias("_within"))
    joined = within.join(prefix, [key, "_bucket"])
    latest = F.greatest(F.col("_prior"), F.col("_within"))
    return joined.select(*df.columns, latest.alias(out))


def arrival_levels(
    batch: DataFrame,
    order: Sequence[str],
    key: str = "region",
    day: str = "date",
    out: str = "level",
) -> DataFrame:
    """Number each key's rows into levels of strictly rising days, in arrival order.

    A row starts a new level when its day is earlier than the previous arrival's
    day of the same key. Rows of one level arrived after all rows of lower levels,
    so a row may see exactly the rows of its own or lower levels with earlier days.
    Used on one micro-batch at a time.
    """
    w = Window.partitionBy(key).orderBy(*order)
    drop = F.when(F.col(day) < F.lag(day).over(w), 1).otherwise(0)
    marked = batch.select("*", drop.alias("_drop"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.select(*batch.columns, (F.sum("_drop").over(running) + 1).cast("int").alias(out))
