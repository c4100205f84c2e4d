"""Weekly and per-run bundles of daily files, as the production fetch hands them over."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bundle_json(files: Column) -> Column:
    """JSON text ``{"message": [...]}`` of an array of (day, body) structs, in day order."""
    ordered = F.array_sort(files)
    return F.to_json(F.struct(F.transform(ordered, lambda f: f["body"]).alias("message")))


def bundle_files(files: DataFrame, by: Sequence[str], day: str = "file_date", body: str = "body") -> DataFrame:
    """One row per group: ``n_files`` and ``bundle``, the group's bodies ordered by day.

    Groups are small by construction (a week or a run's days, one file each), so
    collecting a group's files is bounded.
    """
    grouped = files.groupBy(*by).agg(
        F.collect_list(F.struct(F.col(day).alias("day"), F.col(body).alias("body"))).alias("_files")
    )
    return grouped.select(*by, F.size("_files").cast("int").alias("n_files"), bundle_json(F.col("_files")).alias("bundle"))
