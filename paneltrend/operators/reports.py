"""Dashboard aggregations over stored stats rows: daily totals, per-region counts, re-sent days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltrend.schema import MEASURES, PREDICTED


def daily_totals(stats: DataFrame, where: str | None = None, zero_as_null: bool = False) -> DataFrame:
    """One row per day with the six sums: three counts and three predictions.

    Every stored row counts, repeats included; nulls are skipped and a sum over
    no value is null. With ``zero_as_null`` a sum of 0 is shown as null, as the
    dashboard's line chart does. ``where`` is an optional SQL filter (the
    dashboard's query), applied before aggregating.
    """
    rows = stats.where(where) if where else stats
    sums = []
    for c in (*MEASURES, *PREDICTED):
        s = F.sum(F.col(c)).cast("long")
        sums.append((F.nullif(s, F.lit(0).cast("long")) if zero_as_null else s).alias(c))
    return rows.groupBy("date").agg(*sums)


def chronological(df: DataFrame, day: str = "date") -> DataFrame:
    """Rows in ascending day order (a total sort, range-partitioned by Spark)."""
    return df.orderBy(day)


def region_counts(stats: DataFrame, where: str | None = None) -> DataFrame:
    """Number of stored rows per region (exact text), repeats included, as ``doc_count``."""
    rows = stats.where(where) if where else stats
    return rows.groupBy("region").agg(F.count(F.lit(1)).alias("doc_count"))


def rows_per_day(stats: DataFrame) -> DataFrame:
    """Number of stored rows per day, repeats included, as ``n_rows``."""
    return stats.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"))


def resent_days(stats: DataFrame) -> DataFrame:
    """(region, date) groups stored more than once, with copies and distinct count triples."""
    grouped = stats.groupBy("region", "date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(*[F.col(m) for m in MEASURES]).alias("versions"),
    )
    return grouped.where(F.col("copies") > 1)


def reconcile(published: DataFrame, stored: DataFrame) -> DataFrame:
    """Region-days whose stored counts differ from what was published.

    A version is one triple of counts. A day is listed when it has no stored version
    (``not_stored``), no published one (``not_published``), or a stored one that nobody published
    (``differs``). Copies are folded before they are shuffled.
    """
    side = lambda df, here: df.select("region", "date", *MEASURES, F.lit(here).alias("_stored"))
    versions = side(published, 0).unionByName(side(stored, 1)).groupBy("region", "date", *MEASURES)
    versions = versions.agg(F.max(1 - F.col("_stored")).alias("p"), F.max("_stored").alias("s"))
    days = versions.groupBy("region", "date").agg(F.sum("p").alias("n_published"), F.sum("s").alias("n_stored"), F.sum(F.col("p") * F.col("s")).alias("n_common"))
    state = F.when(F.col("n_stored") == 0, "not_stored").when(F.col("n_published") == 0, "not_published").otherwise("differs")
    unsound = days.where((F.col("n_stored") == 0) | (F.col("n_common") < F.col("n_stored")))
    return unsound.select("region", "date", state.alias("state"), "n_published", "n_stored", "n_common")
