"""Fetched daily bulletins: picking each day's file, calendars of days, failed and missing fetches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OK_STATUS = 200


def split_fetch_results(bulletins: DataFrame) -> DataFrame:
    """Every fetch with ``ok`` true exactly when its status is 200 (an empty body is still ok).

    Rows with ``ok`` false are the report of skipped dates; the rest go on to parsing.
    """
    return bulletins.select("fetch_id", "source", "file_date", "status", (F.col("status") == OK_STATUS).alias("ok"))


def successful_files(bulletins: DataFrame, by: Sequence[str] = ("source", "file_date")) -> DataFrame:
    """One file per group: the earliest status-200 fetch by ``fetched_at``, then ``fetch_id``.

    Output: the ``by`` columns, ``fetch_id``, ``fetched_at`` and ``body``. A min
    over a struct led by the ordering columns keeps one body per group and task
    before the shuffle.
    """
    by = list(by)
    ok = bulletins.where(F.col("status") == OK_STATUS)
    first = ok.groupBy(*by).agg(F.min(F.struct("fetched_at", "fetch_id", "body")).alias("_f"))
    return first.select(*by, "_f.fetch_id", "_f.fetched_at", "_f.body")


def source_calendar(bulletins: DataFrame) -> DataFrame:
    """Every day from each source's earliest to its latest ``file_date``: (source, file_date)."""
    span = bulletins.groupBy("source").agg(F.min("file_date").alias("_lo"), F.max("file_date").alias("_hi"))
    return span.select("source", F.explode(F.sequence("_lo", "_hi")).alias("file_date"))


def daily_files(bulletins: DataFrame) -> DataFrame:
    """Per fetched (source, day): the status 200 file if any, else the latest failure.

    Output: source, file_date, status and message (the chosen body, null for a failure).
    """
    summary = bulletins.groupBy("source", "file_date").agg(
        F.min(F.when(F.col("status") == OK_STATUS, F.struct("fetched_at", "fetch_id", "body"))).alias("_ok"),
        F.max(F.when(F.col("status") != OK_STATUS, F.struct("fetched_at", "fetch_id", "status"))).alias("_bad"),
    )
    return summary.select(
        "source",
        "file_date",
        F.when(F.col("_ok").isNotNull(), F.lit(OK_STATUS)).otherwise(F.col("_bad.status")).cast("int").alias("status"),
        F.col("_ok.body").alias("message"),
    )


def read_daily_files(bulletins: DataFrame) -> DataFrame:
    """One row per source and calendar day: status and message of that day's file.

    The calendar runs from each source's earliest to latest day. A day with a
    status-200 fetch has status 200 and the earliest such body; a day whose
    fetches all failed has the latest failure's status and no message; a day
    never fetched has both null. A missing day is not an error.
    """
    return source_calendar(bulletins).join(daily_files(bulletins), ["source", "file_date"], "left")


def missing_days(bulletins: DataFrame) -> DataFrame:
    """Calendar days of each source without a status-200 fetch, with ``n_failed`` fetches (maybe 0)."""
    per_day = bulletins.groupBy("source", "file_date").agg(
        F.count(F.lit(1)).alias("n_failed"),
        F.max((F.col("status") == OK_STATUS).cast("int")).alias("_ok"),
    )
    joined = source_calendar(bulletins).join(per_day, ["source", "file_date"], "left")
    return joined.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0).select(
        "source", "file_date", F.coalesce(F.col("n_failed"), F.lit(0)).cast("long").alias("n_failed")
    )


def fetch_window_report(bulletins: DataFrame, window: int = 7) -> DataFrame:
    """Per source, how late its files appear and still change: what a run that looks back ``window`` days misses.

    A file appears with its first successful fetch and changes with each later one whose body differs from
    the fetch before. Lags count from the file's day to the day of the fetch. Bodies are compared by
    their digests, so no sort carries them.
    """
    lag = F.datediff(F.to_date("fetched_at"), "file_date")
    fetches = bulletins.where(F.col("status") == OK_STATUS).select("source", "file_date", "fetched_at", "fetch_id", lag.alias("lag"), F.sha2(F.coalesce("body", F.lit("")), 256).alias("_digest"))
    before = F.lag("_digest").over(Window.partitionBy("source", "file_date").orderBy("fetched_at", "fetch_id"))
    news = fetches.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("_digest")))
    first = F.col("_before").isNull()
    files = news.groupBy("source", "file_date").agg(
        F.max(F.when(first, F.col("lag"))).alias("_appears"), F.max(F.when(~first, F.col("lag"))).alias("_changes"), F.max("lag").alias("_needed")
    )
    return files.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("_appears") > window).alias("late_files"),
        F.count("_changes").alias("changed_files"),
        F.count_if(F.col("_changes") > window).alias("late_changes"),
        F.max("_needed").alias("days_needed"),
    )
