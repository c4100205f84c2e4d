"""Reports over the stored stats index: reads, exports, dashboard panels and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneltrend.functions.dates import epoch_seconds as epoch_seconds_of
from paneltrend.functions.dates import parse_day_text
from paneltrend.functions.values import clamp_count as clamp_count_of
from paneltrend.operators import history, panel, reports
from paneltrend.plans.inputs import bulletin_rows, stats, topic_panel_table
from paneltrend.schema import STATS_SCHEMA
from paneltrend.sources import stats as stats_table
from paneltrend.sources.tables import read_table, work_dir


def read_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored stats rows with the ten-column schema; an unreadable date is an error."""
    return stats(spark, tables_dir)


def append_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create an empty stats table, append every stored row to it and read it back."""
    target = work_dir(spark, "stats-table")
    spark.createDataFrame([], STATS_SCHEMA).write.mode("errorifexists").parquet(target)
    stats_table.append_stats(stats(spark, tables_dir), target)
    return stats_table.read_stats(spark, target)


def export_stats_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every stored row as an index document (JSON text) and read the documents back."""
    target = work_dir(spark, "stats-documents")
    stats_table.stats_documents(stats(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def conform_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows rebuilt as typed ten-column rows, failing on a null required value."""
    return panel.conform_stats(read_table(spark, tables_dir, "stats_history"))


def history_before(spark: SparkSession, tables_dir: str, region: str = "03", day: str = "2022-01-01") -> DataFrame:
    """Stored rows of one region strictly before a day (by the date column)."""
    return history.history_before(stats(spark, tables_dir), region, day)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 most recent stored days of each region, ranked from 1 for the latest."""
    return history.latest_per_key(stats(spark, tables_dir))


def clamp_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported and predicted hospitalised counts clamped at zero, nulls kept."""
    raw = read_table(spark, tables_dir, "stats_history")
    return raw.select(
        "region",
        F.col("date").cast("string").alias("date"),
        "hospitalized",
        clamp_count_of("hospitalized").alias("clamped"),
        "predicted_hospitalized",
        clamp_count_of("predicted_hospitalized").alias("predicted_clamped"),
    )


def epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored day and its UTC-midnight epoch seconds (stored timestamps ignored)."""
    days = read_table(spark, tables_dir, "stats_history").select(parse_day_text("date").alias("date"))
    days = days.where(F.col("date").isNotNull()).distinct()
    return days.select("date", epoch_seconds_of("date").alias("seconds"))


def region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored rows per region."""
    return reports.region_counts(stats(spark, tables_dir))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day sums of the stored counts and predictions, zeros kept."""
    return reports.daily_totals(stats(spark, tables_dir))


def chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per day, in date order."""
    return reports.chronological(reports.rows_per_day(stats(spark, tables_dir)))


def region_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of calendar days without a stored row between a region's first and last stored day.

    Re-sent days are folded to one before the window, so a region's window holds one row per
    calendar day at most.
    """
    days = read_table(spark, tables_dir, "stats_history").select("region", F.to_date("date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("region").orderBy("day"))
    gaps = days.withColumn("next", following).where(F.datediff("next", "day") > 1)
    return gaps.select(
        "region",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("next", 1).alias("gap_end"),
        (F.datediff("next", "day") - 1).cast("long").alias("n_days"),
    )


def index_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-days never stored, stored without a bulletin, or stored with counts nobody published."""
    published = panel.to_panel(bulletin_rows(spark, tables_dir), keep=[])
    return reports.reconcile(published, stats(spark, tables_dir))


def resent_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-days stored more than once, with copies and distinct versions."""
    return reports.resent_days(stats(spark, tables_dir))


def dashboard_daily_chart(spark: SparkSession, tables_dir: str, where: str | None = None) -> DataFrame:
    """The dashboard line chart: per day the six sums, zero shown as null, in date order."""
    totals = reports.daily_totals(stats(spark, tables_dir), where=where, zero_as_null=True)
    return reports.chronological(totals)


def union_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and newly parsed topic rows (predictions null) stacked, duplicates kept."""
    fresh = history.with_null_predictions(topic_panel_table(spark, tables_dir))
    return history.union_stats(stats(spark, tables_dir), fresh)


# Reference SQL (DuckDB dialect) over the same tables, used by the tests to check the plans above.

READ_STATS_SQL = """
SELECT CAST(date AS DATE) AS date, timestamp, region, region_name, home_isolation, hospitalized,
       intensive_care, predicted_home_isolation, predicted_hospitalized, predicted_intensive_care
FROM stats_history
"""

REGION_COUNTS_SQL = """
SELECT region, COUNT(*) AS doc_count FROM stats_history GROUP BY region
"""

DAILY_TOTALS_SQL = """
SELECT CAST(date AS DATE) AS date,
       CAST(SUM(home_isolation) AS BIGINT) AS home_isolation,
       CAST(SUM(hospitalized) AS BIGINT) AS hospitalized,
       CAST(SUM(intensive_care) AS BIGINT) AS intensive_care,
       CAST(SUM(predicted_home_isolation) AS BIGINT) AS predicted_home_isolation,
       CAST(SUM(predicted_hospitalized) AS BIGINT) AS predicted_hospitalized,
       CAST(SUM(predicted_intensive_care) AS BIGINT) AS predicted_intensive_care
FROM stats_history GROUP BY 1
"""

DASHBOARD_DAILY_CHART_SQL = """
SELECT CAST(date AS DATE) AS date,
       NULLIF(CAST(SUM(home_isolation) AS BIGINT), 0) AS home_isolation,
       NULLIF(CAST(SUM(hospitalized) AS BIGINT), 0) AS hospitalized,
       NULLIF(CAST(SUM(intensive_care) AS BIGINT), 0) AS intensive_care,
       NULLIF(CAST(SUM(predicted_home_isolation) AS BIGINT), 0) AS predicted_home_isolation,
       NULLIF(CAST(SUM(predicted_hospitalized) AS BIGINT), 0) AS predicted_hospitalized,
       NULLIF(CAST(SUM(predicted_intensive_care) AS BIGINT), 0) AS predicted_intensive_care
FROM stats_history GROUP BY 1 ORDER BY 1
"""

CHRONOLOGICAL_SQL = """
SELECT CAST(date AS DATE) AS date, COUNT(*) AS n_rows FROM stats_history GROUP BY 1 ORDER BY 1
"""

RESENT_DAYS_SQL = """
SELECT region, CAST(date AS DATE) AS date, COUNT(*) AS copies,
       COUNT(DISTINCT (home_isolation, hospitalized, intensive_care)) AS versions
FROM stats_history GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

CLAMP_COUNT_SQL = """
SELECT region, date, hospitalized, CAST(FLOOR(GREATEST(hospitalized, 0)) AS BIGINT) AS clamped,
       predicted_hospitalized,
       CASE WHEN predicted_hospitalized IS NOT NULL
            THEN CAST(FLOOR(GREATEST(predicted_hospitalized, 0)) AS BIGINT) END AS predicted_clamped
FROM stats_history
"""

EPOCH_SECONDS_SQL = """
SELECT DISTINCT TRY_CAST(date AS DATE) AS date,
       CAST(epoch(TRY_CAST(date AS DATE)) AS BIGINT) AS seconds
FROM stats_history WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
"""

HISTORY_BEFORE_SQL = """
SELECT CAST(date AS DATE) AS date, timestamp, region, region_name, home_isolation, hospitalized,
       intensive_care, predicted_home_isolation, predicted_hospitalized, predicted_intensive_care
FROM stats_history WHERE region = '03' AND CAST(date AS DATE) < DATE '2022-01-01'
"""

LATEST_PER_KEY_SQL = """
SELECT region, date, CAST(rank AS INTEGER) AS rank FROM (
  SELECT region, date, row_number() OVER (PARTITION BY region ORDER BY date DESC) AS rank
  FROM (SELECT DISTINCT region, CAST(date AS DATE) AS date FROM stats_history)
) WHERE rank <= 14
"""

CONFORM_STATS_SQL = """
SELECT CAST(date AS DATE) AS date, CAST(epoch(CAST(date AS DATE)) AS BIGINT) AS timestamp,
       printf('%02d', CAST(region AS BIGINT)) AS region, region_name, home_isolation, hospitalized,
       intensive_care, predicted_home_isolation, predicted_hospitalized, predicted_intensive_care
FROM stats_history
"""
