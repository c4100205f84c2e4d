"""Trend jobs over stored stats and fetched bulletins: rolling fits, audits, lines and backfill."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltrend.operators import outlook, regression, trend
from paneltrend.operators.csvcells import explode_csv
from paneltrend.operators.history import keep_first_arrival
from paneltrend.operators.panel import PANEL_COLUMNS, line_reject_reason, missing_header_column, typed_panel_columns
from paneltrend.plans.inputs import history_days, stats
from paneltrend.schema import MEASURES, PREDICTED, STATS_COLUMNS
from paneltrend.sources.bulletins import split_fetch_results
from paneltrend.sources.stats import read_stats
from paneltrend.sources.tables import read_table, work_dir


def rolling_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 15-record trend of each measure for every stored region and day."""
    return trend.rolling_trend(history_days(spark, tables_dir)).select(*STATS_COLUMNS)


def trend_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, day and measure: actual value, untruncated clamped fit and training points."""
    return trend.trend_audit(history_days(spark, tables_dir))


def reference_float_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rolling trend in double precision on epoch seconds, for comparison with stored fits."""
    return trend.float_rolling_trend(history_days(spark, tables_dir)).select(*STATS_COLUMNS)


def national_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rolling trend fitted to national daily totals (not a sum of regional fits).

    The national series has one row per day, so its single window partition is
    bounded by the calendar.
    """
    days = history_days(spark, tables_dir)
    totals = days.groupBy("date").agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])
    national = totals.select(F.lit("national").alias("_series"), "*")
    fitted = trend.rolling_trend(national, key="_series")
    return fitted.select("date", *MEASURES, *PREDICTED)


def trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's trend over the week after its last stored day."""
    return trend.forecast(history_days(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misses of forecasts one to seven days ahead, next to those of repeating the last value."""
    return trend.forecast_errors(history_days(spark, tables_dir))


def prediction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions that are null or differ from the exact rolling trend.

    Stored rows are first reduced to distinct (region, date, measure, stored)
    values, so a day re-sent many times costs one row per distinct value in the join.
    """
    expected = trend.rolling_trend(history_days(spark, tables_dir))
    exp_long = expected.select(
        "region", "date", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"predicted_{m}").alias("expected")) for m in MEASURES]))
    )
    stored = stats(spark, tables_dir).select(
        "region", "date", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"predicted_{m}").alias("stored")) for m in MEASURES]))
    )
    distinct = stored.distinct()
    joined = distinct.join(exp_long, ["region", "date", "measure"])
    differs = F.col("stored").isNull() | (F.col("stored") != F.col("expected"))
    return joined.where(differs).select(
        "region", "date", "measure", "stored", "expected", (F.col("stored") - F.col("expected")).alias("diff")
    )


def fit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One least-squares line per region and measure over all stored rows (x in days)."""
    return regression.region_lines(stats(spark, tables_dir))


def score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's lines evaluated at each of its stored days, unclamped."""
    rows = stats(spark, tables_dir)
    lines = regression.region_lines(rows)
    return regression.score_lines(rows.select("region", "date").distinct(), lines)


def trend_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each region's trend turned, and the peak or low point behind each turn."""
    return trend.turning_points(history_days(spark, tables_dir))


def lookback_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records the trend should look back on, per region and measure."""
    return trend.best_lookbacks(history_days(spark, tables_dir))


def intensive_care_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's intensive-care count a week ahead, predicted from its home and hospital cases."""
    return outlook.predict_ahead(history_days(spark, tables_dir))


def fit_series_model(spark: SparkSession, tables_dir: str, region: str = "03") -> DataFrame:
    """An MLlib linear model of each measure against day number on one region's whole series."""
    series = stats(spark, tables_dir).where(F.col("region") == region)
    series = series.select(trend.day_number("date").alias("x"), *MEASURES)
    return regression.fit_series_model(spark, series, "x")


def parsed_bulletins(bulletins: DataFrame) -> DataFrame:
    """Every data line of every status-200 bulletin, typed, with ``reason`` null when readable.

    ``reason`` is missing_column when the file's header lacks a needed column,
    else the first of bad_date, bad_code, bad_measure; such lines keep only
    their fetch_id, fetched_at and row_no.
    """
    ok = bulletins.where(F.col("status") == 200)
    rows = explode_csv(ok, "body", ["fetch_id", "fetched_at"], header_col="_header")
    reason = F.when(missing_header_column(F.col("_header")), F.lit("missing_column")).otherwise(line_reject_reason())
    typed = rows.select("fetch_id", "fetched_at", "row_no", reason.alias("reason"), *typed_panel_columns())
    complete = reduce(and_, [F.col(c).isNotNull() for c in PANEL_COLUMNS])
    rejected = F.col("reason").isNotNull()
    shown = [F.when(~rejected, F.col(c)).alias(c) for c in PANEL_COLUMNS]
    return typed.where(rejected | complete).select("fetch_id", "fetched_at", "row_no", "reason", *shown)


def score_parsed(lines: DataFrame) -> DataFrame:
    """Stats rows from parsed lines: the first line of each (region, date), with the exact trend.

    The winning line comes from the fetch with the earliest ``fetched_at``, then
    smallest ``fetch_id``, and within a body its first line.
    """
    readable = lines.where(F.col("reason").isNull()).drop("reason")
    first = keep_first_arrival(readable, ["fetched_at", "fetch_id", "row_no"])
    scored = trend.rolling_trend(first.select(*[c for c in STATS_COLUMNS if c not in PREDICTED]))
    return scored.select(*STATS_COLUMNS)


def bulletin_backfill_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Batch backfill: parse every fetched bulletin, keep one row per region and day, fit, write.

    Bodies are parsed once into a staging table of typed lines (cutting the
    lineage, so a lost executor never re-parses more than its own files).
    Writes under ``target`` (a fresh folder by default): ``stats``, replaced on
    every run, ``fetch_report`` with every fetch flagged ok or not, and
    ``rejects`` with the unreadable lines. Returns ``stats`` read back.
    """
    target = target or work_dir(spark, "backfill")
    bulletins = read_table(spark, tables_dir, "bulletins")
    split_fetch_results(bulletins).write.mode("overwrite").parquet(f"{target}/fetch_report")
    parsed_bulletins(bulletins).write.mode("overwrite").parquet(f"{target}/lines")
    lines = spark.read.parquet(f"{target}/lines")
    lines.where(F.col("reason").isNotNull()).select("fetch_id", "row_no", "reason").write.mode("overwrite").parquet(
        f"{target}/rejects"
    )
    score_parsed(lines).write.mode("overwrite").parquet(f"{target}/stats")
    return read_stats(spark, f"{target}/stats")


# Reference SQL (DuckDB dialect) over the same tables, used by the tests to check the plans above.
# The trend is the exact integer form: sums over the 15-row frame in HUGEINT, integer division.

_DAYS_SQL = """
WITH typed AS (
  SELECT CAST(date AS DATE) AS date, region, region_name, home_isolation, hospitalized, intensive_care
  FROM stats_history),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region, date
    ORDER BY home_isolation DESC, hospitalized DESC, intensive_care DESC, region_name DESC) AS rn
  FROM typed),
days AS (SELECT * EXCLUDE (rn), CAST(date - DATE '1970-01-01' AS HUGEINT) AS x FROM ranked WHERE rn = 1)
"""


def _trend_sql(source: str, key: str) -> str:
    frame = f"OVER (PARTITION BY {key} ORDER BY date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)"
    sums = ", ".join(
        f"SUM(CAST({m} AS HUGEINT)) {frame} AS sy_{m}, SUM(x * {m}) {frame} AS sxy_{m}"
        for m in ("home_isolation", "hospitalized", "intensive_care")
    )
    fits = ", ".join(
        f"""CAST(CASE WHEN n * b - a * a = 0 THEN GREATEST(sy_{m}, 0) // n
             ELSE GREATEST(sy_{m} * b - a * (sxy_{m} - x * sy_{m}), 0) // (n * b - a * a) END AS BIGINT)
             AS predicted_{m}"""
        for m in ("home_isolation", "hospitalized", "intensive_care")
    )
    return f"""
sums AS (
  SELECT *, COUNT(*) {frame} AS n, SUM(x) {frame} AS sx, SUM(x * x) {frame} AS sxx, {sums}
  FROM {source}),
terms AS (SELECT *, sx - n * x AS a, sxx - 2 * x * sx + n * x * x AS b FROM sums),
fitted AS (SELECT *, {fits} FROM terms)
"""


ROLLING_TREND_SQL = (
    _DAYS_SQL
    + ","
    + _trend_sql("days", "region")
    + """
SELECT date, CAST(epoch(date) AS BIGINT) AS timestamp, region, region_name, home_isolation, hospitalized,
       intensive_care, predicted_home_isolation, predicted_hospitalized, predicted_intensive_care
FROM fitted
"""
)

NATIONAL_TREND_SQL = (
    _DAYS_SQL
    + """,
national AS (
  SELECT date, CAST(date - DATE '1970-01-01' AS HUGEINT) AS x, 'national' AS series,
         CAST(SUM(home_isolation) AS BIGINT) AS home_isolation, CAST(SUM(hospitalized) AS BIGINT) AS hospitalized,
         CAST(SUM(intensive_care) AS BIGINT) AS intensive_care
  FROM days GROUP BY date),"""
    + _trend_sql("national", "series")
    + """
SELECT date, home_isolation, hospitalized, intensive_care,
       predicted_home_isolation, predicted_hospitalized, predicted_intensive_care
FROM fitted
"""
)

FIT_LINES_SQL = """
WITH pts AS (
  SELECT region, CAST(CAST(date AS DATE) - DATE '1970-01-01' AS HUGEINT) AS x, m.measure, m.value
  FROM stats_history,
  LATERAL (VALUES ('home_isolation', home_isolation), ('hospitalized', hospitalized),
                  ('intensive_care', intensive_care)) AS m(measure, value)),
s AS (
  SELECT region, measure, COUNT(*) AS n, SUM(x) AS sx, SUM(CAST(value AS HUGEINT)) AS sy,
         SUM(x * x) AS sxx, SUM(x * value) AS sxy
  FROM pts GROUP BY region, measure)
SELECT region, measure, n,
  CASE WHEN n * sxx - sx * sx = 0 THEN 0.0
       ELSE CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS slope,
  CASE WHEN n * sxx - sx * sx = 0 THEN CAST(sy AS DOUBLE) / n
       ELSE CAST(sy * sxx - sx * sxy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS intercept
FROM s
"""

SCORE_LINES_SQL = (
    "WITH lines AS (" + FIT_LINES_SQL + """),
days AS (SELECT DISTINCT region, CAST(date AS DATE) AS date FROM stats_history)
SELECT d.region, d.date, l.measure, l.intercept + l.slope * CAST(d.date - DATE '1970-01-01' AS DOUBLE) AS fitted
FROM days d JOIN lines l USING (region)
"""
)

def _unpivot_sql(source: str, prefix: str, alias: str, date_expr: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT region, {date_expr} AS date, '{m}' AS measure, {prefix}{m} AS {alias} FROM {source}"
        for m in ("home_isolation", "hospitalized", "intensive_care")
    )


PREDICTION_AUDIT_SQL = (
    "WITH expected AS (" + ROLLING_TREND_SQL + "),\nstored AS (SELECT DISTINCT * FROM ("
    + _unpivot_sql("stats_history", "predicted_", "stored", "CAST(date AS DATE)")
    + ")),\nexp_long AS ("
    + _unpivot_sql("expected", "predicted_", "expected", "date")
    + """)
SELECT s.region, s.date, s.measure, s.stored, e.expected, s.stored - e.expected AS diff
FROM stored s JOIN exp_long e ON s.region = e.region AND s.date = e.date AND s.measure = e.measure
WHERE s.stored IS NULL OR s.stored <> e.expected
"""
)
