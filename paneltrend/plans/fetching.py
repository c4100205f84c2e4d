"""Bulletin jobs: daily files, fetch reports, CSV parsing, calendars, bundles and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltrend.functions.dates import backfill_day_range, trailing_week_range
from paneltrend.functions.dates import dated_path as dated_path_of
from paneltrend.functions.dates import format_day as format_day_of
from paneltrend.functions.dates import report_day as report_day_of
from paneltrend.functions.envelopes import envelope_json
from paneltrend.functions.values import pad_code as pad_code_of
from paneltrend.operators import bundles
from paneltrend.operators.panel import to_panel as panel_of
from paneltrend.plans.inputs import bulletin_rows
from paneltrend.sources import bulletins as fetched
from paneltrend.sources import downloads
from paneltrend.sources.tables import read_table, work_dir
from paneltrend.sources.topic import topic_records, write_topic


def read_daily_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per source and calendar day: status and body of that day's file, gaps marked."""
    return fetched.read_daily_files(read_table(spark, tables_dir, "bulletins"))


def split_fetch_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch flagged ok (status 200) or not; the failures are the skipped-dates report."""
    return fetched.split_fetch_results(read_table(spark, tables_dir, "bulletins"))


def missing_days_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of each source's calendar without a successful fetch, with the failed fetch count."""
    return fetched.missing_days(read_table(spark, tables_dir, "bulletins"))


def fetch_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher, how many files appear or change after the weekly run's seven days."""
    return fetched.fetch_window_report(read_table(spark, tables_dir, "bulletins"))


def explode_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six panel columns of every data line of every status-200 bulletin, as text."""
    return bulletin_rows(spark, tables_dir)


def to_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed panel rows of every readable bulletin line."""
    return panel_of(bulletin_rows(spark, tables_dir), keep=["fetch_id", "row_no"])


def report_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bulletin line's report text and the day it was written for."""
    rows = bulletin_rows(spark, tables_dir)
    return rows.select("fetch_id", "row_no", "data", report_day_of("data").alias("day"))


def pad_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct region code text of the bulletins and its two-digit form."""
    codes = bulletin_rows(spark, tables_dir).select(F.col("codice_regione").alias("code")).where(F.col("code").isNotNull())
    return codes.distinct().select("code", pad_code_of("code").alias("region"))


def format_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct bulletin day as yyyy-MM-dd text."""
    days = read_table(spark, tables_dir, "bulletins").select("file_date").distinct()
    return days.select("file_date", format_day_of("file_date").alias("text"))


def dated_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's file address for its run date."""
    runs = read_table(spark, tables_dir, "run_calendar")
    return runs.select("run_id", dated_path_of("url_template", "run_date").alias("url"))


def trailing_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven days before each run date."""
    runs = read_table(spark, tables_dir, "run_calendar")
    return runs.select("run_id", F.explode(trailing_week_range("run_date")).alias("day"))


def backfill_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days each replay run fetches: its explicit range, or four weeks back by weekday."""
    runs = read_table(spark, tables_dir, "run_calendar")
    return runs.select("run_id", F.explode(backfill_day_range("run_date", "start_date", "end_date")).alias("day"))


def _files_by_url(spark: SparkSession, tables_dir: str, wanted: DataFrame) -> DataFrame:
    """The earliest status-200 fetch of each file address in ``wanted``; other bodies are never sorted."""
    fetches = read_table(spark, tables_dir, "bulletins").join(wanted.select("url").distinct(), "url", "left_semi")
    return fetched.successful_files(fetches, by=["url"])


def bundle_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's files of one Monday-to-Sunday week bundled as ``{"message": [...]}``."""
    files = fetched.successful_files(read_table(spark, tables_dir, "bulletins"))
    weekly = files.select("*", F.to_date(F.date_trunc("week", "file_date")).alias("week_start"))
    return bundles.bundle_files(weekly, ["source", "week_start"])


def needed_files(runs: DataFrame) -> DataFrame:
    """Every file address that the calendar's runs need, once, with the number of runs that need it.

    Production runs need the seven days before them, replay runs their range of days, others nothing.
    """
    days = F.when(F.col("mode") == "production", trailing_week_range("run_date"))
    days = days.when(F.col("mode") == "simulation", backfill_day_range("run_date", "start_date", "end_date"))
    wanted = runs.select("run_id", "url_template", F.explode(days).alias("day"))
    wanted = wanted.select("run_id", dated_path_of("url_template", "day").alias("url")).distinct()
    return wanted.groupBy("url").agg(F.count(F.lit(1)).alias("n_runs"))


def download_runs(runs: DataFrame, fetch: downloads.Fetch = downloads.fetch_url, pause: float = 1.0) -> DataFrame:
    """Download each file that the runs need, once however many share it: url, n_runs, attempts, status, message."""
    return downloads.download(needed_files(runs), fetch, pause=pause)


def weekly_fetch_bundle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production runs: the seven daily files before each run date as one bundle, gaps reported.

    Output per run: the bundle of found bodies in day order, how many were
    found and the missing days; a run with no file gets an empty bundle.
    """
    runs = read_table(spark, tables_dir, "run_calendar").where(F.col("mode") == "production")
    days = runs.select("run_id", "url_template", F.explode(trailing_week_range("run_date")).alias("day"))
    days = days.select("run_id", "day", dated_path_of("url_template", "day").alias("url"))
    found = days.join(_files_by_url(spark, tables_dir, days), "url", "left")
    grouped = found.groupBy("run_id").agg(
        F.collect_list(F.when(F.col("fetch_id").isNotNull(), F.struct(F.col("day"), F.col("body")))).alias("_files"),
        F.array_sort(F.collect_list(F.when(F.col("fetch_id").isNull(), F.col("day")))).alias("missing"),
    )
    return grouped.select(
        "run_id",
        bundles.bundle_json(F.col("_files")).alias("bundle"),
        F.size("_files").cast("int").alias("n_files"),
        "missing",
    )


def replay_fetch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulation runs: every day of each replay range with its address and file, if any.

    Days without a file are kept with ``found`` false instead of failing the run.
    """
    runs = read_table(spark, tables_dir, "run_calendar").where(F.col("mode") == "simulation")
    days = runs.select(
        "run_id",
        "url_template",
        F.explode(backfill_day_range("run_date", "start_date", "end_date")).alias("file_date"),
    )
    days = days.select("run_id", "file_date", dated_path_of("url_template", "file_date").alias("url"))
    found = days.join(_files_by_url(spark, tables_dir, days), "url", "left")
    return found.select(
        "run_id", "file_date", "url", F.col("fetch_id").isNotNull().alias("found"), F.col("body").alias("message")
    )


def write_envelopes(spark: SparkSession, tables_dir: str, servers: str | None = None) -> DataFrame:
    """Publish each non-empty status-200 bulletin as a JSON envelope keyed by a fresh uuid.

    Repeated fetches of one file are published again. The fetch id travels in a
    record header; the result is the published records read back from the topic. With Kafka
    ``servers``, the same records are published there too, from the folder that keeps them.
    """
    ok = read_table(spark, tables_dir, "bulletins").where((F.col("status") == 200) & (F.length("body") > 0))
    with_ids = ok.select("fetch_id", "body", F.expr("uuid()").alias("uuid"))
    records = with_ids.select(
        *topic_records(F.col("uuid"), envelope_json("body", "uuid")),
        F.array(F.struct(F.lit("fetch_id").alias("key"), F.encode(F.col("fetch_id").cast("string"), "UTF-8").alias("value"))).alias("headers"),
    )
    target = work_dir(spark, "envelopes")
    write_topic(records.select("key", "value", "headers"), path=target)
    published = spark.read.parquet(target)
    if servers:
        write_topic(published, servers=servers)
    return published.select(
        F.decode(F.get(F.col("headers"), 0)["value"], "UTF-8").cast("long").alias("fetch_id"),
        F.decode("key", "UTF-8").alias("uuid"),
        "key",
        "value",
    )


# Reference SQL (DuckDB dialect) over the same tables, used by the tests to check the plans above.

SPLIT_FETCH_RESULTS_SQL = """
SELECT fetch_id, source, file_date, status, status = 200 AS ok FROM bulletins
"""

FORMAT_DAY_SQL = """
SELECT DISTINCT file_date, strftime(file_date, '%Y-%m-%d') AS text FROM bulletins
"""

DATED_PATH_SQL = """
SELECT run_id, replace(url_template, '%s', strftime(run_date, '%Y%m%d')) AS url FROM run_calendar
"""

TRAILING_WEEK_SQL = """
SELECT run_id, CAST(run_date - 8 + CAST(k AS INTEGER) AS DATE) AS day FROM run_calendar, range(1, 8) AS r(k)
"""

_RUN_DAYS_SQL = """
SELECT run_id, mode, url_template, CAST(d AS DATE) AS day
FROM run_calendar,
LATERAL (SELECT unnest(CASE
  WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN
    CASE WHEN end_date >= start_date THEN generate_series(start_date, end_date, INTERVAL 1 DAY) ELSE [] END
  ELSE generate_series(run_date - 28, run_date + CAST(isodow(run_date) - 1 - 11 AS INTEGER), INTERVAL 1 DAY)
END) AS d)
"""

BACKFILL_DAYS_SQL = "SELECT run_id, day FROM (" + _RUN_DAYS_SQL + ")"

_FIRST_OK_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY fetched_at, fetch_id) AS rn
  FROM bulletins WHERE status = 200) WHERE rn = 1
"""

READ_DAILY_FILES_SQL = """
WITH cal AS (
  SELECT source, CAST(unnest(generate_series(MIN(file_date), MAX(file_date), INTERVAL 1 DAY)) AS DATE) AS file_date
  FROM bulletins GROUP BY source),
ok AS (""" + _FIRST_OK_SQL.format(key="source, file_date") + """),
bad AS (
  SELECT source, file_date, arg_max(status, (fetched_at, fetch_id)) AS status
  FROM bulletins WHERE status <> 200 GROUP BY source, file_date)
SELECT c.source, c.file_date, CAST(CASE WHEN ok.fetch_id IS NOT NULL THEN 200 ELSE bad.status END AS INTEGER) AS status,
       ok.body AS message
FROM cal c LEFT JOIN ok USING (source, file_date) LEFT JOIN bad USING (source, file_date)
"""

MISSING_DAYS_REPORT_SQL = """
WITH cal AS (
  SELECT source, CAST(unnest(generate_series(MIN(file_date), MAX(file_date), INTERVAL 1 DAY)) AS DATE) AS file_date
  FROM bulletins GROUP BY source),
per AS (SELECT source, file_date, COUNT(*) AS n, MAX(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS ok
        FROM bulletins GROUP BY 1, 2)
SELECT c.source, c.file_date, CAST(COALESCE(per.n, 0) AS BIGINT) AS n_failed
FROM cal c LEFT JOIN per USING (source, file_date) WHERE COALESCE(per.ok, 0) = 0
"""

REPLAY_FETCH_JOB_SQL = """
WITH days AS (""" + _RUN_DAYS_SQL + """),
sim AS (SELECT run_id, day AS file_date, replace(url_template, '%s', strftime(day, '%Y%m%d')) AS url
        FROM days WHERE mode = 'simulation'),
files AS (""" + _FIRST_OK_SQL.format(key="url") + """)
SELECT s.run_id, s.file_date, s.url, f.fetch_id IS NOT NULL AS found, f.body AS message
FROM sim s LEFT JOIN files f USING (url)
"""

_UNQUOTE = """CASE WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END"""
_FIELDS = """list_transform(regexp_extract_all(',' || {rec}, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: """ + _UNQUOTE + ")"

EXPLODE_CSV_SQL = """
WITH docs AS (
  SELECT fetch_id, list_filter(list_transform(
    regexp_extract_all(regexp_replace(body, '^\\x{FEFF}', ''), '(?:"[^"]*"|[^"\\n]+)+'),
    lambda r: regexp_replace(r, '\\r$', '')), lambda r: r <> '') AS recs
  FROM bulletins WHERE status = 200),
lines AS (
  SELECT fetch_id, """ + _FIELDS.format(rec="recs[1]") + """ AS header, i
  , recs FROM (SELECT *, unnest(generate_series(2, len(recs))) AS i FROM docs)),
cells AS (SELECT fetch_id, CAST(i - 1 AS INTEGER) AS row_no, header, """ + _FIELDS.format(rec="recs[i]") + """ AS fields FROM lines)
SELECT fetch_id, row_no,
  fields[list_position(header, 'data')] AS data,
  fields[list_position(header, 'codice_regione')] AS codice_regione,
  fields[list_position(header, 'denominazione_regione')] AS denominazione_regione,
  fields[list_position(header, 'ricoverati_con_sintomi')] AS ricoverati_con_sintomi,
  fields[list_position(header, 'terapia_intensiva')] AS terapia_intensiva,
  fields[list_position(header, 'isolamento_domiciliare')] AS isolamento_domiciliare
FROM cells
"""

_DAY_OF = "CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END"
_INT_OF = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"

REPORT_DAY_SQL = "SELECT fetch_id, row_no, data, " + _DAY_OF.format(c="data") + " AS day FROM (" + EXPLODE_CSV_SQL + ")"

PAD_CODE_SQL = (
    "SELECT DISTINCT codice_regione AS code, printf('%02d', " + _INT_OF.format(c="codice_regione") + ") AS region FROM ("
    + EXPLODE_CSV_SQL + ") WHERE codice_regione IS NOT NULL"
)

TO_PANEL_SQL = """
SELECT * FROM (
  SELECT fetch_id, row_no, """ + _DAY_OF.format(c="data") + """ AS date,
    CAST(epoch(""" + _DAY_OF.format(c="data") + """) AS BIGINT) AS timestamp,
    printf('%02d', """ + _INT_OF.format(c="codice_regione") + """) AS region,
    denominazione_regione AS region_name,
    """ + _INT_OF.format(c="isolamento_domiciliare") + """ AS home_isolation,
    """ + _INT_OF.format(c="ricoverati_con_sintomi") + """ AS hospitalized,
    """ + _INT_OF.format(c="terapia_intensiva") + """ AS intensive_care
  FROM (""" + EXPLODE_CSV_SQL + """))
WHERE date IS NOT NULL AND region IS NOT NULL AND region_name IS NOT NULL
  AND home_isolation IS NOT NULL AND hospitalized IS NOT NULL AND intensive_care IS NOT NULL
"""
