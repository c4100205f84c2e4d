"""Jobs over topic records against the stored history: decoding, lookups, scoring, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltrend.functions.envelopes import decode_utf8, parse_json_object
from paneltrend.operators import events, history, trend
from paneltrend.operators.arrivals import running_max_before
from paneltrend.operators.csvcells import explode_csv
from paneltrend.operators.panel import line_reject_reason, missing_header_column
from paneltrend.plans.inputs import TOPIC_ARRIVAL, history_days, stats, topic_messages, topic_panel_table
from paneltrend.schema import ARRIVAL_ORDER, PREDICTED, STATS_COLUMNS, TOPIC_COLUMNS
from paneltrend.sources.tables import read_table, work_dir

_PANEL_STATS = [c for c in STATS_COLUMNS if c not in PREDICTED]


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic record's uuid and CSV message, null where the value is not such an envelope."""
    records = read_table(spark, tables_dir, "topic_records")
    return events.decode_envelope(records, ["partition", "offset"])


def first_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest record of the topic, unchanged."""
    records = read_table(spark, tables_dir, "topic_records").select(*TOPIC_COLUMNS)
    return events.first_message(records, ARRIVAL_ORDER)


def lookup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each incoming region-day, its 14 latest strictly earlier stored days, ranked."""
    current = topic_panel_table(spark, tables_dir)
    return history.lookup_history(current, stats(spark, tables_dir))


def _first_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first arrival of each (region, date) among the topic's panel rows."""
    return history.keep_first_arrival(topic_panel_table(spark, tables_dir), TOPIC_ARRIVAL)


def lookup_fit_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each incoming region-day against stored history only, as a per-row lookup would.

    The points of a row are its region's 14 latest stored days before it plus
    the row itself; other incoming rows never count. Rows already stored are
    scored too.
    """
    current = _first_arrivals(spark, tables_dir).select(*_PANEL_STATS, F.lit(1).alias("level"))
    stored = history_days(spark, tables_dir)
    return trend.visible_trend(current, stored, private=True).select(*STATS_COLUMNS)


def score_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all topic rows as one new batch against stored history; keep only new days.

    The batch keeps the first arrival of each (region, date) and drops days
    already stored; the trend runs over the stored rows the batch needs plus the
    batch, and only batch rows are returned.
    """
    stored = history_days(spark, tables_dir)
    batch = _first_arrivals(spark, tables_dir).select(*_PANEL_STATS)
    fresh = batch.join(stored.select("region", "date"), ["region", "date"], "left_anti")
    context = history.history_context(stored, fresh)
    rows = context.select(*_PANEL_STATS, F.lit(False).alias("_new")).unionByName(
        fresh.select(*_PANEL_STATS, F.lit(True).alias("_new"))
    )
    return trend.rolling_trend(rows).where("_new").select(*STATS_COLUMNS)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic rows that arrive after a later day of the same region already arrived."""
    panel = topic_panel_table(spark, tables_dir)
    flagged = running_max_before(
        panel,
        "region",
        TOPIC_ARRIVAL,
        "date",
        bucket=F.date_trunc("hour", F.col("arrived_at")),
    )
    return flagged.where(F.col("latest_before") > F.col("date")).select(
        "partition", "offset", "row_no", "region", "date", "latest_before"
    )


def topic_rejects(records: DataFrame) -> DataFrame:
    """Every topic record or CSV line that cannot become a panel row, with the reason.

    Record level (row_no null): invalid_json, no_message, not_text. Line level:
    missing_column for every line of a message whose header lacks a needed
    column, else the first of bad_date, bad_code, bad_measure, missing_value.
    """
    parsed = records.select("partition", "offset", parse_json_object(decode_utf8("value")).alias("_v"))
    message = F.col("_v")["message"]
    record_reason = (
        F.when(F.col("_v").isNull(), F.lit("invalid_json"))
        .when(message.isNull() | F.is_variant_null(message), F.lit("no_message"))
        .when(F.schema_of_variant(message) != "STRING", F.lit("not_text"))
    )
    bad_records = parsed.select(
        "partition", "offset", F.lit(None).cast("int").alias("row_no"), record_reason.alias("reason")
    ).where(F.col("reason").isNotNull())
    lines = explode_csv(topic_messages(records), "message", ["partition", "offset"], header_col="_header")
    reason = F.when(missing_header_column(F.col("_header")), F.lit("missing_column")).otherwise(line_reject_reason())
    bad_lines = lines.select("partition", "offset", "row_no", reason.alias("reason")).where(F.col("reason").isNotNull())
    return bad_records.unionByName(bad_lines)


def rejects_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejects table of unreadable topic records and lines, and read it back."""
    target = work_dir(spark, "rejects")
    topic_rejects(read_table(spark, tables_dir, "topic_records")).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB dialect) over the same tables, used by the tests to check the plans above.

FIRST_MESSAGE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM topic_records ORDER BY "timestamp", "partition", "offset" LIMIT 1
"""

DECODE_ENVELOPE_SQL = """
WITH v AS (SELECT "partition", "offset", decode(value) AS t FROM topic_records),
j AS (SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS o FROM v)
SELECT "partition", "offset",
  CASE WHEN json_type(o, '$.uuid') = 'VARCHAR' THEN json_extract_string(o, '$.uuid') END AS uuid,
  CASE WHEN json_type(o, '$.message') = 'VARCHAR' THEN json_extract_string(o, '$.message') END AS message
FROM j
"""
