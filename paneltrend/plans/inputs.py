"""Shared inputs of the plans: parsed bulletins and topic records, typed stats, one row per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltrend.operators.csvcells import explode_csv
from paneltrend.operators.events import decode_envelope
from paneltrend.operators.history import keep_largest_per_day
from paneltrend.operators.panel import to_panel
from paneltrend.sources.stats import typed_stats
from paneltrend.sources.tables import read_table

# Arrival order of topic panel rows: append time, partition, offset, then line in the file.
TOPIC_ARRIVAL = ("arrived_at", "partition", "offset", "row_no")


def bulletin_rows(spark: SparkSession, tables_dir: str, keep=("fetch_id",)) -> DataFrame:
    """CSV rows of every status-200 bulletin body, with ``row_no``."""
    ok = read_table(spark, tables_dir, "bulletins").where(F.col("status") == 200)
    return explode_csv(ok, "body", list(keep))


def stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored stats index, typed."""
    return typed_stats(read_table(spark, tables_dir, "stats_history"))


def history_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored stats reduced to one row per (region, date), largest counts kept."""
    return keep_largest_per_day(stats(spark, tables_dir))


def topic_messages(records: DataFrame) -> DataFrame:
    """Records with a text ``message``: partition, offset, ``arrived_at`` (append time) and the message."""
    decoded = decode_envelope(records.withColumnRenamed("timestamp", "arrived_at"), ["partition", "offset", "arrived_at"])
    return decoded.where(F.col("message").isNotNull()).drop("uuid")


def topic_panel(records: DataFrame) -> DataFrame:
    """Panel rows of topic records whose message is text, with their arrival columns."""
    rows = explode_csv(topic_messages(records), "message", ["partition", "offset", "arrived_at"])
    return to_panel(rows, keep=["partition", "offset", "arrived_at", "row_no"])


def topic_panel_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows of the whole ``topic_records`` table."""
    return topic_panel(read_table(spark, tables_dir, "topic_records"))
