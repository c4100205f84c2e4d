"""Jobs over JSON lines landed by shippers and pollers: typing, pruning, splitting, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paneltrend.operators import events
from paneltrend.sources.tables import read_table

LINE_KEY = ["path", "line_no"]


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with a listing repeated twice counted once: one row per (path, line_no)."""
    return read_table(spark, tables_dir, "landing_events").dropDuplicates(LINE_KEY)


def read_json_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed line typed as a single event, a bundle, another object or invalid JSON."""
    return events.typed_events(landed_lines(spark, tables_dir), [*LINE_KEY, "received_at"])


def keep_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed JSON object with every field but ``message`` removed."""
    return events.keep_fields(landed_lines(spark, tables_dir), LINE_KEY)


def split_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per file carried: bundles split, single events passed through."""
    typed = events.typed_events(landed_lines(spark, tables_dir), LINE_KEY)
    return events.split_bundle(typed, LINE_KEY)


def with_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file message with a freshly drawn uuid."""
    return events.with_uuid(split_bundle(spark, tables_dir)).select(*LINE_KEY, "pos", "uuid")
