"""Streaming jobs run over the tables: each drains its source once and returns its sink read back.

The ``topic_records`` and ``landing_events`` tables stand in for the topic and
the landing folder: they are read as file streams, so the same jobs run
against Kafka by passing a Kafka source instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltrend.functions.envelopes import decode_utf8, message_text, parse_json_object, uuid_text
from paneltrend.plans.inputs import history_days
from paneltrend.schema import LANDING_SCHEMA, STATS_SCHEMA, TOPIC_SCHEMA
from paneltrend.sources import tables
from paneltrend.sources.landing import read_landing_files
from paneltrend.sources.stats import ensure_stats_table
from paneltrend.sources.tables import work_dir
from paneltrend.sources.topic import read_topic as subscribe
from paneltrend.streaming import jobs
from paneltrend.streaming.batches import read_batches, read_sink
from paneltrend.streaming.live_index import create_index, part_of, read_index, run_live_index


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscribe(spark, path=tables.stream_path(tables_dir, "topic_records"))


def _landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.readStream.schema(LANDING_SCHEMA).parquet(tables.stream_path(tables_dir, "landing_events"))


def _history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history with one row per region-day, written once in parts by region for the micro-batches."""
    return tables.stored(history_days(spark, tables_dir).withColumn("part", part_of("region")), "history-days", by=["part"])


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to the topic from the earliest offset and return every record as received."""
    work = work_dir(spark, "topic-copy")
    _drain(jobs.run_copy_stream(_topic_stream(spark, tables_dir), f"{work}/records", f"{work}/checkpoint"))
    return read_sink(spark, f"{work}/records", TOPIC_SCHEMA)


def topic_to_panel_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream topic records into the panel table, one row per readable CSV line."""
    work = work_dir(spark, "panel-stream")
    _drain(jobs.run_panel_stream(_topic_stream(spark, tables_dir), f"{work}/panel", f"{work}/checkpoint"))
    return read_sink(spark, f"{work}/panel", jobs.PANEL_SCHEMA)


def stream_dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream topic records keeping only the first arrival of each region-day."""
    work = work_dir(spark, "first-arrivals")
    _drain(jobs.run_first_arrival_stream(_topic_stream(spark, tables_dir), f"{work}/first", f"{work}/checkpoint"))
    return read_batches(spark, f"{work}/first", jobs.FIRST_SCHEMA).select(*jobs.FIRST_SCHEMA.fieldNames())


def trend_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream topic records into scored stats rows appended after the stored history."""
    work = work_dir(spark, "trend-stream")
    stored = _history_table(spark, tables_dir)
    query = jobs.run_trend_stream(
        _topic_stream(spark, tables_dir), stored, f"{work}/stats", f"{work}/checkpoint", rejects=f"{work}/rejects"
    )
    _drain(query)
    return read_batches(spark, f"{work}/stats", jobs.SINK_SCHEMA).select(*STATS_SCHEMA.fieldNames())


def live_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep an index of the stored history current while topic records arrive; the last arrival of a region-day wins."""
    work = work_dir(spark, "live-index")
    create_index(history_days(spark, tables_dir), f"{work}/index")
    _drain(run_live_index(_topic_stream(spark, tables_dir), f"{work}/index", f"{work}/checkpoint", f"{work}/rejects"))
    return read_index(spark, f"{work}/index").select(*STATS_SCHEMA.fieldNames())


def landing_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain landed lines into keyed envelopes on the topic; return the published records."""
    work = work_dir(spark, "ingest")
    query = jobs.run_ingest_stream(
        _landing_stream(spark, tables_dir), f"{work}/topic", f"{work}/ledger", f"{work}/checkpoint"
    )
    _drain(query)
    records = read_batches(spark, f"{work}/topic", TOPIC_SCHEMA)
    parsed = records.select("key", "value", parse_json_object(decode_utf8("value")).alias("_v"))
    return parsed.select(
        message_text("_v").alias("message"),
        uuid_text("_v").alias("uuid"),
        "key",
        "value",
    )


def stream_batches_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the trend job and report what each micro-batch read, accepted and rejected, and when."""
    work = work_dir(spark, "batch-report")
    stored, source = _history_table(spark, tables_dir), _topic_stream(spark, tables_dir)
    _drain(jobs.run_trend_stream(source, stored, f"{work}/stats", f"{work}/checkpoint", rejects=f"{work}/rejects", report=f"{work}/report"))
    return read_batches(spark, f"{work}/report", jobs.REPORT_SCHEMA).select("batch_id", *jobs.REPORT_SCHEMA.fieldNames())


def publish_landing_folder(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Publish the raw JSON files of a landing folder to the topic in order; returns the ledger of records.

    ``work`` keeps the topic, the ledger and the checkpoint: a run with the same folder goes on where the
    last one stopped, publishes nothing twice and keeps the offsets and uuids already given.
    """
    work = work or work_dir(spark, "landing")
    _drain(jobs.run_ingest_stream(read_landing_files(spark, folder), f"{work}/topic", f"{work}/ledger", f"{work}/ingest-checkpoint"))
    return read_batches(spark, f"{work}/ledger", jobs.LEDGER_SCHEMA).select(*jobs.LEDGER_SCHEMA.fieldNames())


def landing_to_stats(spark: SparkSession, folder: str, table: str, work: str | None = None) -> DataFrame:
    """From the raw JSON files of a landing folder to the stats table ``table``, created if it is missing.

    The files are published to the topic, and the topic is streamed into scored rows. Each micro-batch
    adds its rows to the table itself. With the same ``work`` folder a stopped run goes on where it was.
    """
    work = work or work_dir(spark, "landing-to-stats")
    publish_landing_folder(spark, folder, work)
    ensure_stats_table(spark, table, f"{work}/stats", by_batch=True)
    source = subscribe(spark, path=f"{work}/topic/*/*")
    stored = spark.createDataFrame([], STATS_SCHEMA)
    _drain(jobs.run_trend_stream(source, stored, f"{work}/stats", f"{work}/trend-checkpoint", rejects=f"{work}/rejects"))
    spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.table(table).select(*STATS_SCHEMA.fieldNames())


def skip_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the trend job twice on one checkpoint: the second run finds nothing new.

    Returns one row per batch folder written; batches without records leave none.
    """
    work = work_dir(spark, "skip-empty")
    stored = _history_table(spark, tables_dir)
    for _ in range(2):
        _drain(jobs.run_trend_stream(_topic_stream(spark, tables_dir), stored, f"{work}/stats", f"{work}/checkpoint"))
    written = read_batches(spark, f"{work}/stats", STATS_SCHEMA)
    return written.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_written"))
