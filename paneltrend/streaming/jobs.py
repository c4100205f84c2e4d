"""The streaming jobs themselves: each returns a started ``StreamingQuery``.

Sources are streaming DataFrames (a Kafka topic or a folder standing in for
it, a landing folder); sinks are folders of Parquet partitioned by batch.
``trigger`` defaults to ``availableNow``: each run drains what has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paneltrend.functions.envelopes import envelope_json
from paneltrend.operators import events, history, trend
from paneltrend.operators.arrivals import arrival_levels
from paneltrend.operators.numbering import number_rows
from paneltrend.plans.inputs import TOPIC_ARRIVAL, topic_panel
from paneltrend.plans.topic import topic_rejects
from paneltrend.schema import MEASURES, PREDICTED, STATS_COLUMNS, STATS_SCHEMA
from paneltrend.streaming.batches import batch_written, count_batch, read_batches, skip_empty, start, write_batch
from paneltrend.streaming.live_index import part_of
from paneltrend.sources.landing import numbered_lines
from paneltrend.sources.tables import materialize
from paneltrend.sources.topic import topic_records, write_topic

_PANEL_STATS = [c for c in STATS_COLUMNS if c not in PREDICTED]

# Scored rows in the sink: the stats columns and the part that holds the region.
SINK_SCHEMA = T.StructType([*STATS_SCHEMA.fields, T.StructField("part", T.IntegerType())])

_PLACE = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("row_no", T.IntegerType())]

# Panel rows with their place in the topic.
PANEL_SCHEMA = T.StructType([*_PLACE, *[STATS_SCHEMA[c] for c in _PANEL_STATS]])

# First arrivals: the region-day, its place in the topic, then name and counts.
FIRST_SCHEMA = T.StructType([STATS_SCHEMA["region"], STATS_SCHEMA["date"], *_PLACE, *[STATS_SCHEMA[c] for c in ("region_name", *MEASURES)]])

# What each micro-batch read, accepted and rejected, and the span of append times it covered.
REPORT_SCHEMA = T.StructType(
    [
        *[T.StructField(c, T.LongType()) for c in ("records", "accepted", "rejects")],
        *[T.StructField(c, T.TimestampType()) for c in ("first_at", "last_at")],
    ]
)


def run_panel_stream(records: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Topic records to panel rows, one per readable CSV line, appended to a Parquet folder.

    No scoring and no deduplication: re-sent records give their rows again. The
    file sink with a checkpoint neither loses nor repeats rows on restart.
    """
    rows = topic_panel(records).select(*PANEL_SCHEMA.fieldNames())
    writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_copy_stream(records: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Records appended unchanged to a Parquet folder, position kept in the checkpoint."""
    writer = records.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _drop_known(batch: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Batch rows whose (region, date) is not among ``stored_keys``.

    The batch's keys probe the stored keys with a semi-join; only matches travel
    back to the anti-join.
    """
    keys = batch.select("region", "date").distinct()
    found = stored_keys.select("region", "date").join(keys, ["region", "date"], "left_semi")
    return batch.join(found, ["region", "date"], "left_anti")


def run_first_arrival_stream(records: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep only the first arrival of each (region, date); later copies never replace it.

    Within a batch the first in arrival order wins; across batches the sink
    holds the days already kept and an anti-join drops repeats.
    """

    @skip_empty
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        panel = topic_panel(batch)
        first = history.keep_first_arrival(panel, TOPIC_ARRIVAL)
        kept = read_batches(spark, sink, FIRST_SCHEMA, retried=batch_id)
        fresh = _drop_known(first, kept)
        write_batch(fresh.select(*FIRST_SCHEMA.fieldNames()), sink, batch_id)

    return start(records, checkpoint, batch_fn, trigger)


def score_batch(spark: SparkSession, batch: DataFrame, stored: DataFrame, lookback: int = 14) -> tuple[DataFrame, DataFrame]:
    """Score one micro-batch of topic records against stored days.

    A panel row is accepted when its (region, date) is neither stored nor
    accepted earlier (the first arrival wins). Each accepted row is fitted over
    itself and its region's ``lookback`` latest earlier days among stored rows
    and rows accepted before it, so any batching gives the same rows.
    ``stored`` holds one row per (region, date) with the panel columns. If it lies in parts by region
    (column ``part``), only those of the batch's regions are read, so the work doesn't grow with other regions.
    Returns the scored rows and the persisted input rows, to unpersist once written.
    """
    panel = topic_panel(batch)
    first = materialize(history.keep_first_arrival(panel, TOPIC_ARRIVAL))
    if "part" in stored.columns:
        touched = first.select(part_of("region")).distinct().collect()  # at most one row per part
        stored = stored.where(F.col("part").isin([p for (p,) in touched]))
    fresh = arrival_levels(_drop_known(first, stored), TOPIC_ARRIVAL)
    context = history.history_context(stored, fresh, n=lookback)
    rows = fresh.select(*_PANEL_STATS, "level").persist()
    return trend.visible_trend(rows, context, lookback=lookback).select(*STATS_COLUMNS), rows


def run_trend_stream(
    records: DataFrame,
    stored: DataFrame,
    sink: str,
    checkpoint: str,
    rejects: str | None = None,
    trigger: dict | None = None,
    report: str | None = None,
) -> StreamingQuery:
    """Micro-batch trend job: decode, parse, skip stored days, fit each measure, append.

    ``stored`` is the earlier stats history, one row per (region, date), in parts by region where it is
    long; rows this job wrote in earlier batches join it as history. Unreadable records and
    lines go to ``rejects`` instead of stopping the stream. Empty batches write nothing.
    With ``rejects`` and ``report``, each batch adds a row to ``report``: what it read, accepted and
    rejected, and the span of append times it covered. A retried batch replaces its row.
    """

    @skip_empty
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        if rejects:
            write_batch(topic_rejects(batch), rejects, batch_id)
        written = read_batches(spark, sink, SINK_SCHEMA, retried=batch_id).select(*_PANEL_STATS, "part")
        part = F.col("part") if "part" in stored.columns else part_of("region").alias("part")
        history_now = stored.select(*_PANEL_STATS, part).unionByName(written)
        scored, rows = score_batch(spark, batch, history_now)
        write_batch(scored.withColumn("part", part_of("region")), sink, batch_id, by=["part"])
        rows.unpersist()
        if rejects and report:
            counts = [F.lit(count_batch(spark, table, batch_id)).cast("long").alias(name) for name, table in (("accepted", sink), ("rejects", rejects))]
            span = batch.agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
            write_batch(span.select("records", *counts, "first_at", "last_at"), report, batch_id)
        batch.unpersist()

    return start(records, checkpoint, batch_fn, trigger)


LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)


def run_ingest_stream(
    lines: DataFrame,
    topic_sink: str,
    ledger: str,
    checkpoint: str,
    topic: str = "stats",
    trigger: dict | None = None,
    servers: str | None = None,
) -> StreamingQuery:
    """Landing lines to keyed envelopes on the topic: Kafka if ``servers`` are given, else a Parquet folder.

    ``lines`` come from ``read_landing_files``, or carry their own ``line_no``. Splits bundles, keeps only
    ``message``, draws a fresh uuid per record and publishes ``key`` = uuid bytes, ``value`` =
    ``{"message", "uuid"}`` JSON, in the order of path, line and place in the bundle, batch after batch.

    The ``ledger`` traces each record to its file and line. A batch's uuids and offsets are stored there
    before it is published, and a retry publishes the stored ones, so no record ever gets a second id. In
    the folder a retry replaces its batch. Kafka numbers records itself and may get a retried batch again,
    under the same keys: ``sources.topic.unique_records`` leaves those out. A (path, line_no) in the ledger
    isn't published again, whatever stream lists it.
    """

    @skip_empty
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not batch_written(spark, ledger, batch_id):
            numbered = batch.dropDuplicates(["path", "line_no"]) if "line_no" in batch.columns else numbered_lines(batch)
            before = read_batches(spark, ledger, LEDGER_SCHEMA, retried=batch_id)
            fresh = numbered.join(before.select("path", "line_no").distinct(), ["path", "line_no"], "left_anti")
            files = events.split_bundle(events.typed_events(fresh, ["path", "line_no"]), ["path", "line_no"])
            last = before.agg(F.max("topic_offset")).first()[0]
            first = 0 if last is None else last + 1
            records = number_rows(events.with_uuid(files), ["path", "line_no", "pos"], "topic_offset", first)
            write_batch(records.select(*LEDGER_SCHEMA.fieldNames()), ledger, batch_id)
        records = read_batches(spark, ledger, LEDGER_SCHEMA, only=batch_id)
        envelopes = topic_records(F.col("uuid"), envelope_json("message", "uuid"), topic)
        if servers:
            write_topic(records.orderBy("topic_offset").select(*envelopes), topic, servers=servers)
            return
        place = [F.lit(0).alias("partition"), F.col("topic_offset").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")]
        write_batch(records.select(*envelopes, *place), topic_sink, batch_id)

    return start(lines, checkpoint, batch_fn, trigger)
