"""The stats index kept current while the topic runs: revised files replace their region-days.

The index is a folder of region-day documents. Each has one fixed id, its region and date, and a
version that rises with every change; the largest version of an id counts. Documents lie in parts by
region, so a micro-batch reads the history of its own regions only, and writes only what it changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paneltrend.operators import trend
from paneltrend.plans.inputs import TOPIC_ARRIVAL, topic_panel
from paneltrend.plans.topic import topic_rejects
from paneltrend.schema import PREDICTED, STATS_COLUMNS, STATS_SCHEMA
from paneltrend.streaming.batches import read_batches, skip_empty, start, write_batch

PARTS = 64  # folders that regions are dealt to; more for very many regions

_SCHEMA = T.StructType([*STATS_SCHEMA.fields, T.StructField("version", T.LongType()), T.StructField("part", T.IntegerType())])
_ROW = [c for c in STATS_COLUMNS if c not in PREDICTED and c not in ("region", "date")]


def part_of(region: str | Column, parts: int = PARTS) -> Column:
    """The part of the index that holds a region."""
    return F.pmod(F.xxhash64(region), F.lit(parts)).cast("int")


def document_id() -> Column:
    """The fixed id of a region-day in a sink that is keyed by ids."""
    return F.concat_ws("_", "region", F.date_format("date", "yyyy-MM-dd"))


def create_index(days: DataFrame, index: str, parts: int = PARTS) -> None:
    """Start an index from stored ``days``, one row per region and date, fitted as they are."""
    fitted = trend.rolling_trend(days).select(*STATS_COLUMNS, F.lit(0).cast("long").alias("version"), part_of("region", parts).alias("part"))
    fitted.write.partitionBy("part").mode("errorifexists").parquet(f"{index}/stream_id=start/batch_id=-1")


def read_index(spark: SparkSession, index: str, parts: Sequence[int] | None = None, retried: int | None = None) -> DataFrame:
    """The index as it is: the latest version of each region-day, of the given ``parts`` only if there are any.

    ``retried`` leaves out what the current stream's micro-batch of that number wrote before it failed.
    """
    rows = read_batches(spark, index, _SCHEMA, retried)
    if parts is not None:
        rows = rows.where(F.col("part").isin(list(parts)))
    rest = [c for c in _SCHEMA.fieldNames() if c not in ("region", "date", "version")]
    latest = rows.groupBy("region", "date").agg(F.max(F.struct("version", *rest)).alias("_row"))
    return latest.select("region", "date", "_row.*").select(*_SCHEMA.fieldNames())


def changed_documents(current: DataFrame, arrived: DataFrame, parts: int = PARTS) -> DataFrame:
    """Documents that ``arrived`` rows change, with raised versions: replaced or added ones, and later days whose fit moves.

    ``current`` holds all days of the regions that ``arrived`` has, both one row per region and date.
    """
    old = current.withColumnRenamed("version", "_version")
    new = arrived.select("region", "date", F.struct(*_ROW).alias("_new"))
    merged = old.join(new, ["region", "date"], "full")
    values = [F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in _ROW]
    before = F.struct(*_ROW, *PREDICTED).alias("_before")
    fitted = trend.rolling_trend(merged.select("region", "date", *values, "_version", before))
    moved = F.col("_version").isNull() | ~F.struct(*_ROW, *PREDICTED).eqNullSafe(F.col("_before"))
    version = (F.coalesce("_version", F.lit(0)) + 1).alias("version")
    return fitted.where(moved).select(*STATS_COLUMNS, version, part_of("region", parts).alias("part"))


def run_live_index(
    records: DataFrame,
    index: str,
    checkpoint: str,
    rejects: str,
    deliver: Callable[[DataFrame], None] | None = None,
    trigger: dict | None = None,
    parts: int = PARTS,
) -> StreamingQuery:
    """Stream topic records into the index: the last arrival of each region-day wins, and touched fits are renewed.

    ``index`` was made by ``create_index`` with the same number of ``parts``. Unreadable records and lines go
    to ``rejects``. ``deliver`` gets each batch's changed documents with their ``id``, to send them to any
    sink that replaces documents by id, such as a search index; a retried batch sends the same ones again.
    """

    @skip_empty
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(topic_rejects(batch), rejects, batch_id)
        order = F.struct(*TOPIC_ARRIVAL, *_ROW)
        arrived = topic_panel(batch).groupBy("region", "date").agg(F.max(order).alias("_last")).select("region", "date", "_last.*").persist()
        touched = [p for (p,) in arrived.select(part_of("region", parts)).distinct().collect()]  # at most one row per part
        current = read_index(spark, index, touched, retried=batch_id).join(arrived.select("region").distinct(), "region", "left_semi")
        write_batch(changed_documents(current, arrived, parts), index, batch_id, by=["part"])
        arrived.unpersist()
        if deliver:
            written = read_batches(spark, index, _SCHEMA, only=batch_id)
            deliver(written.select(document_id().alias("id"), *STATS_COLUMNS))

    return start(records, checkpoint, batch_fn, trigger)
