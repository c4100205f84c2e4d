"""Micro-batch helpers: skipping empty batches, idempotent per-batch output, reading sinks back."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], None]


def skip_empty(batch_fn: BatchFn) -> BatchFn:
    """Wrap a ``foreachBatch`` function so that an empty micro-batch writes nothing."""

    @functools.wraps(batch_fn)
    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch_fn(batch, batch_id)

    return run


def stream_id(spark: SparkSession) -> str:
    """Id of the stream whose micro-batch runs now; it lives as long as the stream's checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def start(stream: DataFrame, checkpoint: str, batch_fn: BatchFn, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``batch_fn``; by default it drains what has arrived."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def write_batch(df: DataFrame, table: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Write a micro-batch's output to its own folder of ``table``, named by stream and batch, with subfolders ``by`` columns.

    A retry replaces that batch's rows. A stream with a new checkpoint counts its batches from zero
    again, but has a new id, so it never touches rows stored before.
    """
    df.write.mode("overwrite").partitionBy(*by).parquet(f"{table}/stream_id={stream_id(df.sparkSession)}/batch_id={batch_id}")


def batch_written(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether the current stream's micro-batch is in ``table``, written to its end."""
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(f"{table}/stream_id={stream_id(spark)}/batch_id={batch_id}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def count_batch(spark: SparkSession, table: str, batch_id: int) -> int:
    """Number of rows that the current stream's micro-batch has written to ``table``."""
    return spark.read.parquet(f"{table}/stream_id={stream_id(spark)}/batch_id={batch_id}").count()


def read_sink(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Rows that a stream has written to the folder ``table``.

    A table that does not exist yet reads as empty; any other failure to read is raised.
    """
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, table: str, schema: T.StructType, retried: int | None = None, only: int | None = None) -> DataFrame:
    """Rows written so far to a per-batch table: without those of the current stream's batch ``retried``, or ``only`` those of one."""
    full = T.StructType([*schema.fields, T.StructField("stream_id", T.StringType()), T.StructField("batch_id", T.LongType())])
    df = read_sink(spark, table, full)
    if retried is not None:
        df = df.where((F.col("stream_id") != stream_id(spark)) | (F.col("batch_id") != retried))
    if only is not None:
        df = df.where((F.col("stream_id") == stream_id(spark)) & (F.col("batch_id") == only))
    return df
