"""The stats topic: subscribe as a stream, publish keyed envelopes.

With Kafka servers given, the Kafka source and sink are used. Without them a
folder of Parquet files with the same record columns stands in for the topic,
which is how the jobs are exercised where no broker runs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltrend.schema import TOPIC_SCHEMA


def read_topic(
    spark: SparkSession,
    topic: str = "stats",
    servers: str | None = None,
    path: str | None = None,
    max_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """A streaming DataFrame of topic records from the earliest offset.

    Columns: key, value, topic, partition, offset, timestamp, timestampType.
    ``max_per_trigger`` bounds a micro-batch (offsets for Kafka, files for a folder).
    """
    if servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    if path is None:
        raise ValueError("read_topic needs Kafka servers or a folder path")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(path).where(F.col("topic") == topic)


def unique_records(records: DataFrame, within: str = "1 day") -> DataFrame:
    """The stream without records whose key came before, such as those of a producer's retry.

    Keys are remembered for the time ``within``, by the records' append times.
    """
    return records.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(["key"])


def topic_records(key_text, envelope_text, topic: str = "stats"):
    """Columns of a record to publish: UTF-8 ``key`` and ``value`` bytes and the topic name."""
    return [
        F.encode(key_text, "UTF-8").alias("key"),
        F.encode(envelope_text, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    ]


def next_offset(spark: SparkSession, path: str, topic: str = "stats") -> int:
    """One more than the largest offset of ``topic`` in a Parquet folder; 0 where it has no records yet."""
    try:
        records = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    largest = records.where(F.col("topic") == topic).agg(F.max("offset")).first()[0]
    return 0 if largest is None else largest + 1


def write_topic(records: DataFrame, topic: str = "stats", servers: str | None = None, path: str | None = None) -> None:
    """Publish records (``key``, ``value``, optional ``headers``) to the topic.

    Kafka when ``servers`` are given, else appended to a Parquet folder with the
    record columns a stream source returns. Offsets there go on from the topic's largest,
    so one writer at a time never uses an offset twice.
    """
    extra = ["headers"] if "headers" in records.columns else []
    if servers:
        (
            records.select("key", "value", *extra)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
        return
    if path is None:
        raise ValueError("write_topic needs Kafka servers or a folder path")
    records.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + next_offset(records.sparkSession, path, topic)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *extra,
    ).write.mode("append").parquet(path)
