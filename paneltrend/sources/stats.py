"""The stats table: read it back typed, create it, append to it, export it as documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paneltrend.functions.dates import epoch_seconds, format_day, parse_day_text
from paneltrend.schema import MEASURES, PREDICTED, STATS_COLUMNS, STATS_SCHEMA


def typed_stats(raw: DataFrame) -> DataFrame:
    """Stored stats rows with the declared ten-column schema.

    The stored ``date`` text becomes a day; any other value is copied. A date
    that is not a ``yyyy-MM-dd`` day raises an error rather than turning into null.
    """
    if isinstance(raw.schema["date"].dataType, T.DateType):
        day = F.col("date")
    else:
        day = parse_day_text(F.col("date"))
        day = F.when(day.isNotNull(), day).otherwise(
            F.raise_error(F.concat(F.lit("unreadable stats date: "), F.coalesce(F.col("date"), F.lit("null"))))
        )
    cols = [day.alias("date")]
    for field in STATS_SCHEMA.fields[1:]:
        cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_stats(spark: SparkSession, target: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a stats table (Parquet by default) back with the declared schema."""
    return typed_stats(spark.read.format(fmt).options(**options).load(target))


def ensure_stats_table(spark: SparkSession, name: str, location: str | None = None, by_batch: bool = False) -> None:
    """Create the catalog table ``name`` with the stats schema if it does not exist (idempotent).

    ``by_batch``: over a folder that streaming jobs write, in partitions by stream, micro-batch and part.
    """
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in STATS_SCHEMA.fields]
    parts = ""
    if by_batch:
        columns += ["stream_id string", "batch_id bigint", "part int"]
        parts = " PARTITIONED BY (stream_id, batch_id, part)"
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)}) USING parquet{parts}{where}")


def append_stats(df: DataFrame, target: str, fmt: str = "parquet", **options: str) -> None:
    """Append stats rows to ``target`` as they are; rows already there are not touched.

    Parquet by default; ``fmt="org.elasticsearch.spark.sql"`` writes to a search
    index where that connector is on the classpath.
    """
    df.select(*STATS_COLUMNS).write.format(fmt).options(**options).mode("append").save(target)


def stats_documents(stats: DataFrame) -> DataFrame:
    """Index documents for stats rows: JSON text with the index's ten field names and formats.

    date is ``yyyy-MM-dd`` text and timestamp the UTC-midnight epoch seconds of
    that day; counts and predictions are integers, null where null.
    """
    doc = F.struct(
        format_day("date").alias("date"),
        epoch_seconds("date").alias("timestamp"),
        F.col("region"),
        F.col("region_name"),
        *[F.col(m) for m in MEASURES],
        *[F.col(p) for p in PREDICTED],
    )
    return stats.select(
        F.col("region"),
        format_day("date").alias("date"),
        F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc"),
    )
