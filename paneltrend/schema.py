"""Column names and schemas shared by the whole package."""

from __future__ import annotations

from pyspark.sql import types as T

# The three measures of the panel, keyed by stats column, with the CSV header that carries each.
MEASURE_SOURCES = {
    "home_isolation": "isolamento_domiciliare",
    "hospitalized": "ricoverati_con_sintomi",
    "intensive_care": "terapia_intensiva",
}
MEASURES = tuple(MEASURE_SOURCES)
PREDICTED = tuple(f"predicted_{m}" for m in MEASURES)

# CSV header names of the daily bulletin: report time, region code and region name.
CSV_DATE = "data"
CSV_CODE = "codice_regione"
CSV_NAME = "denominazione_regione"
# The six CSV columns the panel needs, in the order explode_csv returns them.
CSV_COLUMNS = (
    CSV_DATE,
    CSV_CODE,
    CSV_NAME,
    "ricoverati_con_sintomi",
    "terapia_intensiva",
    "isolamento_domiciliare",
)

# Default number of earlier records that join the current one in a trend fit.
LOOKBACK = 14

STATS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), False),
        T.StructField("timestamp", T.LongType(), False),
        T.StructField("region", T.StringType(), False),
        T.StructField("region_name", T.StringType(), False),
        T.StructField("home_isolation", T.LongType(), False),
        T.StructField("hospitalized", T.LongType(), False),
        T.StructField("intensive_care", T.LongType(), False),
        T.StructField("predicted_home_isolation", T.LongType(), True),
        T.StructField("predicted_hospitalized", T.LongType(), True),
        T.StructField("predicted_intensive_care", T.LongType(), True),
    ]
)
STATS_COLUMNS = tuple(f.name for f in STATS_SCHEMA.fields)
STATS_REQUIRED = tuple(f.name for f in STATS_SCHEMA.fields if not f.nullable)

# Records as a Kafka source returns them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
TOPIC_COLUMNS = tuple(f.name for f in TOPIC_SCHEMA.fields)

# Arrival order of topic records: append time, then partition and offset.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

BULLETIN_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("file_date", T.DateType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
