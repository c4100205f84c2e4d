"""Landed JSON events and topic records: typing, pruning, splitting bundles, ids, first record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltrend.functions.envelopes import (
    decode_utf8,
    fresh_uuid,
    message_kind,
    message_text,
    message_texts,
    parse_json_object,
    uuid_text,
)


def typed_events(lines: DataFrame, keep: Sequence[str], line: str = "line") -> DataFrame:
    """Each JSON line as an event: ``kind`` (single, bundle, other, invalid), ``message`` and ``messages``.

    ``message`` holds the text of a single event; ``messages`` the elements of a
    bundle in order, non-text elements as null.
    """
    parsed = lines.select(*keep, parse_json_object(line).alias("_v"))
    return parsed.select(
        *keep,
        message_kind("_v").alias("kind"),
        message_text("_v").alias("message"),
        message_texts("_v").alias("messages"),
    )


def keep_fields(lines: DataFrame, keep: Sequence[str], line: str = "line", wanted: str = "message") -> DataFrame:
    """Each JSON-object line reduced to its ``wanted`` field, as JSON text in ``event``.

    The field keeps its value and type, null included; an object without it
    becomes ``{}``. Lines that are not JSON objects are dropped.
    """
    objects = lines.select(*keep, parse_json_object(line, [wanted]).alias("_v")).where(F.col("_v").isNotNull())
    field = F.col("_v")[wanted]
    event = F.when(field.isNull(), F.lit("{}")).otherwise(
        F.concat(F.lit('{"' + wanted + '":'), F.to_json(field), F.lit("}"))
    )
    return objects.select(*keep, event.alias("event"))


def split_bundle(events: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per file an event carries: a bundle's text elements with their 0-based ``pos``,
    a single event's message with ``pos`` 0. Other events give nothing.
    """
    singles = events.where(F.col("kind") == "single").select(*keep, F.lit(0).alias("pos"), "message")
    bundles = events.where(F.col("kind") == "bundle").select(*keep, F.posexplode("messages").alias("pos", "message"))
    return singles.unionByName(bundles.where(F.col("message").isNotNull())).select(
        *keep, F.col("pos").cast("int"), "message"
    )


def with_uuid(df: DataFrame, name: str = "uuid") -> DataFrame:
    """Give every row a fresh random uuid in ``name``, replacing any such column."""
    return df.withColumn(name, fresh_uuid())


def decode_envelope(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Topic records' values read as UTF-8 JSON envelopes: ``uuid`` and ``message`` when text."""
    parsed = records.select(*keep, parse_json_object(decode_utf8("value")).alias("_v"))
    return parsed.select(*keep, uuid_text("_v").alias("uuid"), message_text("_v").alias("message"))


def first_message(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """The single first record in ``order`` (a top-1 per task, then one merge)."""
    return records.orderBy(*order).limit(1)
