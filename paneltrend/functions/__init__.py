"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from paneltrend.functions.dates import (
    backfill_day_range,
    dated_path,
    epoch_seconds,
    format_day,
    parse_day_text,
    report_day,
    trailing_week_range,
)
from paneltrend.functions.envelopes import (
    decode_utf8,
    envelope_json,
    fresh_uuid,
    message_kind,
    message_text,
    message_texts,
    parse_json_object,
)
from paneltrend.functions.values import clamp_count, pad_code, parse_count

__all__ = [
    "backfill_day_range",
    "clamp_count",
    "dated_path",
    "decode_utf8",
    "envelope_json",
    "epoch_seconds",
    "format_day",
    "fresh_uuid",
    "message_kind",
    "message_text",
    "message_texts",
    "pad_code",
    "parse_count",
    "parse_day_text",
    "parse_json_object",
    "report_day",
    "trailing_week_range",
]
