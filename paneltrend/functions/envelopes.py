"""JSON envelopes and events: decoding, typing the ``message`` field, building envelopes.

Lines are parsed once, with fields as Spark's ``VARIANT``, so the type of ``message``
(text, array, null, missing or other) can be told apart; a string field would silently
turn an array into its JSON text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Bytes to text as UTF-8, null when they are not valid UTF-8 (such as a record cut inside a letter)."""
    return F.try_validate_utf8(_col(value).cast("string"))


def parse_json_object(text: Column | str, fields: Sequence[str] = ("message", "uuid")) -> Column:
    """The wanted ``fields`` of a JSON object as a struct of ``VARIANT``s; null when the text isn't one JSON object.

    A missing field is null. Of several fields with one name the last counts.
    """
    t = _col(text)
    # Read as the only element of an array, so that anything after the object makes the text invalid.
    listed = F.from_json(
        F.concat(F.lit("["), t, F.lit("]")),
        "array<struct<" + ",".join(f"`{f}`:variant" for f in fields) + ">>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    # The lambda names the parsed array, so the text is parsed once.
    return F.transform(F.array(listed), lambda e: F.when((F.size(e) == 1) & t.rlike(r"^[ \t\r\n]*\{"), F.get(e, 0)))[0]


def message_kind(parsed: Column | str) -> Column:
    """'single' (text message), 'bundle' (array message), 'other' (any other object) or 'invalid'."""
    shape = F.schema_of_variant(_col(parsed)["message"])
    return (
        F.when(_col(parsed).isNull(), F.lit("invalid"))
        .when(shape == "STRING", F.lit("single"))
        .when(shape.startswith("ARRAY"), F.lit("bundle"))
        .otherwise(F.lit("other"))
    )


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def message_text(parsed: Column | str) -> Column:
    """The ``message`` field when it is text, else null."""
    return _text(_col(parsed)["message"])


def message_texts(parsed: Column | str) -> Column:
    """The elements of an array ``message`` in order, non-text ones as null; null otherwise."""
    m = _col(parsed)["message"]
    items = F.try_variant_get(m, "$", "array<variant>")
    return F.when(F.schema_of_variant(m).startswith("ARRAY"), F.transform(items, _text))


def uuid_text(parsed: Column | str) -> Column:
    """The ``uuid`` field when it is text, else null."""
    return _text(_col(parsed)["uuid"])


def fresh_uuid() -> Column:
    """A random version-4 uuid in canonical lowercase form, drawn per row."""
    return F.expr("uuid()")


def envelope_json(message: Column | str, uuid: Column | str) -> Column:
    """JSON text ``{"message": ..., "uuid": ...}`` with exactly those two fields."""
    return F.to_json(F.struct(_col(message).alias("message"), _col(uuid).alias("uuid")))
