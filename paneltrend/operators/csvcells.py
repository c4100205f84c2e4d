"""CSV documents held in a cell, exploded into one row per record (JVM-side, no Python).

Each document carries its own header, so columns are found by name per
document. Splitting uses two regular expressions. A field is quoted only where it begins
with a double quote that is closed later: then it may hold commas, line breaks and doubled
quotes. Any other quote is an ordinary character.

- records: fields and commas up to LF or CRLF, so a CR without LF stays in its record and
  blank lines vanish;
- fields: each is preceded by a comma (one is prepended to the record).

Quoted fields lose their outer quotes and ``""`` becomes ``"``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneltrend.schema import CSV_COLUMNS

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
RECORD_PATTERN = rf"(?=[^\r\n]|\r(?!\n|\z)){_FIELD}(?:,{_FIELD})*+"
FIELD_PATTERN = rf",((?:{_QUOTED})?+[^,]*+)"
_BYTE_ORDER_MARK = "^﻿"


def _unquote(field: Column) -> Column:
    quoted = field.rlike(rf"^{_QUOTED}\z")
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_records(text: Column) -> Column:
    """The non-blank records of a CSV document, byte-order mark dropped, as an array of text."""
    clean = F.regexp_replace(text, _BYTE_ORDER_MARK, "")
    return F.regexp_extract_all(clean, F.lit(RECORD_PATTERN), F.lit(0))


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record, unquoted, as an array of text."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), F.lit(1))
    return F.transform(raw, _unquote)


def explode_csv(
    df: DataFrame,
    text_col: str,
    keep: Sequence[str],
    columns: Iterable[str] = CSV_COLUMNS,
    header_col: str | None = None,
) -> DataFrame:
    """One row per data record of the CSV document in ``text_col``.

    Output: the ``keep`` columns, ``row_no`` (1, 2, ... in file order) and one
    text column per name in ``columns``, taken from the header column of exactly
    that name; a missing column gives null and an empty field empty text.
    Documents that are null, empty or header-only give no rows. With
    ``header_col`` set, the document's header fields are also returned as an array.
    """
    columns = list(columns)
    docs = df.select(*keep, csv_records(F.col(text_col)).alias("_records"))
    docs = docs.select(
        *keep,
        csv_fields(F.get(F.col("_records"), 0)).alias("_header"),
        F.slice(F.col("_records"), 2, F.greatest(F.size("_records") - 1, F.lit(0))).alias("_data"),
    )
    positions = [F.array_position(F.col("_header"), name).alias(f"_pos_{i}") for i, name in enumerate(columns)]
    extra = [F.col("_header").alias(header_col)] if header_col else []
    rows = docs.select(*keep, *extra, *positions, F.posexplode("_data").alias("_pos", "_record"))
    fields = rows.select(
        *keep,
        *([header_col] if header_col else []),
        (F.col("_pos") + 1).cast("int").alias("row_no"),
        *[f"_pos_{i}" for i in range(len(columns))],
        csv_fields(F.col("_record")).alias("_fields"),
    )
    return fields.select(
        *keep,
        *([header_col] if header_col else []),
        "row_no",
        *[
            F.get(F.col("_fields"), F.col(f"_pos_{i}").cast("int") - 1).alias(name)
            for i, name in enumerate(columns)
        ],
    )
