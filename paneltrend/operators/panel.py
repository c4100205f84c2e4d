"""Typing CSV rows into panel rows, conforming stats rows, and listing unreadable input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneltrend.functions.dates import epoch_seconds, parse_day_text, report_day
from paneltrend.functions.values import pad_code, parse_count
from paneltrend.schema import (
    CSV_CODE,
    CSV_COLUMNS,
    CSV_DATE,
    CSV_NAME,
    MEASURE_SOURCES,
    MEASURES,
    STATS_COLUMNS,
)

PANEL_COLUMNS = ("date", "timestamp", "region", "region_name", *MEASURES)


def typed_panel_columns() -> list[Column]:
    """Expressions turning the six CSV text columns into the typed panel columns."""
    return [
        report_day(CSV_DATE).alias("date"),
        epoch_seconds(report_day(CSV_DATE)).alias("timestamp"),
        pad_code(CSV_CODE).alias("region"),
        F.col(CSV_NAME).alias("region_name"),
        *[parse_count(src).alias(m) for m, src in MEASURE_SOURCES.items()],
    ]


def to_panel(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Panel rows from CSV rows (as ``explode_csv`` returns them).

    date is the report day, timestamp its UTC-midnight epoch seconds, region the
    code with at least two digits, region_name as written and the three counts as
    integers (negative allowed). A row where any of them cannot be read is dropped.
    """
    typed = rows.select(*keep, *typed_panel_columns())
    readable = F.lit(True)
    for c in PANEL_COLUMNS:
        readable = readable & F.col(c).isNotNull()
    return typed.where(readable)


def line_reject_reason() -> Column:
    """Why a CSV row cannot become a panel row: the first of bad_date, bad_code, bad_measure, missing_value."""
    bad_measure = F.lit(False)
    for src in MEASURE_SOURCES.values():
        bad_measure = bad_measure | parse_count(src).isNull()
    return (
        F.when(report_day(CSV_DATE).isNull(), F.lit("bad_date"))
        .when(parse_count(CSV_CODE).isNull(), F.lit("bad_code"))
        .when(bad_measure, F.lit("bad_measure"))
        .when(F.col(CSV_NAME).isNull(), F.lit("missing_value"))
    )


def missing_header_column(header: Column) -> Column:
    """True when a CSV header lacks one of the six columns the panel needs."""
    missing = F.lit(False)
    for name in CSV_COLUMNS:
        missing = missing | ~F.array_contains(header, name)
    return missing


def conform_stats(stats: DataFrame) -> DataFrame:
    """The ten-column stats row with enforced types, failing on a null required value.

    date is the stored text read as a day; timestamp is recomputed as UTC-midnight
    epoch seconds (stored values are an hour early on some rows); region is the
    stored code re-padded to at least two digits. A null or unreadable date,
    region, region_name or count raises an error instead of passing through.
    """
    day = parse_day_text(F.col("date").cast("string"))
    checked = {
        "date": day,
        "timestamp": epoch_seconds(day),
        "region": pad_code("region"),
        "region_name": F.col("region_name").cast("string"),
        **{m: F.col(m).cast("long") for m in MEASURES},
    }
    cols = []
    for name in STATS_COLUMNS:
        if name in checked:
            value = checked[name]
            cols.append(
                F.when(value.isNotNull(), value)
                .otherwise(F.raise_error(F.lit(f"stats row has a null or unreadable {name}")))
                .alias(name)
            )
        else:
            cols.append(F.col(name).cast("long").alias(name))
    return stats.select(*cols)
