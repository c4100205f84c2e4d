"""Streaming queries over tables that are folders of several files, not single files."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from paneltrend.plans import streams
from paneltrend.schema import LANDING_SCHEMA, STATS_SCHEMA, TOPIC_SCHEMA

HEADER = "data,codice_regione,denominazione_regione,ricoverati_con_sintomi,terapia_intensiva,isolamento_domiciliare"
START = dt.datetime(2024, 2, 1)


def _bulletin(day: int, value: int) -> str:
    return f"{HEADER}\n2024-01-{day:02d}T17:00:00,3,North,{value},1,{value * 10}\n"


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    """Made-up tables of two files each; the third record sends the first day again."""
    folder = str(tmp_path_factory.mktemp("tables"))
    values = [json.dumps({"message": _bulletin(day, value)}).encode() for day, value in ((1, 5), (2, 7), (1, 9))]
    records = [(b"k%d" % i, value, "stats", 0, i, START + dt.timedelta(minutes=i), 0) for i, value in enumerate(values)]
    lines = [("a.json", i, json.dumps({"message": f"text {i}"}), START) for i in (1, 2, 3)]
    landed = [dict(zip(("path", "line_no", "line", "received_at"), row, strict=True)) for row in lines]
    spark.createDataFrame(records, TOPIC_SCHEMA).repartition(2).write.parquet(f"{folder}/topic_records.parquet")
    spark.createDataFrame(landed, LANDING_SCHEMA).repartition(2).write.parquet(f"{folder}/landing_events.parquet")
    spark.createDataFrame([], STATS_SCHEMA).write.parquet(f"{folder}/stats_history.parquet")
    return folder


@pytest.fixture(scope="module")
def quiet_dir(spark, tmp_path_factory):
    """Tables of a topic and a landing folder to which nothing has come yet."""
    folder = str(tmp_path_factory.mktemp("quiet"))
    for name, schema in (("topic_records", TOPIC_SCHEMA), ("landing_events", LANDING_SCHEMA), ("stats_history", STATS_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_landed_lines_are_published(spark, tables_dir):
    assert sorted(r["message"] for r in streams.landing_ingest_job(spark, tables_dir).collect()) == ["text 1", "text 2", "text 3"]


def test_topic_is_read_whole(spark, tables_dir):
    assert sorted(r["offset"] for r in streams.read_topic(spark, tables_dir).collect()) == [0, 1, 2]


def test_batches_are_reported(spark, tables_dir):
    rows = streams.stream_batches_report(spark, tables_dir).collect()
    assert [sum(r[c] for r in rows) for c in ("records", "accepted", "rejects")] == [3, 2, 0]


def test_first_arrivals_are_kept(spark, tables_dir):
    rows = streams.stream_dedup_first(spark, tables_dir).collect()
    assert sorted((r["date"].day, r["offset"], r["hospitalized"]) for r in rows) == [(1, 0, 5), (2, 1, 7)]


def test_panel_rows_are_written(spark, tables_dir):
    rows = streams.topic_to_panel_stream(spark, tables_dir).collect()
    assert sorted((r["offset"], r["date"].day, r["hospitalized"]) for r in rows) == [(0, 1, 5), (1, 2, 7), (2, 1, 9)]


def test_batch_report_of_an_empty_topic_is_empty(spark, quiet_dir):
    found = streams.stream_batches_report(spark, quiet_dir)
    assert found.collect() == [] and found.columns == ["batch_id", "records", "accepted", "rejects", "first_at", "last_at"]


def test_first_arrivals_of_an_empty_topic_are_empty(spark, quiet_dir):
    found = streams.stream_dedup_first(spark, quiet_dir)
    assert found.collect() == [] and found.columns[:5] == ["region", "date", "partition", "offset", "row_no"]


def test_an_empty_landing_folder_publishes_nothing(spark, quiet_dir):
    assert streams.landing_ingest_job(spark, quiet_dir).collect() == []


def test_panel_of_a_topic_without_files_is_empty(spark, tmp_path):
    (tmp_path / "topic_records.parquet").mkdir()
    assert streams.read_topic(spark, str(tmp_path)).collect() == []
    found = streams.topic_to_panel_stream(spark, str(tmp_path))
    assert found.collect() == [] and found.columns[:5] == ["partition", "offset", "row_no", "date", "timestamp"]
