"""Streaming jobs: any batching gives the same rows, late days, re-sent days, restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from paneltrend.schema import STATS_SCHEMA, TOPIC_SCHEMA
from paneltrend.sources.topic import read_topic
from paneltrend.streaming import jobs
from paneltrend.streaming.batches import read_batches

HEADER = "data,codice_regione,denominazione_regione,ricoverati_con_sintomi,terapia_intensiva,isolamento_domiciliare"
DAY0 = dt.date(2024, 1, 1)


def _csv(day_offset: int, value: int) -> str:
    day = DAY0 + dt.timedelta(days=day_offset)
    return f"{HEADER}\n{day.isoformat()}T17:00:00,3,North,{value},1,{value * 10}\n"


def _record(message, offset: int):
    envelope = json.dumps({"message": message, "uuid": str(uuid.uuid4())})
    return (
        str(offset).encode(),
        envelope.encode(),
        "stats",
        0,
        offset,
        dt.datetime(2024, 2, 1) + dt.timedelta(minutes=offset),
        0,
    )


def _topic_folder(spark, batches):
    """Write each batch of records as its own file, so one file is one micro-batch."""
    folder = tempfile.mkdtemp(prefix="topic-")
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return folder


def _run(spark, folder, stored, per_trigger=1, work=None):
    work = work or tempfile.mkdtemp(prefix="trend-")
    source = read_topic(spark, path=folder + "/*", max_per_trigger=per_trigger)
    q = jobs.run_trend_stream(source, stored, f"{work}/stats", f"{work}/cp", rejects=f"{work}/rejects")
    q.awaitTermination()
    assert q.exception() is None
    rows = read_batches(spark, f"{work}/stats", STATS_SCHEMA).collect()
    return work, {(r["date"] - DAY0).days: r["predicted_hospitalized"] for r in rows}, rows


def _empty_history(spark):
    return spark.createDataFrame([], STATS_SCHEMA).drop(*[c for c in STATS_SCHEMA.fieldNames() if c.startswith("predicted")])


def test_in_order_any_batching(spark):
    recs = [_record(_csv(d, v), i) for i, (d, v) in enumerate([(0, 10), (1, 20), (2, 60)])]
    stored = _empty_history(spark)
    _, one_by_one, _ = _run(spark, _topic_folder(spark, [[r] for r in recs]), stored)
    _, all_at_once, _ = _run(spark, _topic_folder(spark, [recs]), stored, per_trigger=10)
    assert one_by_one == all_at_once == {0: 10, 1: 20, 2: 55}


def test_late_day_sees_only_earlier_arrivals(spark):
    recs = [_record(_csv(d, v), i) for i, (d, v) in enumerate([(0, 10), (2, 60), (1, 20)])]
    stored = _empty_history(spark)
    _, separate, _ = _run(spark, _topic_folder(spark, [[r] for r in recs]), stored)
    _, together, _ = _run(spark, _topic_folder(spark, [recs]), stored, per_trigger=10)
    assert separate == together == {0: 10, 2: 60, 1: 20}


def test_resent_day_is_stored_once(spark):
    recs = [_record(_csv(d, v), i) for i, (d, v) in enumerate([(0, 10), (1, 20), (1, 25), (2, 60)])]
    _, fits, rows = _run(spark, _topic_folder(spark, [recs]), _empty_history(spark), per_trigger=10)
    assert len(rows) == 3 and fits[2] == 55


def test_restart_neither_loses_nor_repeats(spark):
    recs = [_record(_csv(d, v), i) for i, (d, v) in enumerate([(0, 10), (1, 20), (2, 60)])]
    folder = _topic_folder(spark, [recs[:2]])
    stored = _empty_history(spark)
    work, first, _ = _run(spark, folder, stored)
    spark.createDataFrame([recs[2]], TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "part999"))
    _, second, rows = _run(spark, folder, stored, work=work)
    assert first == {0: 10, 1: 20} and second == {0: 10, 1: 20, 2: 55} and len(rows) == 3


def test_history_and_unreadable_records(spark):
    stored = spark.createDataFrame(
        [(DAY0, 0, "03", "North", 100, 10, 1)],
        "date date, timestamp long, region string, region_name string, home_isolation long, hospitalized long, intensive_care long",
    )
    # Made-up broken records for the test: cut-off JSON, no message, an array message, a bad line.
    bad = [
        ("k".encode(), b'{"message": "data,codi', "stats", 0, 10, dt.datetime(2024, 2, 2), 0),
        ("k".encode(), b'{"uuid": "x"}', "stats", 0, 11, dt.datetime(2024, 2, 2), 0),
        ("k".encode(), json.dumps({"message": [_csv(5, 1)]}).encode(), "stats", 0, 12, dt.datetime(2024, 2, 2), 0),
        _record(f"{HEADER}\n2024-01-02T17:00:00,3,North,n/d,1,2\n", 13),
        _record(_csv(0, 99) + _csv(1, 20).split("\n", 1)[1], 14),
    ]
    work, fits, rows = _run(spark, _topic_folder(spark, [bad]), stored, per_trigger=10)
    assert fits == {1: 20}
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{work}/rejects").collect())
    assert reasons == ["bad_measure", "invalid_json", "no_message", "not_text"]


def test_empty_batch_writes_nothing(spark):
    from paneltrend.streaming.batches import skip_empty

    calls = []
    wrapped = skip_empty(lambda df, i: calls.append(i))
    wrapped(spark.createDataFrame([], "a int"), 0)
    wrapped(spark.range(1), 1)
    assert calls == [1]


def test_first_arrival_stream_keeps_first(spark):
    recs = [_record(_csv(0, 10), 0), _record(_csv(0, 99), 1), _record(_csv(1, 20), 2)]
    folder = _topic_folder(spark, [[r] for r in recs])
    work = tempfile.mkdtemp(prefix="first-")
    q = jobs.run_first_arrival_stream(read_topic(spark, path=folder + "/*", max_per_trigger=1), f"{work}/s", f"{work}/cp")
    q.awaitTermination()
    got = {(r["date"] - DAY0).days: r["hospitalized"] for r in spark.read.parquet(f"{work}/s").collect()}
    assert got == {0: 10, 1: 20}


def test_ingest_publishes_each_line_once(spark):
    # Made-up landing lines for the test: a single event, a bundle with a non-text element, junk.
    lines = [
        ("a.jsonl", 1, dt.datetime(2024, 1, 1), json.dumps({"message": "m1", "uuid": "old", "host": "h"})),
        ("a.jsonl", 1, dt.datetime(2024, 1, 1), json.dumps({"message": "m1", "uuid": "old", "host": "h"})),
        ("a.jsonl", 2, dt.datetime(2024, 1, 1), json.dumps({"message": ["m2", 5, "m3"]})),
        ("a.jsonl", 3, dt.datetime(2024, 1, 1), '{"message": [], "x": 1}'),
        ("a.jsonl", 4, dt.datetime(2024, 1, 1), '{"mess'),
    ]
    folder = tempfile.mkdtemp(prefix="landing-")
    schema = "path string, line_no int, received_at timestamp, line string"
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{folder}/p0")
    work = tempfile.mkdtemp(prefix="ingest-")

    def run():
        q = jobs.run_ingest_stream(spark.readStream.schema(schema).parquet(folder + "/*"), f"{work}/t", f"{work}/l", f"{work}/cp")
        q.awaitTermination()

    run()
    spark.createDataFrame(lines[:1], schema).coalesce(1).write.parquet(f"{folder}/p1")
    run()
    out = spark.read.parquet(f"{work}/t").select(F.decode("key", "UTF-8").alias("k"), F.decode("value", "UTF-8").alias("v")).collect()
    envelopes = [json.loads(r["v"]) for r in out]
    assert sorted(e["message"] for e in envelopes) == ["m1", "m2", "m3"]
    assert all(set(e) == {"message", "uuid"} and e["uuid"] == r["k"] != "old" for e, r in zip(envelopes, out))
    assert len({e["uuid"] for e in envelopes}) == 3


def test_new_checkpoint_keeps_stored_rows(spark):
    """A stream that starts anew over an existing table adds new days and leaves stored ones alone."""
    first = _topic_folder(spark, [[_record(_csv(0, 10), 0)], [_record(_csv(1, 20), 1)]])
    work, _, before = _run(spark, first, _empty_history(spark))
    again = _topic_folder(spark, [[_record(_csv(0, 99), 2)], [_record(_csv(2, 30), 3)]])
    source = read_topic(spark, path=again + "/*", max_per_trigger=1)
    jobs.run_trend_stream(source, _empty_history(spark), f"{work}/stats", f"{work}/other").awaitTermination()
    rows = read_batches(spark, f"{work}/stats", STATS_SCHEMA).collect()
    assert {r for r in rows if r["date"] < DAY0 + dt.timedelta(days=2)} == set(before)
    assert sorted((r["date"] - DAY0).days for r in rows) == [0, 1, 2]


def test_record_cut_inside_a_letter_is_rejected(spark):
    """The broken bytes are made up: an envelope that ends in the middle of an accented letter."""
    cut = list(_record("é", 0))
    cut[1] = b'{"message": "\xc3'
    folder = _topic_folder(spark, [[tuple(cut)], [_record(_csv(0, 10), 1)]])
    work, fits, _ = _run(spark, folder, _empty_history(spark))
    assert fits == {0: 10}
    assert [r["reason"] for r in spark.read.parquet(f"{work}/rejects").collect()] == ["invalid_json"]


def test_landed_files_reach_the_trend_in_order(spark):
    """Landing to topic to trend, over two ingest batches; the first copy of a re-sent day wins. The lines are made up."""
    lines = [("b.jsonl", 1, _csv(0, 99)), ("a.jsonl", 2, [_csv(1, 20), _csv(1, 25)]), ("a.jsonl", 1, _csv(0, 10))]
    later = [("0.jsonl", 1, _csv(1, 77)), ("0.jsonl", 2, _csv(2, 60))]
    folder, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="ingest-")
    schema = "path string, line_no int, received_at timestamp, line string"
    for i, part in enumerate([lines, later]):
        rows = [(p, n, dt.datetime(2024, 1, 1), json.dumps({"message": m})) for p, n, m in part]
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/p{i}")
        jobs.run_ingest_stream(spark.readStream.schema(schema).parquet(folder + "/*"), f"{work}/t", f"{work}/l", f"{work}/cp").awaitTermination()
    records = spark.read.parquet(f"{work}/t").collect()
    assert len({r["offset"] for r in records}) == len(records) == 6
    source = read_topic(spark, path=f"{work}/t/*/*")
    jobs.run_trend_stream(source, _empty_history(spark), f"{work}/s", f"{work}/cp2", rejects=f"{work}/r", report=f"{work}/report").awaitTermination()
    rows = read_batches(spark, f"{work}/s", STATS_SCHEMA).collect()
    assert {(r["date"] - DAY0).days: (r["hospitalized"], r["predicted_hospitalized"]) for r in rows} == {0: (10, 10), 1: (20, 20), 2: (60, 55)}
    (report,) = spark.read.parquet(f"{work}/report").collect()
    assert (report["records"], report["accepted"], report["rejects"]) == (6, 3, 0)
    assert report["first_at"] == min(r["timestamp"] for r in records) and report["last_at"] == max(r["timestamp"] for r in records)
