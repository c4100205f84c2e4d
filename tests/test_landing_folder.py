"""Raw files in a landing folder reach the topic and the stats table once, in order. All lines are made up."""

from __future__ import annotations

import json

import pytest

from paneltrend.plans import streams
from paneltrend.sources.landing import read_landing_files
from paneltrend.schema import STATS_COLUMNS
from paneltrend.streaming import jobs
from tests.test_streaming import DAY0, _csv


def _land(folder, name: str, *lines: str) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())


def _event(message) -> str:
    return json.dumps({"host": "h", "message": message})


def test_lines_are_numbered_over_all_parts_of_a_file(spark, tmp_path):
    folder = tmp_path / "in+coming é"
    lines = ["" if i % 7 == 0 else _event([f"m{i}", None, f"n{i}"]) for i in range(1, 4000)]
    _land(folder, "b/big.jsonl", *lines)
    _land(folder, "a b.jsonl", "", _event("first") + "\r", "{", _event("last"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = streams.publish_landing_folder(spark, str(folder)).orderBy("topic_offset").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [("a b.jsonl", 2, 0, "first"), ("a b.jsonl", 4, 0, "last")]
    want += [("b/big.jsonl", i, pos, f"{m}{i}") for i in range(1, 4000) if i % 7 for pos, m in ((0, "m"), (2, "n"))]
    assert [(r.path, r.line_no, r.pos, r.message) for r in rows] == want
    assert [r.topic_offset for r in rows] == list(range(len(want)))


def test_a_run_stopped_before_publishing_keeps_its_ids(spark, tmp_path, monkeypatch):
    folder, work = tmp_path / "in", str(tmp_path / "work")
    _land(folder, "a.jsonl", _event("m1"), _event(["m2", "m3"]))
    write, failed = jobs.write_batch, []

    def stop_at_topic(df, table, batch_id):
        if table.endswith("/topic") and not failed:
            failed.append(True)
            raise RuntimeError("stopped")
        write(df, table, batch_id)

    monkeypatch.setattr(jobs, "write_batch", stop_at_topic)
    with pytest.raises(Exception, match="stopped"):
        streams.publish_landing_folder(spark, str(folder), work)
    given = spark.read.parquet(f"{work}/ledger").select("topic_offset", "uuid", "message").collect()
    assert len(given) == 3
    _land(folder, "0.jsonl", _event("m4"))
    streams.publish_landing_folder(spark, str(folder), work)
    ledger = streams.publish_landing_folder(spark, str(folder), work).collect()
    ids = {r.topic_offset: (r.uuid, r.message) for r in ledger}
    assert {r.topic_offset: (r.uuid, r.message) for r in given}.items() <= ids.items()
    published = spark.read.parquet(f"{work}/topic").collect()
    assert {r.offset: (r.key.decode(), json.loads(r.value)["message"]) for r in published} == ids
    assert len(published) == len(ledger) == 4 and ids[3][1] == "m4"


def test_landed_files_fill_a_stats_table_that_later_runs_extend(spark, tmp_path):
    folder, work = tmp_path / "in", str(tmp_path / "work")
    _land(folder, "a.jsonl", _event(_csv(0, 10)), _event([_csv(1, 20), _csv(1, 25)]))
    first = streams.landing_to_stats(spark, str(folder), "landed_stats", work).collect()
    _land(folder, "b.jsonl", _event(_csv(0, 99)), _event(_csv(2, 60)))
    table = streams.landing_to_stats(spark, str(folder), "landed_stats", work)
    assert table.columns == list(STATS_COLUMNS)
    rows = table.collect()
    assert set(first) < set(rows)
    assert {(r.date - DAY0).days: (r.hospitalized, r.predicted_hospitalized) for r in rows} == {0: (10, 10), 1: (20, 20), 2: (60, 55)}


def test_few_files_at_a_time_give_the_same_records(spark, tmp_path):
    folder, work = tmp_path / "in", tmp_path / "work"
    for i in range(3):
        _land(folder, f"{i}.jsonl", _event(f"m{i}"))
    jobs.run_ingest_stream(read_landing_files(spark, str(folder), 1), f"{work}/t", f"{work}/l", f"{work}/cp").awaitTermination()
    rows = spark.read.parquet(f"{work}/l").collect()
    assert {r.batch_id for r in rows} == {0, 1, 2} == {r.topic_offset for r in rows}
    assert {(r.path, r.message) for r in rows} == {(f"{i}.jsonl", f"m{i}") for i in range(3)}
