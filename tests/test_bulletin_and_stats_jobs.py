"""Jobs over bulletins, the topic and the stats table against plain Python over the same rows."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paneltrend.operators.csvcells import explode_csv
from paneltrend.plans import fetching, reporting, streams, topic
from paneltrend.sources.stats import append_stats
from paneltrend.sources.tables import read_table, work_dir
from paneltrend.sources.topic import write_topic

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
COUNTS = ["isolamento_domiciliare", "ricoverati_con_sintomi", "terapia_intensiva"]
PREDICTED = ["predicted_home_isolation", "predicted_hospitalized", "predicted_intensive_care"]


def first_files(bulletins, key):
    """The earliest successful fetch for each value of ``key``."""
    best = {}
    for r in bulletins:
        if r.status == 200 and None not in key(r):
            order = (r.fetched_at is not None, r.fetched_at, r.fetch_id)
            if key(r) not in best or order < best[key(r)][0]:
                best[key(r)] = (order, r.body)
    return {k: body for k, (_, body) in best.items()}


def test_weekly_bundles_hold_each_day_s_first_file(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    weeks = defaultdict(list)
    files = first_files(read_table(spark, tables, "bulletins").collect(), lambda r: (r.source, r.file_date))
    for (source, day), body in sorted(files.items()):
        weeks[source, day - dt.timedelta(days=day.weekday())].append(body)
    found = {(r.source, r.week_start): (r.n_files, json.loads(r.bundle)) for r in fetching.bundle_files(spark, tables).collect()}
    assert found == {k: (len(v), {"message": v}) for k, v in weeks.items()}


def test_weekly_runs_report_missing_days(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    files = first_files(read_table(spark, tables, "bulletins").collect(), lambda r: (r.url,))
    expected = {}
    for run in read_table(spark, tables, "run_calendar").where("mode = 'production'").collect():
        days = [run.run_date - dt.timedelta(days=i) for i in range(7, 0, -1)]
        address = {d: (run.url_template.replace("%s", f"{d:%Y%m%d}"),) for d in days}
        bodies = [files[address[d]] for d in days if address[d] in files]
        expected[run.run_id] = ({"message": bodies}, len(bodies), [d for d in days if address[d] not in files])
    found = {r.run_id: (json.loads(r.bundle), r.n_files, r.missing) for r in fetching.weekly_fetch_bundle_job(spark, tables).collect()}
    assert found == expected and any(n for _, n, _ in expected.values())


@FOLDERS
def test_envelopes_carry_every_body_under_its_own_id(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    sent = Counter((r.fetch_id, r.body) for r in read_table(spark, tables, "bulletins").collect() if r.status == 200 and r.body)
    rows = fetching.write_envelopes(spark, tables).collect()
    values = [json.loads(bytes(r.value)) for r in rows]
    assert Counter((r.fetch_id, v["message"]) for r, v in zip(rows, values)) == sent
    assert all(set(v) == {"message", "uuid"} and v["uuid"] == r.uuid == bytes(r.key).decode() for r, v in zip(rows, values))
    assert len({r.uuid for r in rows}) == len(rows)


def test_offsets_stay_unique_over_appends(spark):
    target = work_dir(spark, "appended-topic")
    for text in ("a", "b", "c"):
        write_topic(spark.range(5).select(F.encode(F.lit(text), "UTF-8").alias("key"), F.encode(F.lit("{}"), "UTF-8").alias("value")), path=target)
    rows = spark.read.parquet(target).orderBy("offset").collect()
    assert len({r.offset for r in rows}) == 15 and bytes(b"".join(r.key for r in rows)) == b"aaaaabbbbbccccc"


def plain_stats(spark, tables):
    """Stored rows as tuples, their dates as days."""
    rows = read_table(spark, tables, "stats_history").collect()
    names = ["timestamp", "region", "region_name", "home_isolation", "hospitalized", "intensive_care", *PREDICTED]
    return Counter((dt.date.fromisoformat(r.date), *(r[n] for n in names)) for r in rows)


def test_appending_twice_doubles_every_row(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    once = reporting.append_stats(spark, tables)
    assert Counter(map(tuple, once.collect())) == plain_stats(spark, tables)
    target = work_dir(spark, "appended-stats")
    for _ in range(2):
        append_stats(once, target)
    assert Counter(map(tuple, spark.read.parquet(target).select(*once.columns).collect())) == Counter({k: 2 * n for k, n in plain_stats(spark, tables).items()})


def test_documents_have_the_index_s_fields(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    names = ["date", "timestamp", "region", "region_name", "home_isolation", "hospitalized", "intensive_care", *PREDICTED]
    expected = Counter()
    for row, n in plain_stats(spark, tables).items():
        midnight = int(dt.datetime.combine(row[0], dt.time(), dt.UTC).timestamp())
        doc = dict(zip(names, (row[0].isoformat(), midnight, *row[2:])))
        expected[row[2], row[0].isoformat(), json.dumps(doc, sort_keys=True)] += n
    found = Counter((r.region, r.date, json.dumps(json.loads(r.doc), sort_keys=True)) for r in reporting.export_stats_documents(spark, tables).collect())
    assert found == expected


def readable_lines(text):
    """(row number, day, region, name, counts) of every readable line of a CSV file, read with Python's csv."""
    records = [r for r in csv.reader(io.StringIO(text.removeprefix("﻿"), newline="")) if r]
    for number, record in enumerate(records[1:], 1):
        line = dict(zip(records[0], record))
        day = re.match(r"\d{4}-\d\d-\d\d", line.get("data", ""))
        whole = [line.get(c, "") for c in ["codice_regione", *COUNTS]]
        if day and "denominazione_regione" in line and all(re.fullmatch(r"[+-]?\d+", v) for v in whole):
            code, *counts = map(int, whole)
            yield number, dt.date.fromisoformat(day[0]), f"{code:02d}", line["denominazione_regione"], *counts


def topic_lines(spark, tables):
    """Readable lines of the topic's records, each behind its (timestamp, partition, offset)."""
    for r in read_table(spark, tables, "topic_records").collect():
        try:
            message = json.loads(bytes(r.value or b""))["message"]
        except (ValueError, KeyError, TypeError):
            continue
        if isinstance(message, str):
            for line in readable_lines(message):
                yield r.timestamp, r.partition, r.offset, *line


def test_topic_lines_become_panel_rows(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    lines = list(topic_lines(spark, tables))
    columns = ["partition", "offset", "row_no", "date", "region", "region_name", "home_isolation", "hospitalized", "intensive_care"]
    panel = streams.topic_to_panel_stream(spark, tables)
    assert Counter(map(tuple, panel.select(*columns).collect())) == Counter(line[1:] for line in lines)
    stacked = Counter((r.date, *r[2:]) for r in reporting.union_stats(spark, tables).collect())
    stored = Counter()
    for row, n in plain_stats(spark, tables).items():
        stored[row[0], *row[2:]] += n
    assert stacked == stored + Counter((*line[4:], None, None, None) for line in lines)


def test_late_arrivals_against_a_running_maximum(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    latest, expected = {}, Counter()
    for _, partition, offset, number, day, region, *_ in sorted(topic_lines(spark, tables)):
        if region in latest and latest[region] > day:
            expected[partition, offset, number, region, day, latest[region]] += 1
        latest[region] = max(day, latest.get(region, day))
    columns = ["partition", "offset", "row_no", "region", "date", "latest_before"]
    assert Counter(map(tuple, topic.late_arrivals(spark, tables).select(*columns).collect())) == expected


def test_a_lone_carriage_return_stays_in_its_record(spark):
    docs = spark.createDataFrame([("a,b\r\n1,x\ry\r\n\r\n2,z\r",)], "body string")
    rows = explode_csv(docs, "body", [], columns=["a", "b"]).collect()
    assert [(r.a, r.b) for r in rows] == [("1", "x\ry"), ("2", "z")]
