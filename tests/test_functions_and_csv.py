"""Column functions on worked examples, and CSV documents with awkward layouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paneltrend.functions import dates, values
from paneltrend.operators.csvcells import explode_csv
from paneltrend.operators.events import typed_events
from paneltrend.operators.panel import to_panel


def test_report_day_and_epoch_seconds(spark):
    df = spark.createDataFrame([("2020-02-24T18:00:00",), ("2020-02-24T23:30:00-05:00",), ("2020-02-30",), ("bad",)], "t string")
    got = df.select(dates.report_day("t").alias("d"), dates.epoch_seconds(dates.report_day("t")).alias("s")).collect()
    assert [(r["d"], r["s"]) for r in got] == [
        (dt.date(2020, 2, 24), 1582502400),
        (dt.date(2020, 2, 24), 1582502400),
        (None, None),
        (None, None),
    ]


def test_pad_code_and_clamp(spark):
    df = spark.createDataFrame([("3", -2.5), ("03", 7.9), ("21", None), ("123", 0.0), ("x", 3.0)], "c string, v double")
    got = df.select(values.pad_code("c").alias("p"), values.clamp_count("v").alias("k")).collect()
    assert [(r["p"], r["k"]) for r in got] == [("03", 0), ("03", 7), ("21", None), ("123", 0), (None, 3)]


def test_run_day_ranges(spark):
    runs = spark.createDataFrame(
        [(dt.date(2024, 2, 10), None, None), (dt.date(2024, 2, 5), None, None), (dt.date(2024, 2, 11), None, None),
         (dt.date(2024, 2, 11), dt.date(2024, 1, 5), dt.date(2024, 1, 3))],
        "d date, s date, e date",
    )
    week = runs.select(dates.trailing_week_range("d").alias("w")).first()["w"]
    assert week[0] == dt.date(2024, 2, 3) and week[-1] == dt.date(2024, 2, 9) and len(week) == 7
    ranges = [r["r"] for r in runs.select(dates.backfill_day_range("d", "s", "e").alias("r")).collect()]
    assert (ranges[1][0], ranges[1][-1], len(ranges[1])) == (dt.date(2024, 1, 8), dt.date(2024, 1, 25), 18)
    assert (ranges[2][0], ranges[2][-1], len(ranges[2])) == (dt.date(2024, 1, 14), dt.date(2024, 2, 6), 24)
    assert ranges[3] == []
    url = runs.select(dates.dated_path(F.lit("https://h/x/daily-%s.csv"), "d").alias("u")).first()["u"]
    assert url == "https://h/x/daily-20240210.csv"


PLAIN = (
    "data,codice_regione,denominazione_regione,ricoverati_con_sintomi,terapia_intensiva,isolamento_domiciliare,note\n"
    "2024-01-01T17:00:00,3,North,10,1,100,\n"
    '2024-01-01T17:00:00,21,Alps,4,0,40,"revised, twice"\n'
)
# The same file with its columns reordered and an extra one, a byte-order mark, CRLF line ends,
# blank lines and a quoted note holding commas, a line break and doubled quotes.
AWKWARD = (
    "﻿note,isolamento_domiciliare,extra,terapia_intensiva,ricoverati_con_sintomi,denominazione_regione,codice_regione,data\r\n"
    "\r\n"
    ',100,x,1,10,North,03,2024-01-01 17:00:00\r\n'
    '"a ""quoted"", note\r\nover two lines",40,y,0,4,Alps,21,2024-01-01T23:30:00-05:00\r\n'
    "\r\n"
)


def test_awkward_csv_gives_the_same_rows(spark):
    docs = spark.createDataFrame([(1, PLAIN), (2, AWKWARD), (3, "data,codice_regione\n"), (4, "")], "id int, body string")
    rows = explode_csv(docs, "body", ["id"])
    assert rows.where("id in (3, 4)").count() == 0
    awkward = rows.where("id = 2").collect()
    assert [r["row_no"] for r in awkward] == [1, 2]
    panel = to_panel(rows, keep=["id", "row_no"]).drop("id")
    by_id = {}
    for r in to_panel(rows, keep=["id", "row_no"]).collect():
        by_id.setdefault(r["id"], []).append((r["row_no"], r["date"], r["region"], r["region_name"], r["home_isolation"], r["hospitalized"], r["intensive_care"]))
    assert by_id[1] == by_id[2]
    assert by_id[1][1] == (2, dt.date(2024, 1, 1), "21", "Alps", 40, 4, 0)
    assert panel.count() == 4


def test_quoted_fields_are_unquoted(spark):
    doc = 'a,note\n1,"x ""y"", z"\n'
    row = explode_csv(spark.createDataFrame([(doc,)], "body string"), "body", [], columns=["a", "note"]).first()
    assert (row["a"], row["note"]) == ("1", 'x "y", z')


def test_stray_quotes_lose_no_character_and_split_no_line(spark):
    doc = 'a,b,c\r\n1,5" x,2\n5,"q,\n""r"" ","s" t\n\n,,\n"open,3,4\n'
    rows = explode_csv(spark.createDataFrame([(doc,), ('a,b\n' + '"' + 'x,' * 20_000 + '",1',)], "body string"), "body", [], columns=["a", "b", "c"]).collect()
    assert [tuple(r) for r in rows[:4]] == [(1, "1", '5" x', "2"), (2, "5", 'q,\n"r" ', '"s" t'), (3, "", "", ""), (4, '"open', "3", "4")]
    assert tuple(rows[4]) == (1, "x," * 20_000, "1", None)


def test_json_objects_with_repeated_names_are_read(spark):
    """The lines are made up: repeated names, text after the object, no object at all."""
    lines = ['{"x":1,"message":"a","x":2}', '{"message":"a","message":["b",1]}', '{"message":"a"} {"message":"b"}', "{'message':'a'}", '["message"]', '{"message":null,"x":{"y":1,"y":2}}', "", '{"message":"a"']
    got = typed_events(spark.createDataFrame([*enumerate(lines)], "n int, line string"), ["n"]).orderBy("n").collect()
    assert [r.kind for r in got] == ["single", "bundle", "invalid", "invalid", "invalid", "other", "invalid", "invalid"]
    assert (got[0].message, got[1].messages) == ("a", ["b", None])
