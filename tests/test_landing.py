"""Landing-event queries against a brute-force reading of the same lines with Python's json."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from paneltrend.plans import landing


def _objects(tables):
    raw = pd.read_parquet(os.path.join(tables, "landing_events.parquet")).drop_duplicates(["path", "line_no"])
    out = {}
    for r in raw.itertuples():
        try:
            obj = json.loads(r.line)
        except ValueError:
            obj = None
        out[(r.path, r.line_no)] = obj if isinstance(obj, dict) else None
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_json_events(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    expected = {}
    for key, obj in _objects(tables).items():
        if obj is None:
            expected[key] = ("invalid", None, None)
        elif isinstance(obj.get("message"), str):
            expected[key] = ("single", obj["message"], None)
        elif isinstance(obj.get("message"), list):
            expected[key] = ("bundle", None, [m if isinstance(m, str) else None for m in obj["message"]])
        else:
            expected[key] = ("other", None, None)
    got = {
        (r["path"], r["line_no"]): (r["kind"], r["message"], r["messages"])
        for r in landing.read_json_events(spark, tables).collect()
    }
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keep_fields_and_split_bundle(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    objects = {k: o for k, o in _objects(tables).items() if o is not None}
    kept = {(r["path"], r["line_no"]): json.loads(r["event"]) for r in landing.keep_fields(spark, tables).collect()}
    assert kept == {k: ({"message": o["message"]} if "message" in o else {}) for k, o in objects.items()}
    expected = []
    for (path, line_no), o in objects.items():
        m = o.get("message")
        if isinstance(m, str):
            expected.append((path, line_no, 0, m))
        elif isinstance(m, list):
            expected += [(path, line_no, i, e) for i, e in enumerate(m) if isinstance(e, str)]
    got = [tuple(r) for r in landing.split_bundle(spark, tables).collect()]
    assert sorted(got) == sorted(expected)
    ids = landing.with_uuid(spark, tables).collect()
    assert len({r["uuid"] for r in ids}) == len(ids) == len(expected)
