"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import json
import os

import duckdb


def normalise(value, float_digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        return float(f"{value:.{float_digits}g}")
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, float_digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, float_digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalise(tuple(value), float_digits)
    return value


def json_canonical(text):
    return None if text is None else json.dumps(json.loads(text), sort_keys=True)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False, json_cols=()):
    cols = spark_df.columns
    got_rows = spark_df.collect()
    want_cols, want_rows = duckdb_rows(tables_dir, sql)
    assert list(want_cols) == list(cols), f"columns differ: {want_cols} vs {cols}"
    json_idx = [cols.index(c) for c in json_cols]

    def prep(row):
        vals = list(row)
        for i in json_idx:
            vals[i] = json_canonical(vals[i])
        return normalise(tuple(vals))

    got = [prep(r) for r in got_rows]
    want = [prep(r) for r in want_rows]
    if ordered:
        assert got == want, f"order or rows differ; first spark {got[:3]} duckdb {want[:3]}"
    else:
        g, w = collections.Counter(got), collections.Counter(want)
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        assert not missing and not extra, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
