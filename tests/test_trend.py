"""The rolling trend: worked cases, a brute-force check in exact fractions, and its laws."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paneltrend.operators import trend

BASE = dt.date(2024, 1, 1)


def _panel(spark, values, days=None, key="k"):
    days = days if days is not None else list(range(len(values)))
    rows = [(key, BASE + dt.timedelta(days=d), v) for d, v in zip(days, values)]
    return spark.createDataFrame(rows, "region string, date date, v long")


def _fit(spark, values, days=None):
    out = trend.rolling_trend(_panel(spark, values, days), measures=["v"]).orderBy("date").collect()
    return [r["predicted_v"] for r in out]


CASES = [
    ("one point", [7], None, [7]),
    ("constant", [5, 5, 5], None, [5, 5, 5]),
    ("straight line", [10, 20, 30, 40, 50], None, [10, 20, 30, 40, 50]),
    ("in-sample", [10, 20, 60], None, [10, 20, 55]),
    ("truncation", [1, 2, 4], None, [1, 2, 3]),
    ("clamp", [100, 10, 0], None, [100, 10, 0]),
    ("gap", [10, 20, 60], [0, 1, 10], [10, 20, 60]),
    ("sparse", [10, 20, 60], [0, 30, 60], [10, 20, 55]),
    ("frame edge", [1000] + [10] * 15, None, [1000, 10] + [0] * 13 + [10]),
]


@pytest.mark.parametrize("name,values,days,expected", CASES, ids=[c[0] for c in CASES])
def test_worked_cases(spark, name, values, days, expected):
    assert _fit(spark, values, days) == expected


def _exact(points, t):
    n = len(points)
    if len({x for x, _ in points}) == 1:
        f = Fraction(sum(y for _, y in points), n)
    else:
        mx = Fraction(sum(x for x, _ in points), n)
        my = Fraction(sum(y for _, y in points), n)
        sxx = sum((x - mx) ** 2 for x, _ in points)
        sxy = sum((x - mx) * (y - my) for x, y in points)
        f = my + sxy / sxx * (t - mx)
    return max(0, f)


def _brute_force(days, values, lookback=14):
    out = []
    for i, (d, v) in enumerate(zip(days, values)):
        frame = list(zip(days, values))[max(0, i - lookback) : i + 1]
        out.append(_exact(frame, d))
    return out


def test_matches_exact_fractions_on_random_series(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for k in range(12):
        days = sorted(rng.sample(range(0, 400), rng.randint(1, 60)))
        values = [rng.randint(-50, 100_000) for _ in days]
        for d, v, f in zip(days, values, _brute_force(days, values)):
            rows.append((f"r{k}", BASE + dt.timedelta(days=d), v))
            expected[(f"r{k}", BASE + dt.timedelta(days=d))] = f
    df = spark.createDataFrame(rows, "region string, date date, v long")
    got = trend.rolling_trend(df, measures=["v"]).collect()
    assert len(got) == len(expected)
    for r in got:
        f = expected[(r["region"], r["date"])]
        assert r["predicted_v"] == int(f // 1), (r, f)
    audit = trend.trend_audit(df, measures=["v"]).collect()
    for r in audit:
        f = expected[(r["region"], r["date"])]
        assert abs(r["fit"] - float(f)) <= 1e-6 * max(1.0, float(f))
        assert int(r["fit"] // 1) == int(f // 1)
        assert r["points"][-1]["date"] == r["date"] and len(r["points"]) <= 15


def test_float_trend_is_exact_or_one_below(spark):
    rng = random.Random(3)
    days = sorted(rng.sample(range(0, 300), 80))
    values = [rng.randint(0, 500) for _ in days] + [10, 20, 30]
    days = days + [400, 401, 402]
    df = _panel(spark, values, days)
    exact = {r["date"]: r["predicted_v"] for r in trend.rolling_trend(df, measures=["v"]).collect()}
    for r in trend.float_rolling_trend(df, measures=["v"]).collect():
        assert r["predicted_v"] in (exact[r["date"]], exact[r["date"]] - 1)


@settings(max_examples=15, deadline=None)
@given(
    slope=st.integers(min_value=0, max_value=50),
    intercept=st.integers(min_value=0, max_value=1000),
    gaps=st.lists(st.integers(min_value=1, max_value=9), min_size=1, max_size=20),
    shift=st.integers(min_value=-300, max_value=300),
)
def test_laws(spark, slope, intercept, gaps, shift):
    days = [0]
    for g in gaps:
        days.append(days[-1] + g)
    line = [intercept + slope * d for d in days]
    assert _fit(spark, line, days) == line
    noisy = [v + (7 if i % 3 == 0 else -5) for i, v in enumerate(line)]
    first = _fit(spark, noisy, days)
    assert first == _fit(spark, noisy, [d + shift + 400 for d in days])
    assert all(v >= 0 for v in first)


def test_plan_has_one_exchange_and_one_window(spark):
    df = _panel(spark, [1, 2, 3])
    plan = trend.rolling_trend(df, measures=["v"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.count("Window [") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_visible_trend_equals_window_for_in_order_rows(spark):
    rng = random.Random(11)
    days = sorted(rng.sample(range(0, 200), 90))
    values = [rng.randint(0, 1000) for _ in days]
    df = _panel(spark, values, days)
    plain = {r["date"]: r["predicted_v"] for r in trend.rolling_trend(df, measures=["v"]).collect()}
    stored = df.where("date < date'2024-03-01'")
    fresh = df.where("date >= date'2024-03-01'").selectExpr("*", "1 AS level")
    got = trend.visible_trend(fresh, stored, measures=["v"], first_scan=4).collect()
    assert len(got) == fresh.count() and all(r["predicted_v"] == plain[r["date"]] for r in got)


def test_visible_trend_widens_its_scan_when_needed(spark):
    # Twenty late rows (level 2) sit between a level-1 row and its visible predecessors.
    rows = [("k", BASE + dt.timedelta(days=d), 10 * d, 1) for d in range(0, 20)]
    rows += [("k", BASE + dt.timedelta(days=d), 7, 2) for d in range(20, 40)]
    rows += [("k", BASE + dt.timedelta(days=40), 400, 1)]
    df = spark.createDataFrame(rows, "region string, date date, v long, level int")
    got = {r["date"]: r["predicted_v"] for r in trend.visible_trend(df, measures=["v"], first_scan=2).collect()}
    assert got[BASE + dt.timedelta(days=40)] == 400


def test_visible_trend_hides_later_levels(spark):
    # Days 0, 2 arrive first (level 1); day 1 arrives later (level 2) and must not count for day 2.
    rows = [("k", BASE, 10, 1), ("k", BASE + dt.timedelta(days=2), 60, 1), ("k", BASE + dt.timedelta(days=1), 20, 2)]
    df = spark.createDataFrame(rows, "region string, date date, v long, level int")
    got = {r["date"]: r["predicted_v"] for r in trend.visible_trend(df, measures=["v"]).collect()}
    assert got == {BASE: 10, BASE + dt.timedelta(days=2): 60, BASE + dt.timedelta(days=1): 20}
