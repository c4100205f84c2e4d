"""Turning points, the best look-back and fetch windows against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from paneltrend.operators import trend
from paneltrend.plans import fetching, trends
from paneltrend.plans.inputs import history_days
from paneltrend.schema import MEASURES
from paneltrend.sources.tables import read_table


@pytest.fixture(scope="module")
def series(spark, data_dir):
    found = defaultdict(list)
    for r in history_days(spark, os.path.join(data_dir, "sf0.001")).orderBy("region", "date").collect():
        for m in MEASURES:
            found[r.region, m].append((r.date.toordinal(), r[m]))
    return found


def _line(points: list[tuple[int, int]]) -> tuple[Fraction, Fraction]:
    """Slope and mean level of the least-squares line, and the mean day."""
    n = len(points)
    mx, my = Fraction(sum(x for x, _ in points), n), Fraction(sum(y for _, y in points), n)
    spread = sum((x - mx) ** 2 for x, _ in points)
    return (sum((x - mx) * (y - my) for x, y in points) / spread if spread else Fraction(0)), my, mx


def test_turning_points(spark, data_dir, series):
    want = set()
    for (region, m), points in series.items():
        direction, start = 0, 0
        for i in range(len(points)):
            slope = _line(points[max(0, i - 14) : i + 1])[0]
            if slope * direction < 0:
                pick = min if slope > 0 else max
                extreme = pick(y for _, y in points[start : i + 1])
                day = next(x for x, y in points[start : i + 1] if y == extreme)
                want.add((region, m, dt.date.fromordinal(points[i][0]), "up" if slope > 0 else "down", extreme, dt.date.fromordinal(day)))
                start = i
            direction = slope or direction
    rows = trends.trend_turning_points(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 10


def test_turning_points_sort_rows_once(spark):
    days = spark.range(9).selectExpr("'a' AS region", "date_add(DATE'2024-01-01', int(id)) AS date", *[f"id % 4 AS {m}" for m in MEASURES])
    plan = trend.turning_points(days)._jdf.queryExecution().executedPlan().toString()
    assert (plan.count(" Sort ["), plan.count("SortAggregate"), plan.count("Exchange")) == (1, 0, 1)


def test_lookback_tuning(spark, data_dir, series):
    few = sorted(series)[:12]
    got = {(r.region, r.measure): r for r in trends.lookback_tuning(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert set(got) == {k for k, points in series.items() if len(points) > 1}
    _check_lookbacks(series, few, got)


@pytest.mark.parametrize("size", [1000, 10**15])
def test_lookback_of_made_up_series(spark, size):
    """Counts whose products pass 64 bits, and regions that go on over several batches of rows."""
    rnd, points = random.Random(7), {}
    for region in "abcd":
        days = sorted(rnd.sample(range(738900, 739000), rnd.choice([2, 45])))
        points |= {(region, m): [(day, rnd.randrange(size)) for day in days] for m in MEASURES}
    rows = [(region, dt.date.fromordinal(day[0]), *[points[region, m][i][1] for m in MEASURES]) for region in "abcd" for i, day in enumerate(points[region, MEASURES[0]])]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = trend.best_lookbacks(spark.createDataFrame(rows, ["region", "date", *MEASURES])).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    _check_lookbacks(points, list(points), {(r.region, r.measure): r for r in found})


def _check_lookbacks(series, keys, got):
    for k in keys:
        points, misses = series[k], {}
        for window in range(2, 31):
            total = 0
            for i in range(1, len(points)):
                slope, level, mean = _line(points[max(0, i - window) : i])
                total += abs(max(0, level + slope * (points[i][0] - mean)) // 1 - points[i][1])
            misses[window] = total
        best = min(misses, key=lambda w: (misses[w], w))
        r = got[k]
        assert (r.n, r.best_window) == (len(points) - 1, best)
        assert (r.best_error, r.default_error) == pytest.approx((misses[best] / r.n, misses[15] / r.n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fetch_window_report(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    files = defaultdict(list)
    for r in sorted(read_table(spark, tables, "bulletins").where("status = 200").collect(), key=lambda r: (r.fetched_at, r.fetch_id)):
        files[r.source, r.file_date].append(((r.fetched_at.date() - r.file_date).days, r.body or ""))
    want = defaultdict(lambda: [0, 0, 0, 0, -(10**6)])
    for (source, _), fetches in files.items():
        changes = [lag for (_, old), (lag, new) in zip(fetches, fetches[1:], strict=False) if new != old]
        late, late_changes = fetches[0][0] > 7, any(lag > 7 for lag in changes)
        row = want[source]
        want[source] = [row[0] + 1, row[1] + late, row[2] + bool(changes), row[3] + late_changes, max(row[4], fetches[0][0], *changes)]
    rows = fetching.fetch_window_report(spark, tables).collect()
    assert {r.source: list(r)[1:] for r in rows} == dict(want)
