"""Forecasts, their misses and the check against bulletins, compared with plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from paneltrend.plans import fetching, reporting, trends
from paneltrend.schema import MEASURES
from paneltrend.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def _series(spark, tables):
    """{region: {day number: counts}}, the largest counts of each day."""
    days = defaultdict(dict)
    for r in read_table(spark, tables, "stats_history").collect():
        day = dt.date.fromisoformat(r.date).toordinal()
        counts = tuple(r[m] for m in MEASURES)
        days[r.region][day] = max(counts, days[r.region].get(day, counts))
    return days


def _line_at(points, t):
    """The least-squares line at ``t``, clamped and rounded down, in whole numbers around ``t``."""
    n, sx, sy = len(points), sum(x - t for x, _ in points), sum(y for _, y in points)
    sxx, sxy = sum((x - t) ** 2 for x, _ in points), sum((x - t) * y for x, y in points)
    spread = n * sxx - sx * sx
    return max(0, sy * sxx - sx * sxy) // spread if spread else max(0, sy) // n


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_continues_the_latest_lines(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    expected = {}
    for region, days in _series(spark, tables).items():
        latest, last = sorted(days)[-15:], max(days)
        for t in range(last + 1, last + 8):
            fits = [_line_at([(d, days[d][i]) for d in latest], t) for i in range(3)]
            expected[region, dt.date.fromordinal(t)] = (dt.date.fromordinal(last), *fits)
    rows = trends.trend_forecast(spark, tables).collect()
    assert len(rows) == len(expected)
    assert {(r.region, r.date): tuple(r)[2:] for r in rows} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_backtest_counts_every_pair_of_days(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    misses = defaultdict(list)
    for region, days in _series(spark, tables).items():
        order = sorted(days)
        for k, o in enumerate(order):
            for t in (t for t in order[k + 1 : k + 8] if t - o <= 7):
                for i, m in enumerate(MEASURES):
                    fit = _line_at([(d, days[d][i]) for d in order[max(0, k - 14) : k + 1]], t)
                    misses[region, m, t - o].append((fit - days[t][i], abs(days[o][i] - days[t][i])))
    rows = trends.forecast_backtest(spark, tables).collect()
    assert len(rows) == len(misses)
    for r in rows:
        found = misses[r.region, r.measure, r.horizon]
        assert r.n == len(found)
        means = [sum(e for e, _ in found), sum(abs(e) for e, _ in found), sum(v for _, v in found)]
        assert (r.mean_error, r.mean_abs_error, r.naive_abs_error) == pytest.approx([v / r.n for v in means])


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciliation_lists_unsound_days(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    published, stored = defaultdict(set), defaultdict(set)
    for r in fetching.to_panel(spark, tables).collect():
        published[r.region, r.date].add(tuple(r[m] for m in MEASURES))
    for r in read_table(spark, tables, "stats_history").collect():
        stored[r.region, dt.date.fromisoformat(r.date)].add(tuple(r[m] for m in MEASURES))
    expected = {}
    for key in published.keys() | stored.keys():
        p, s = published.get(key, set()), stored.get(key, set())
        if not s or s - p:
            expected[key] = ("differs" if p and s else "not_published" if s else "not_stored", len(p), len(s), len(p & s))
    rows = reporting.index_reconciliation(spark, tables).collect()
    assert len(rows) == len(expected)
    assert {(r.region, r.date): tuple(r)[2:] for r in rows} == expected
