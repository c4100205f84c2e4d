"""Lookups, scores and fits over stored history against plain Python over the same rows."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from paneltrend.plans import fetching, streams, topic, trends
from paneltrend.plans.inputs import stats, topic_panel_table
from paneltrend.schema import MEASURES, PREDICTED
from paneltrend.sources.tables import read_table
from tests.test_live_index import _fit

LOOKBACK = 14


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def arrived(spark, tables):
    """The first arrival of each region-day."""
    rows = topic_panel_table(spark, tables).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.arrived_at, r.partition, r.offset, r.row_no)):
        found.setdefault((r.region, r.date), r)
    return found


@pytest.fixture(scope="module")
def stored(spark, tables):
    """Days of each region, of the copies of a day the one with the largest counts."""
    found = defaultdict(dict)
    for r in stats(spark, tables).collect():
        counts = tuple(r[m] for m in MEASURES)
        found[r.region][r.date] = max(counts, found[r.region].get(r.date, counts))
    return found


def _scores(days: dict, row) -> tuple:
    """The trend of each measure at a row, over the latest earlier ``days`` of its region and the row itself."""
    earlier = sorted(d for d in days if d < row.date)[-LOOKBACK:]
    return tuple(_fit([*((d.toordinal(), days[d][i]) for d in earlier), (row.date.toordinal(), row[m])]) for i, m in enumerate(MEASURES))


def test_lookup_history(spark, tables, arrived, stored):
    want = set()
    for region, date in arrived:
        earlier = sorted((d for d in stored[region] if d < date), reverse=True)[:LOOKBACK]
        want |= {(region, date, d, i) for i, d in enumerate(earlier, 1)} or {(region, date, None, None)}
    rows = topic.lookup_history(spark, tables).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_lookup_fit_score(spark, tables, arrived, stored):
    rows = topic.lookup_fit_score(spark, tables).collect()
    assert len(rows) == len(arrived)
    assert {(r.region, r.date): tuple(r[p] for p in PREDICTED) for r in rows} == {k: _scores(stored[k[0]], r) for k, r in arrived.items()}


def test_score_increment(spark, tables, arrived, stored):
    new = {k: r for k, r in arrived.items() if k[1] not in stored[k[0]]}
    days = {region: dict(found) for region, found in stored.items()}
    for (region, date), r in new.items():
        days.setdefault(region, {})[date] = tuple(r[m] for m in MEASURES)
    rows = topic.score_increment(spark, tables).collect()
    assert len(rows) == len(new) > 0
    assert {(r.region, r.date): tuple(r[p] for p in PREDICTED) for r in rows} == {k: _scores(days[k[0]], r) for k, r in new.items()}


def test_fit_series_model(spark, tables):
    series = stats(spark, tables).where("region = '03'").collect()
    x = np.array([r.date.toordinal() - 719163 for r in series], float)
    for r in trends.fit_series_model(spark, tables).collect():
        slope, level = np.polyfit(x - x.mean(), [s[r.measure] for s in series], 1)
        assert r.n == len(series)
        assert (r.slope, r.intercept) == pytest.approx((slope, level - slope * x.mean()), rel=1e-6)


def test_bulletin_backfill(spark, tables):
    fetched = {r.fetch_id: r.fetched_at for r in read_table(spark, tables, "bulletins").collect()}
    first = {}
    for r in sorted(fetching.to_panel(spark, tables).collect(), key=lambda r: (fetched[r.fetch_id], r.fetch_id, r.row_no)):
        first.setdefault((r.region, r.date), r)
    days = defaultdict(dict)
    for (region, date), r in first.items():
        days[region][date] = tuple(r[m] for m in MEASURES)
    rows = trends.bulletin_backfill_job(spark, tables).collect()
    found = {(r.region, r.date): (r.region_name, *(r[m] for m in MEASURES), *(r[p] for p in PREDICTED)) for r in rows}
    assert len(found) == len(rows)
    assert found == {k: (r.region_name, *(r[m] for m in MEASURES), *_scores(days[k[0]], r)) for k, r in first.items()}


def test_read_topic_returns_every_record(spark, tables):
    rows = streams.read_topic(spark, tables)
    want = read_table(spark, tables, "topic_records").select(*rows.columns)
    assert rows.count() == want.count() and rows.exceptAll(want).isEmpty()
