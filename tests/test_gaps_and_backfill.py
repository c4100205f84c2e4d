"""Gaps in stored series against plain counting, and the single pass over bulletins."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from paneltrend.plans import reporting, trends
from paneltrend.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps_fill_each_region_s_span(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    days = defaultdict(set)
    for r in read_table(spark, tables, "stats_history").select("region", "date").collect():
        days[r.region].add(dt.date.fromisoformat(r.date))
    missing = defaultdict(set)
    for r in reporting.region_series_gaps(spark, tables).collect():
        run = {r.gap_start + dt.timedelta(days=i) for i in range(r.n_days)}
        assert max(run) == r.gap_end and not run & missing[r.region]
        assert {r.gap_start - dt.timedelta(days=1), r.gap_end + dt.timedelta(days=1)} <= days[r.region]
        missing[r.region] |= run
    for region, stored in days.items():
        span = {min(stored) + dt.timedelta(days=i) for i in range((max(stored) - min(stored)).days + 1)}
        assert missing[region] == span - stored


def test_bulletins_are_scanned_once(spark, data_dir):
    lines = trends.parsed_bulletins(read_table(spark, os.path.join(data_dir, "sf0.01"), "bulletins"))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Union" not in plan
