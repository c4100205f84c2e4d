"""Each plan against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from paneltrend.plans import fetching, regions, reporting, topic, trends
from tests.compare import assert_same_rows

CASES = [
    ("read_stats", reporting.read_stats, reporting.READ_STATS_SQL, False),
    ("region_counts", reporting.region_counts, reporting.REGION_COUNTS_SQL, False),
    ("daily_totals", reporting.daily_totals, reporting.DAILY_TOTALS_SQL, False),
    ("dashboard_daily_chart", reporting.dashboard_daily_chart, reporting.DASHBOARD_DAILY_CHART_SQL, True),
    ("chronological", reporting.chronological, reporting.CHRONOLOGICAL_SQL, True),
    ("resent_days", reporting.resent_days, reporting.RESENT_DAYS_SQL, False),
    ("clamp_count", reporting.clamp_count, reporting.CLAMP_COUNT_SQL, False),
    ("epoch_seconds", reporting.epoch_seconds, reporting.EPOCH_SECONDS_SQL, False),
    ("history_before", reporting.history_before, reporting.HISTORY_BEFORE_SQL, False),
    ("latest_per_key", reporting.latest_per_key, reporting.LATEST_PER_KEY_SQL, False),
    ("conform_stats", reporting.conform_stats, reporting.CONFORM_STATS_SQL, False),
    ("rolling_trend", trends.rolling_trend, trends.ROLLING_TREND_SQL, False),
    ("national_trend", trends.national_trend, trends.NATIONAL_TREND_SQL, False),
    ("fit_lines", trends.fit_lines, trends.FIT_LINES_SQL, False),
    ("score_lines", trends.score_lines, trends.SCORE_LINES_SQL, False),
    ("prediction_audit", trends.prediction_audit, trends.PREDICTION_AUDIT_SQL, False),
    ("split_fetch_results", fetching.split_fetch_results, fetching.SPLIT_FETCH_RESULTS_SQL, False),
    ("format_day", fetching.format_day, fetching.FORMAT_DAY_SQL, False),
    ("dated_path", fetching.dated_path, fetching.DATED_PATH_SQL, False),
    ("trailing_week", fetching.trailing_week, fetching.TRAILING_WEEK_SQL, False),
    ("backfill_days", fetching.backfill_days, fetching.BACKFILL_DAYS_SQL, False),
    ("read_daily_files", fetching.read_daily_files, fetching.READ_DAILY_FILES_SQL, False),
    ("missing_days_report", fetching.missing_days_report, fetching.MISSING_DAYS_REPORT_SQL, False),
    ("replay_fetch_job", fetching.replay_fetch_job, fetching.REPLAY_FETCH_JOB_SQL, False),
    ("explode_csv", fetching.explode_csv, fetching.EXPLODE_CSV_SQL, False),
    ("report_day", fetching.report_day, fetching.REPORT_DAY_SQL, False),
    ("pad_code", fetching.pad_code, fetching.PAD_CODE_SQL, False),
    ("to_panel", fetching.to_panel, fetching.TO_PANEL_SQL, False),
    ("regions_in_view", regions.regions_in_view, regions.REGIONS_IN_VIEW_SQL, False),
    ("join_regions", regions.join_regions, regions.JOIN_REGIONS_SQL, False),
    ("join_regions_left", regions.join_regions_left, regions.JOIN_REGIONS_LEFT_SQL, False),
    ("dashboard_region_map", regions.dashboard_region_map, regions.DASHBOARD_REGION_MAP_SQL, False),
    ("load_regions", regions.load_regions, regions.LOAD_REGIONS_SQL, False),
    ("first_message", topic.first_message, topic.FIRST_MESSAGE_SQL, False),
    ("decode_envelope", topic.decode_envelope, topic.DECODE_ENVELOPE_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,plan,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_plan_matches_reference_sql(spark, data_dir, scale, name, plan, sql, ordered):
    tables = os.path.join(data_dir, scale)
    assert_same_rows(plan(spark, tables), tables, sql, ordered=ordered)
