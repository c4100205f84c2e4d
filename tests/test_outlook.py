"""Intensive care a week ahead: which days are predicted, from which rows, and how well."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paneltrend.operators.outlook import predict_ahead
from paneltrend.plans import trends
from paneltrend.plans.inputs import history_days

WEEK = dt.timedelta(7)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_predicted_days_and_errors(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    stored = {(r.region, r.date): r.intensive_care for r in history_days(spark, tables).collect()}
    first, last = min(d for _, d in stored), max(d for _, d in stored)
    want = {(r, d + WEEK): (y, stored.get((r, d + WEEK))) for (r, d), y in stored.items() if 4 * (d + WEEK - first) >= 3 * (last - first)}
    rows = trends.intensive_care_forecast(spark, tables).collect()
    assert len(rows) == len(want) and {(r.region, r.date): (r.base, r.actual) for r in rows} == want
    assert all(r.predicted >= 0 for r in rows)
    known = [r for r in rows if r.actual is not None]
    if len(known) >= 100:
        assert sum(abs(r.predicted - r.actual) for r in known) <= 0.95 * sum(abs(r.base - r.actual) for r in known)


def test_later_rows_change_no_prediction(spark, data_dir):
    days = history_days(spark, os.path.join(data_dir, "sf0.001"))
    last = days.agg(F.max("date")).first()[0]
    cut = last - dt.timedelta(5)
    changed = days.withColumn("intensive_care", F.when(F.col("date") > cut, F.col("intensive_care") * 9 + 50).otherwise(F.col("intensive_care")))
    before, after = ({(r.region, r.date): r.predicted for r in predict_ahead(d).where(F.col("date") <= cut + WEEK).collect()} for d in (days, changed))
    assert before and before == pytest.approx(after)


def test_nothing_to_learn_from(spark):
    schema = "region string, date date, home_isolation long, hospitalized long, intensive_care long"
    one = spark.createDataFrame([("01", dt.date(2021, 1, 1), 5, 4, 3), ("02", dt.date(2021, 1, 1), 5, 4, -3)], schema)
    assert {tuple(r) for r in predict_ahead(one).collect()} == {("01", dt.date(2021, 1, 8), 3, None, 3.0), ("02", dt.date(2021, 1, 8), -3, None, 0.0)}
    assert predict_ahead(one.where("false")).count() == 0
