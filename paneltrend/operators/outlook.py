"""A count's value some days ahead, by one regression learned over all keys.

How home and hospital cases turn into intensive care is much the same everywhere, so all regions teach
one model. It sees the running means of every measure over a few spans, from which it can weigh levels
and slopes, and predicts the change from today. Its training rows end before the days that it is tested
on, and a prediction uses only rows up to the day on which it is made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneltrend.operators.trend import day_number
from paneltrend.schema import MEASURES
from paneltrend.sources.tables import materialize

SPANS = (1, 3, 7, 14, 28)  # records that a running mean covers
RIDGE = 1e-3  # keeps the weights of means that hardly differ small


def with_running_means(days: DataFrame, ahead: int, target: str, measures: Sequence[str] = MEASURES, key: str = "region", day: str = "date") -> DataFrame:
    """Per row its ``key``, ``day`` number ``x``, ``base`` (today's target), ``actual`` (that of ``ahead`` days later) and ``means``.

    One window partition per key holds at most a row per calendar day, and serves both directions.
    """
    series = Window.partitionBy(key).orderBy("x")
    means = {f"_{m}_{n}": F.avg(m).over(series.rowsBetween(1 - n, 0)) for m in measures for n in SPANS}
    rows = days.select(key, day_number(day).alias("x"), *measures)
    rows = rows.select(key, "x", F.col(target).alias("base"), F.max(target).over(series.rangeBetween(ahead, ahead)).alias("actual"), *[c.alias(n) for n, c in means.items()])
    usual = F.abs(F.col(f"_{target}_{SPANS[-1]}"))
    rows = rows.withColumn("weight", 1 / (1 + usual))  # counts spread like their square root
    return VectorAssembler(inputCols=list(means), outputCol="means").transform(rows).drop(*means)


def predict_ahead(days: DataFrame, target: str = "intensive_care", ahead: int = 7, trained: float = 0.75, key: str = "region", day: str = "date") -> DataFrame:
    """``target`` of every key ``ahead`` days after each of its rows, for the last part of the calendar and beyond.

    ``days`` has one row per key and day. The first ``trained`` share of the span between its first and
    last day teaches the model; the days after it are predicted. Returns key, ``day`` (the predicted one),
    ``base`` (the value when predicting), ``actual`` (null if the key has no row on that day) and
    ``predicted``, never negative. With no row to learn from, the value is predicted to stay.
    """
    rows = materialize(with_running_means(days, ahead, target, key=key, day=day))
    first, last = rows.agg(F.min("x"), F.max("x")).first()
    start = 0 if first is None else first + trained * (last - first)
    known = rows.where((F.col("x") + ahead < start) & F.col("actual").isNotNull()).withColumn("change", (F.col("actual") - F.col("base")).cast("double"))
    asked = rows.where(F.col("x") + ahead >= start)
    if known.isEmpty():
        change, scored = F.lit(0.0), asked
    else:
        model = LinearRegression(featuresCol="means", labelCol="change", weightCol="weight", predictionCol="_change", regParam=RIDGE).fit(known)
        change, scored = F.col("_change"), model.transform(asked)
    predicted = F.greatest(F.lit(0.0), F.col("base") + change)
    return scored.select(key, F.date_from_unix_date((F.col("x") + ahead).cast("int")).alias(day), "base", "actual", predicted.alias("predicted"))
