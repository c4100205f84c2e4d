"""Ordinary least-squares lines per group, their scores, and an MLlib fit on one long series.

Per-group lines use exact integer sums (``DECIMAL(38,0)``) combined map-side,
so a large group costs one partial aggregate per task and no group is ever
gathered in one place. Only the final ratio is taken in double precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltrend.operators.trend import day_number
from paneltrend.schema import MEASURES

_EXACT = "decimal(38,0)"


def long_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per input row and measure: the ``ids``, ``measure`` and ``value``."""
    return df.unpivot(list(ids), list(measures), "measure", "value")


def fit_lines(points: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """One least-squares line with intercept per group: ``n``, ``slope`` and ``intercept``.

    When every ``x`` of a group is equal the slope is 0 and the intercept the mean of ``y``.
    """
    xd = F.col(x).cast(_EXACT)
    yd = F.col(y).cast(_EXACT)
    sums = points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(xd).alias("_sx"),
        F.sum(yd).alias("_sy"),
        F.sum(xd * xd).alias("_sxx"),
        F.sum(xd * yd).alias("_sxy"),
    )
    n = F.col("n").cast(_EXACT)
    den = n * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope_num = n * F.col("_sxy") - F.col("_sx") * F.col("_sy")
    icpt_num = F.col("_sy") * F.col("_sxx") - F.col("_sx") * F.col("_sxy")
    flat = den == F.lit(0).cast(_EXACT)
    slope = F.when(flat, F.lit(0.0)).otherwise(slope_num.cast("double") / den.cast("double"))
    intercept = F.when(flat, F.col("_sy").cast("double") / F.col("n").cast("double")).otherwise(
        icpt_num.cast("double") / den.cast("double")
    )
    return sums.select(*by, F.col("n").cast("long"), slope.alias("slope"), intercept.alias("intercept"))


def region_lines(stats: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per region and measure, the line of value against day number over all stored rows."""
    pts = long_measures(stats.select("region", day_number("date").alias("x"), *measures), ["region", "x"], measures)
    return fit_lines(pts, ["region", "measure"], "x", "value")


def score_lines(days: DataFrame, lines: DataFrame, key: str = "region", day: str = "date") -> DataFrame:
    """Evaluate each key's lines at each of its days: ``fitted = intercept + slope * x``."""
    joined = days.join(lines, key)
    return joined.select(
        key,
        day,
        "measure",
        (F.col("intercept") + F.col("slope") * day_number(day).cast("double")).alias("fitted"),
    )


def fit_series_model(
    spark: SparkSession,
    series: DataFrame,
    x: str = "x",
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Fit an MLlib linear regression of each measure against ``x`` on one large series.

    ``x`` is centred on its mean before fitting, which keeps the normal
    equations well conditioned; slope and intercept are reported in the
    original units. The fit itself is distributed (a tree aggregate of the
    normal equations), so the series may be arbitrarily long.
    Output: one row per measure with ``n``, ``slope`` and ``intercept``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    centre = series.agg(F.avg(F.col(x).cast("double"))).first()[0]
    if centre is None:
        return spark.createDataFrame([], "measure string, n long, slope double, intercept double")
    data = series.select((F.col(x).cast("double") - F.lit(centre)).alias("_xc"), *[F.col(m).cast("double") for m in measures])
    rows = []
    for m in measures:
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=["_xc"], outputCol="features"),
                LinearRegression(featuresCol="features", labelCol=m, solver="normal", regParam=0.0, elasticNetParam=0.0),
            ]
        )
        model = pipeline.fit(data).stages[-1]
        slope = float(model.coefficients[0])
        rows.append((m, int(model.summary.numInstances), slope, float(model.intercept) - slope * centre))
    return spark.createDataFrame(rows, "measure string, n long, slope double, intercept double")
