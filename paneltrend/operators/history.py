"""Stored history: one row per key and day, earlier rows of a key, latest days, as-of lookups.

The stats table enforces no key: re-sent days are stored again, and one busy
key can hold a large share of all rows. Every operator here therefore reduces
to one row per (key, day) with a partial aggregation first, which combines
copies before the shuffle and leaves at most one row per calendar day per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneltrend.functions.dates import epoch_seconds
from paneltrend.schema import LOOKBACK, MEASURES, PREDICTED, STATS_COLUMNS


def keep_largest_per_day(stats: DataFrame, key: str = "region", day: str = "date") -> DataFrame:
    """One stats row per (key, day): the copy with the largest counts, in measure order.

    Among stored copies of a day, the one with the largest home_isolation, then
    hospitalized, then intensive_care (then region_name) is kept, and its
    timestamp is recomputed as UTC-midnight epoch seconds. Predictions are dropped:
    stored fits are not trusted as history.
    """
    best = F.max(F.struct(*[F.col(m) for m in MEASURES], F.col("region_name"))).alias("_best")
    kept = stats.groupBy(key, day).agg(best)
    return kept.select(
        F.col(day).alias("date") if day != "date" else F.col("date"),
        epoch_seconds(day).alias("timestamp"),
        F.col(key).alias("region") if key != "region" else F.col("region"),
        F.col("_best.region_name").alias("region_name"),
        *[F.col(f"_best.{m}").alias(m) for m in MEASURES],
    )


def keep_first_arrival(
    rows: DataFrame,
    order: Sequence[str],
    key: Sequence[str] = ("region", "date"),
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the first in ``order`` (ties broken by the payload columns).

    A min over a struct whose leading fields are the order columns, so copies are
    combined map-side before the shuffle.
    """
    key = list(key)
    payload = [c for c in (payload or rows.columns) if c not in key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_first")
    kept = rows.groupBy(*key).agg(first)
    return kept.select(*key, *[F.col(f"_first.{c}").alias(c) for c in [*order, *payload]])


def history_before(stats: DataFrame, region: str, day, key: str = "region", date: str = "date") -> DataFrame:
    """Stored rows of one key with a day strictly before ``day`` (repeats kept)."""
    return stats.where((F.col(key) == F.lit(region)) & (F.col(date) < F.lit(day).cast("date")))


def latest_per_key(days: DataFrame, n: int = LOOKBACK, key: str = "region", day: str = "date") -> DataFrame:
    """The ``n`` latest distinct days of each key with ``rank`` 1 for the latest.

    ``row_number() <= n`` over a descending window lets Spark plan a partial
    group limit before the shuffle, so each task ships at most ``n`` rows per key.
    """
    distinct = days.select(key, day).distinct()
    w = Window.partitionBy(key).orderBy(F.col(day).desc())
    ranked = distinct.select(key, day, F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(key, day, F.col("rank").cast("int"))


def lookup_history(
    current: DataFrame,
    history: DataFrame,
    n: int = LOOKBACK,
    key: str = "region",
    day: str = "date",
    hist_day: str = "hist_date",
) -> DataFrame:
    """As-of lookup: for each current (key, day), the ``n`` latest strictly earlier history days.

    Rather than joining every current row to every earlier history row of its
    key, history days are numbered per key, each current row counts the history
    days before it (one window over the union), and the matches are fetched by
    an equi-join on (key, number) for the ``n`` numbers just below that count.
    Work is linear in the input: at most ``n`` matches per current row.

    Output: key, day, ``hist_day`` and ``rank`` (1 for the latest); a current row
    without earlier history gives one row with both null.
    """
    cur = current.select(key, day).distinct()
    hist = history.select(key, day).distinct()
    tagged = cur.select(key, day, F.lit(0).alias("_is_hist")).unionByName(
        hist.select(key, day, F.lit(1).alias("_is_hist"))
    )
    # Current rows sort before history rows of the same day, so a same-day row is not "earlier".
    w = Window.partitionBy(key).orderBy(day, "_is_hist").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = tagged.select(key, day, "_is_hist", F.sum("_is_hist").over(w).alias("_before"))
    numbered_hist = counted.where(F.col("_is_hist") == 1).select(
        key, F.col(day).alias(hist_day), F.col("_before").alias("_hn")
    )
    wanted = counted.where(F.col("_is_hist") == 0).select(
        key,
        day,
        F.explode_outer(
            F.when(F.col("_before") > 0, F.sequence(F.greatest(F.col("_before") - n + 1, F.lit(1)), F.col("_before")))
        ).alias("_hn"),
        F.col("_before"),
    )
    joined = wanted.join(numbered_hist, [key, "_hn"], "left")
    return joined.select(
        key,
        day,
        F.col(hist_day),
        F.when(F.col("_hn").isNotNull(), (F.col("_before") - F.col("_hn") + 1).cast("int")).alias("rank"),
    )


def earlier_points(
    current: DataFrame,
    history: DataFrame,
    values: Sequence[str],
    n: int = LOOKBACK,
    key: str = "region",
    day: str = "date",
    out: str = "_hist",
) -> DataFrame:
    """For each distinct current (key, day): the ``n`` latest history rows strictly before it.

    Output: key, day and ``out``, an array of structs ``x`` (day number) and
    ``y0``, ``y1``, ... for ``values``, empty when there is no earlier row.
    ``history`` must hold one row per (key, day). Same rank-join as
    :func:`lookup_history`: linear work, at most ``n`` matches per current row.
    """
    cur = current.select(key, day).distinct()
    point = F.struct(
        F.unix_date(F.col(day)).cast("long").alias("x"),
        *[F.col(v).cast("long").alias(f"y{i}") for i, v in enumerate(values)],
    )
    tagged = cur.select(key, day, F.lit(0).alias("_is_hist"), F.lit(None).cast(point_type(values)).alias("_p")).unionByName(
        history.select(key, day, F.lit(1).alias("_is_hist"), point.alias("_p"))
    )
    w = Window.partitionBy(key).orderBy(day, "_is_hist").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = tagged.select(key, day, "_is_hist", "_p", F.sum("_is_hist").over(w).alias("_before"))
    numbered = counted.where(F.col("_is_hist") == 1).select(key, F.col("_before").alias("_hn"), "_p")
    wanted = counted.where(F.col("_is_hist") == 0).select(
        key,
        day,
        F.explode_outer(
            F.when(F.col("_before") > 0, F.sequence(F.greatest(F.col("_before") - n + 1, F.lit(1)), F.col("_before")))
        ).alias("_hn"),
    )
    joined = wanted.join(numbered, [key, "_hn"], "left")
    return joined.groupBy(key, day).agg(F.collect_list("_p").alias(out))


def point_type(values: Sequence[str]) -> str:
    """Spark type of the points :func:`earlier_points` returns."""
    return "struct<x:bigint," + ",".join(f"y{i}:bigint" for i in range(len(values))) + ">"


def history_context(
    history: DataFrame,
    batch: DataFrame,
    n: int = LOOKBACK,
    key: str = "region",
    day: str = "date",
) -> DataFrame:
    """The stored rows a batch's trend can use: per key of the batch, the ``n`` latest rows
    before its earliest batch day plus every row up to its latest batch day.

    ``history`` must hold one row per (key, day). The batch's per-key bounds are
    one row per key; history of other keys and later days is never read further.
    """
    bounds = batch.groupBy(key).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    near = history.join(bounds, key).where(F.col(day) < F.col("_hi"))
    w = Window.partitionBy(key).orderBy(F.col(day).desc())
    older = (
        near.where(F.col(day) < F.col("_lo"))
        .select("*", F.row_number().over(w).alias("_r"))
        .where(F.col("_r") <= n)
        .drop("_r")
    )
    between = near.where(F.col(day) >= F.col("_lo"))
    return older.unionByName(between).drop("_lo", "_hi")


def union_stats(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` of stats frames by column name, duplicates kept, with the stats columns."""
    if not frames:
        raise ValueError("union_stats needs at least one frame")
    out = frames[0].select(*STATS_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*STATS_COLUMNS))
    return out


def with_null_predictions(panel: DataFrame) -> DataFrame:
    """Panel rows as stats rows with the three predicted columns null."""
    return panel.select(
        *[c for c in STATS_COLUMNS if c not in PREDICTED],
        *[F.lit(None).cast("long").alias(p) for p in PREDICTED],
    )
