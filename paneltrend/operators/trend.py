"""Rolling least-squares trend: the core operator.

For every key and day, and for each measure, a straight line with intercept is
fitted by least squares through the current record and the ``lookback`` latest
earlier records of the key (records, not days: gaps count through ``x``, the day
number). The line is evaluated at the current day, clamped at zero and truncated.

The fit is computed exactly in integers. With ``u = x - t`` (``t`` the current
day) and sums over the frame::

    a = Σu = Σx - n·t      b = Σu² = Σx² - 2t·Σx + n·t²      e = Σu·y = Σxy - t·Σy
    num = Σy·b - a·e       den = n·b - a²
    f = num / den          (den = 0 only when every x is equal: f = Σy / n)

so ``floor(max(0, f)) = max(0, num) div den`` needs no floating point; the
products are taken in ``DECIMAL(38,0)`` so large counts cannot overflow. A
floating-point fit followed by truncation is off by one whenever the true fit
is an integer and rounding lands just below it.

Frames are plain row windows: one hash exchange on the key and one ``Window``
node serve all measures. Input must hold one row per (key, day); callers
deduplicate first, which also bounds a key's rows by the days in its calendar.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneltrend.schema import LOOKBACK, MEASURES

_EXACT = "decimal(38,0)"


def day_number(day: Column | str) -> Column:
    """Days since 1970-01-01 as a 64-bit integer."""
    d = F.col(day) if isinstance(day, str) else day
    return F.unix_date(d).cast("long")


def _with_fit_columns(
    df: DataFrame,
    n: str,
    sx: str,
    sxx: str,
    t: str,
    pairs: Sequence[tuple[str, str]],
    with_double: bool = False,
) -> DataFrame:
    """Add ``_q<i>`` = ``floor(max(0, f))`` for each (Σy, Σxy) pair, and ``_fit<i>`` if asked.

    The arithmetic is staged over intermediate columns so every term is computed
    once per row (Spark does not inline a costly column used twice), keeping the
    projections small enough for whole-stage codegen. ``div`` on decimals is an
    exact truncating division; with a non-negative numerator it is the floor.
    ``_fit<i>`` is ``max(0, f)`` as a double built from that exact quotient plus
    the remainder's fraction, so its floor is ``_q<i>``.
    """
    d = _EXACT
    stage1 = df.select(
        "*",
        F.expr(f"cast({sx} as {d}) - cast({n} as {d}) * cast({t} as {d})").alias("_a"),
        F.expr(f"cast({sxx} as {d}) - 2 * cast({t} as {d}) * cast({sx} as {d}) + cast({n} as {d}) * cast({t} as {d}) * cast({t} as {d})").alias("_b"),
        *[F.expr(f"cast({sxy} as {d}) - cast({t} as {d}) * cast({sy} as {d})").alias(f"_e{i}") for i, (sy, sxy) in enumerate(pairs)],
    )
    stage2 = stage1.select(
        "*",
        F.expr(f"cast({n} as {d}) * _b - _a * _a").alias("_den"),
        *[F.expr(f"cast({sy} as {d}) * _b - _a * _e{i}").alias(f"_num{i}") for i, (sy, _) in enumerate(pairs)],
    )
    stage3 = stage2.select(
        "*",
        F.expr(f"CASE WHEN _den = 0 THEN cast({n} as {d}) ELSE _den END").alias("_bottom"),
        *[
            F.expr(f"CASE WHEN _den = 0 THEN greatest(cast({sy} as {d}), 0) ELSE greatest(_num{i}, 0) END").alias(f"_top{i}")
            for i, (sy, _) in enumerate(pairs)
        ],
    )
    stage4 = stage3.select("*", *[F.expr(f"_top{i} div _bottom").alias(f"_q{i}") for i in range(len(pairs))])
    if not with_double:
        return stage4
    return stage4.select(
        "*",
        *[
            F.expr(f"cast(_q{i} as double) + cast(_top{i} - _q{i} * _bottom as double) / cast(_bottom as double)").alias(f"_fit{i}")
            for i in range(len(pairs))
        ],
    )


def _frame(key: str | Sequence[str], day: str, lookback: int):
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(day).rowsBetween(-lookback, Window.currentRow)


def _window_sums(df: DataFrame, key, day: str, measures: Sequence[str], lookback: int) -> DataFrame:
    w = _frame(key, day, lookback)
    x = day_number(day)
    cols = [
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum(x).over(w).alias("_sx"),
        F.sum(x * x).over(w).alias("_sxx"),
        x.alias("_t"),
    ]
    for i, m in enumerate(measures):
        cols.append(F.sum(F.col(m)).over(w).alias(f"_sy{i}"))
        cols.append(F.sum(x * F.col(m)).over(w).alias(f"_sxy{i}"))
    return df.select("*", *cols)


def _pairs(measures: Sequence[str]) -> list[tuple[str, str]]:
    return [(f"_sy{i}", f"_sxy{i}") for i in range(len(measures))]


def rolling_trend(
    panel: DataFrame,
    key: str | Sequence[str] = "region",
    day: str = "date",
    measures: Sequence[str] = MEASURES,
    lookback: int = LOOKBACK,
    prefix: str = "predicted_",
) -> DataFrame:
    """Add ``<prefix><m>`` for each measure: the clamped, truncated in-sample trend at each day.

    ``panel`` must hold one row per (key, day). Each measure is fitted
    independently over the same frame: the row and its key's ``lookback``
    latest earlier rows.
    """
    sums = _window_sums(panel, key, day, measures, lookback)
    fitted = _with_fit_columns(sums, "_n", "_sx", "_sxx", "_t", _pairs(measures))
    out = [F.col(c) for c in panel.columns if c not in {f"{prefix}{m}" for m in measures}]
    out += [F.col(f"_q{i}").alias(f"{prefix}{m}") for i, m in enumerate(measures)]
    return fitted.select(*out)


def trend_audit(
    panel: DataFrame,
    key: str = "region",
    day: str = "date",
    measures: Sequence[str] = MEASURES,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """One row per key, day and measure with the actual value, the fit and its training points.

    ``fit`` is ``max(0, f)`` before truncation; ``points`` are the frame's
    (date, value) pairs in ascending date order, the current row last.
    """
    sums = _window_sums(panel, key, day, measures, lookback)
    w = _frame(key, day, lookback)
    frame = F.array_sort(F.collect_list(F.struct(F.col(day).alias("date"), *[F.col(m) for m in measures])).over(w))
    per_measure = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(m).cast("long").alias("actual"),
                F.col(f"_fit{i}").alias("fit"),
                F.transform(F.col("_frame"), _point_of(m)).alias("points"),
            )
            for i, m in enumerate(measures)
        ]
    )
    fitted = _with_fit_columns(sums, "_n", "_sx", "_sxx", "_t", _pairs(measures), with_double=True)
    rows = fitted.select("*", frame.alias("_frame"))
    return rows.select(F.col(key), F.col(day).alias("date"), F.inline(per_measure))


def _point_of(measure: str):
    """A one-argument lambda for ``transform``: a frame entry as (date, value) of ``measure``."""

    def point(p: Column) -> Column:
        return F.struct(p["date"].alias("date"), p[measure].cast("long").alias("value"))

    return point


def float_rolling_trend(
    panel: DataFrame,
    key: str = "region",
    day: str = "date",
    measures: Sequence[str] = MEASURES,
    lookback: int = LOOKBACK,
    prefix: str = "predicted_",
) -> DataFrame:
    """The same trend in double precision on epoch seconds, as a per-frame regression would give.

    Kept to compare with values stored by floating-point jobs; it can be one
    lower than :func:`rolling_trend` where the exact fit is an integer.
    """
    w = _frame(key, day, lookback)
    seconds = (day_number(day) * 86400).cast("double")
    out = [F.col(c) for c in panel.columns if c not in {f"{prefix}{m}" for m in measures}]
    for m in measures:
        y = F.col(m).cast("double")
        slope = F.regr_slope(y, seconds).over(w)
        intercept = F.regr_intercept(y, seconds).over(w)
        fit = F.when(slope.isNull(), F.avg(y).over(w)).otherwise(intercept + slope * seconds)
        out.append(F.floor(F.greatest(fit, F.lit(0.0))).cast("long").alias(f"{prefix}{m}"))
    return panel.select(*out)


def visible_trend(
    batch: DataFrame,
    stored: DataFrame | None = None,
    key: str = "region",
    day: str = "date",
    level: str = "level",
    measures: Sequence[str] = MEASURES,
    lookback: int = LOOKBACK,
    private: bool = False,
    first_scan: int = LOOKBACK,
    prefix: str = "predicted_",
) -> DataFrame:
    """Trend for new rows that may only see some earlier rows, such as arrivals in a stream.

    ``stored`` rows (one per key and day) are always visible. ``batch`` rows
    carry a ``level`` >= 1; unless ``private``, a batch row also sees batch rows
    of a level not above its own (rows that arrived before it). A row's frame is
    itself plus the ``lookback`` latest visible rows with an earlier day. Only
    batch rows are returned, with ``<prefix><m>`` added.

    Stored points come from an as-of rank join (at most ``lookback`` per row).
    Batch points come from a scan of each row's ``first_scan`` batch
    predecessors in day order; a row that finds fewer than ``lookback`` visible
    ones while older batch rows lie beyond the scan is settled in a further pass
    with a four times wider scan, so the result is exact for any input. The
    batch with its stored points is materialised once for all passes.
    """
    from paneltrend.operators.history import earlier_points, point_type

    x = day_number(day)
    if stored is not None:
        hist = earlier_points(batch, stored, measures, n=lookback, key=key, day=day, out="_hist")
        base = batch.join(hist, [key, day], "left")
    else:
        base = batch.select("*", F.lit(None).cast(f"array<{point_type(measures)}>").alias("_hist"))
    base = base.select(
        "*", F.coalesce("_hist", F.array().cast(f"array<{point_type(measures)}>")).alias("_stored_pts"), x.alias("_x")
    ).drop("_hist")
    if private:
        return _score_from_points(base, F.col("_stored_pts"), measures, lookback, prefix, batch.columns)

    from paneltrend.sources.tables import materialize

    order = Window.partitionBy(key).orderBy(day)
    base = materialize(base.select("*", F.row_number().over(order).alias("_pos")))
    point = F.struct(
        F.col("_x").alias("x"),
        *[F.col(m).cast("long").alias(f"y{i}") for i, m in enumerate(measures)],
        F.col(level).alias("lvl"),
    )

    def visible(p: Column) -> Column:
        return (p["x"] < F.col("_x")) & (p["lvl"] <= F.col(level))

    def settled(arr: Column, scan: int) -> Column:
        return (F.size(F.filter(arr, visible)) >= lookback) | (F.col("_pos") - 1 <= scan)

    done: list[DataFrame] = []
    previous = None
    scan = first_scan
    while True:
        gathered = base.select("*", F.collect_list(point).over(order.rowsBetween(-scan, -1)).alias("_prev"))
        settled_now = settled(F.col("_prev"), scan)
        if previous is None:
            settled_before = F.lit(False)
        else:
            tail = F.slice(F.col("_prev"), F.greatest(F.size("_prev") - previous + 1, F.lit(1)), previous)
            settled_before = settled(tail, previous)
        seen = F.transform(
            F.filter(F.col("_prev"), visible),
            lambda p: F.struct(p["x"].alias("x"), *[p[f"y{i}"].alias(f"y{i}") for i in range(len(measures))]),
        )
        merged = F.concat(F.col("_stored_pts"), seen)
        done.append(_score_from_points(gathered.where(settled_now & ~settled_before), merged, measures, lookback, prefix, batch.columns))
        if gathered.where(~settled_now & ~settled_before).isEmpty():
            break
        previous = scan
        scan *= 4
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def _score_from_points(
    df: DataFrame,
    seen: Column,
    measures: Sequence[str],
    lookback: int,
    prefix: str,
    columns: Sequence[str],
) -> DataFrame:
    ordered = F.array_sort(seen)
    frame = F.slice(ordered, F.greatest(F.size(ordered) - lookback + 1, F.lit(1)), lookback)
    with_frame = df.select("*", frame.alias("_frame"))
    pts = F.col("_frame")

    def total(f) -> Column:
        return F.aggregate(pts, F.lit(0).cast("long"), lambda acc, p: acc + f(p))

    x = F.col("_x")
    sums = [
        (F.size(pts).cast("long") + 1).alias("_n"),
        (total(lambda p: p["x"]) + x).alias("_sx"),
        (total(lambda p: p["x"] * p["x"]) + x * x).alias("_sxx"),
    ]
    for i, m in enumerate(measures):
        y = F.col(m).cast("long")
        sums.append((total(lambda p, i=i: p[f"y{i}"]) + y).alias(f"_sy{i}"))
        sums.append((total(lambda p, i=i: p["x"] * p[f"y{i}"]) + x * y).alias(f"_sxy{i}"))
    fitted = _with_fit_columns(with_frame.select("*", *sums), "_n", "_sx", "_sxx", "_x", _pairs(measures))
    out = [F.col(c) for c in columns if c not in {f"{prefix}{m}" for m in measures}]
    out += [F.col(f"_q{i}").alias(f"{prefix}{m}") for i, m in enumerate(measures)]
    return fitted.select(*out)


def forecast(
    panel: DataFrame,
    key: str = "region",
    day: str = "date",
    measures: Sequence[str] = MEASURES,
    ahead: int = 7,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Each key's latest lines continued over the ``ahead`` days after its last one.

    Adds ``last_date`` and ``forecast_<m>``, clamped and truncated. The lines go through the key's
    ``lookback`` + 1 latest rows; ``panel`` holds one row per (key, day).
    """
    x = day_number(day)
    latest = panel.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(F.desc(day)))).where(F.col("_rank") <= lookback + 1)
    sums = [F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_sx"), F.sum(x * x).alias("_sxx"), F.max(day).alias("last_date")]
    for i, m in enumerate(measures):
        sums += [F.sum(m).alias(f"_sy{i}"), F.sum(x * F.col(m)).alias(f"_sxy{i}")]
    days = F.sequence(F.date_add("last_date", 1), F.date_add("last_date", ahead))
    coming = latest.groupBy(key).agg(*sums).select("*", F.explode(days).alias(day)).withColumn("_t", x)
    fitted = _with_fit_columns(coming, "_n", "_sx", "_sxx", "_t", _pairs(measures))
    return fitted.select(key, day, "last_date", *[F.col(f"_q{i}").alias(f"forecast_{m}") for i, m in enumerate(measures)])


def forecast_errors(
    panel: DataFrame,
    key: str = "region",
    day: str = "date",
    measures: Sequence[str] = MEASURES,
    ahead: int = 7,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """How far forecasts from every stored day missed the days that followed, by key, measure and horizon.

    Each row's lines are continued to the key's rows up to ``ahead`` days later, at most ``ahead`` of
    them. ``naive_abs_error`` is the mean miss of repeating the row's own value.
    """
    later = Window.partitionBy(key).orderBy(day_number(day)).rangeBetween(1, ahead)
    actual = F.collect_list(F.struct(F.col(day).alias("date"), *measures)).over(later)
    pairs = _window_sums(panel, key, day, measures, lookback).withColumn("_all", actual).select("*", F.explode("_all").alias("_later"))
    pairs = pairs.withColumns({"horizon": F.datediff("_later.date", day), "_t": day_number(F.col("_later.date"))})
    fitted = _with_fit_columns(pairs, "_n", "_sx", "_sxx", "_t", _pairs(measures))
    misses = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), (F.col(f"_q{i}") - F.col(f"_later.{m}")).alias("error"), F.abs(F.col(m) - F.col(f"_later.{m}")).alias("naive"))
            for i, m in enumerate(measures)
        ]
    )
    each = fitted.select(key, "horizon", F.explode(misses).alias("_miss")).select(key, "horizon", "_miss.*")
    n = F.count(F.lit(1))
    return each.groupBy(key, "measure", "horizon").agg(
        n.alias("n"), (F.sum("error") / n).alias("mean_error"), (F.sum(F.abs("error")) / n).alias("mean_abs_error"), (F.sum("naive") / n).alias("naive_abs_error")
    )


def _per_measure(measures: Sequence[str], fields) -> Column:
    """One row per measure: its name and the columns that ``fields`` gives for its number and name."""
    return F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), *fields(i, m)) for i, m in enumerate(measures)]))


_DAYS = 1 << 32  # more than all dates
_NO_VALUE = Decimal(-(1 << 63) - 1)  # below all counts


def _with_day(value: Column, day: str) -> Column:
    """A whole number that sorts by ``value``, then by day."""
    return value * F.lit(_DAYS).cast("decimal(10,0)") + F.unix_date(day) + F.lit(_DAYS // 2)


def turning_points(panel: DataFrame, key: str = "region", day: str = "date", measures: Sequence[str] = MEASURES, lookback: int = LOOKBACK) -> DataFrame:
    """Where each measure's trend turns from fall to rise (``up``) or back (``down``), with the low point or peak behind it.

    The trend's slope is that of the rolling line, judged exactly; flat rows neither make nor break a turn.
    ``extreme`` is taken from the turn before (or the first row) to this one, at its earliest day
    ``extreme_date``. ``panel`` holds one row per (key, day).
    """

    before = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    slopes = [F.signum(F.expr(f"CAST(_n AS {_EXACT}) * _sxy{i} - CAST(_sx AS {_EXACT}) * _sy{i}")).alias(f"_slope{i}") for i in range(len(measures))]
    rows = _window_sums(panel, key, day, measures, lookback).select(key, F.col(day).alias("date"), *[F.col(m).cast("long").alias(f"_value{i}") for i, m in enumerate(measures)], *slopes)
    earlier = [F.last(F.when(F.col(f"_slope{i}") != 0, F.col(f"_slope{i}")), ignorenulls=True).over(before) for i in range(len(measures))]
    rows = rows.select("*", *[F.when(F.col(f"_slope{i}") * e < 0, F.col(f"_slope{i}").cast("int")).alias(f"_turn{i}") for i, e in enumerate(earlier)])
    rows = rows.select("*", *[F.count(f"_turn{i}").over(before).alias(f"_wave{i}") for i in range(len(measures))])
    # One sort serves all measures up to here, and aggregates of plain numbers need none.
    rows = rows.select(key, "date", _per_measure(measures, lambda i, m: [F.col(f"_{c}{i}").alias(c) for c in ("value", "turn", "wave")]))
    # A turn ends its wave and opens the next.
    member = F.when(F.col("turn").isNull(), F.array("wave")).otherwise(F.array(F.col("wave"), F.col("wave") + 1))
    ends = F.when(F.col("wave") == F.col("_wave"), F.col("turn"))
    value = F.coalesce(F.col("value").cast("decimal(20,0)"), F.lit(_NO_VALUE))
    waves = rows.select("*", F.explode(member).alias("_wave")).groupBy(key, "measure", "_wave").agg(
        F.max(F.when(ends.isNotNull(), F.col("date"))).alias("date"),
        F.max(ends).alias("_turn"),
        F.min(_with_day(value, "date")).alias("_low"),
        F.min(_with_day(-value, "date")).alias("_high"),
    )
    up = F.col("_turn") > 0
    turns = waves.where(F.col("_turn").isNotNull()).withColumn("_extreme", F.when(up, F.col("_low")).otherwise(F.col("_high")))
    turns = turns.withColumn("_day", F.pmod("_extreme", F.lit(_DAYS))).withColumn("_value", F.expr(f"CAST((_extreme - _day) / {_DAYS} AS decimal(20,0))"))
    found = F.when(up, F.col("_value")).otherwise(-F.col("_value"))
    return turns.select(
        key,
        "measure",
        "date",
        F.when(up, "up").otherwise("down").alias("direction"),
        F.when(found != F.lit(_NO_VALUE), found).cast("long").alias("extreme"),
        F.date_from_unix_date((F.col("_day") - _DAYS // 2).cast("int")).alias("extreme_date"),
    )


def _forecast_misses(key: str, day: str, measures: Sequence[str], windows: Sequence[int]):
    """A function over rows in order of key and day that adds up each window's misses: (key, measure, window, n, total).

    ``_before`` is the number of a row's earlier rows. Only the latest rows of a batch are kept for the
    next one, so memory doesn't grow with a key's rows. Sums over a window are differences of running sums.
    """
    most = max(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((len(measures) + 1, 0), np.int64)
        for batch in batches:
            before = batch["_before"].to_numpy().astype(np.int64)
            columns = [batch[day].cast(pa.int32()).cast(pa.int64()), *[batch[m] for m in measures]]
            rows = np.hstack([held, np.array([pc.fill_null(c, 0).to_numpy() for c in columns])])
            at, first = np.flatnonzero(before), held.shape[1]
            held = rows[:, -most:]
            if not len(at):
                continue
            before, here = before[at], at + first
            span = int((rows[0, here] - rows[0, here - np.minimum(before, most)]).max())
            largest = max(abs(int(rows[1:].max())), abs(int(rows[1:].min())))
            if 2 * most**2 * (span + 1) ** 2 * (largest + 1) >= 1 << 62:  # products could pass 64 bits
                rows, before = rows.astype(object), before.astype(object)
            x, t = rows[0], rows[0, here]
            running = [np.concatenate([[0], np.cumsum(v)]) for v in (x, x * x, *rows[1:], *(x * rows[1:]))]
            starts = np.union1d([0], np.flatnonzero(before == 1))
            names, n = batch[key].take(pa.array(at[starts])), np.diff(np.append(starts, len(at)))
            known = [batch[m].is_valid().to_numpy(zero_copy_only=False)[at] for m in measures]
            for window in windows:
                count = np.minimum(before, window)
                begin = here - count.astype(np.int64)
                sx, sxx, *others = [r[here] - r[begin] for r in running]
                a, b = sx - count * t, sxx - 2 * t * sx + count * t * t
                den = count * b - a * a
                flat = den == 0
                bottom = np.where(flat, count, den)
                for i, m in enumerate(measures):
                    sy, sxy = others[i], others[i + len(measures)]
                    top = np.where(flat, sy, sy * b - a * (sxy - t * sy))
                    miss = np.where(known[i], abs(np.maximum(top, 0) // bottom - rows[i + 1, here]), 0)
                    total = pa.array(np.add.reduceat(miss, starts).tolist(), pa.int64(), mask=~np.logical_or.reduceat(known[i], starts))
                    yield pa.RecordBatch.from_arrays([names, pa.array([m] * len(n)), pa.array([window] * len(n), pa.int32()), pa.array(n, pa.int64()), total], [key, "measure", "window", "n", "total"])

    return run


def best_lookbacks(
    panel: DataFrame,
    key: str = "region",
    day: str = "date",
    measures: Sequence[str] = MEASURES,
    windows: Sequence[int] = tuple(range(2, 31)),
    default: int = LOOKBACK + 1,
) -> DataFrame:
    """The number of records per key and measure whose line would have forecast the next record best.

    Each row but a key's first is forecast from its latest earlier rows, for every number in ``windows``.
    ``best_error`` is the mean miss of ``best_window`` (the shortest on a tie), ``default_error`` that of
    ``default`` records. ``panel`` holds one row per (key, day).
    """
    before = F.row_number().over(Window.partitionBy(key).orderBy(day)) - 1
    rows = panel.select(key, day, *[F.col(m).cast("long").alias(m) for m in measures], before.alias("_before")).sortWithinPartitions(key, day)
    fields = f"`{key}` {panel.schema[key].dataType.simpleString()}, measure string, window int, n long, total long"
    misses = rows.mapInArrow(_forecast_misses(key, day, measures, sorted({*windows, default})), fields)
    summed = misses.groupBy(key, "measure", "window").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    best = summed.groupBy(key, "measure").agg(
        F.max("n").alias("n"),
        F.min(F.when(F.col("window").isin(list(windows)), F.struct("total", "window"))).alias("_best"),
        F.max(F.when(F.col("window") == default, F.col("total"))).alias("_default"),
    )
    return best.select(key, "measure", "n", F.col("_best.window").alias("best_window"), (F.col("_best.total") / F.col("n")).alias("best_error"), (F.col("_default") / F.col("n")).alias("default_error"))
