"""Calendar expressions: report days, epoch seconds, file names and run ranges.

Days are ``DateType`` and never pass through a time zone: epoch seconds are
``unix_date * 86400``, so the result is UTC midnight whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_text(text: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as a day; null for anything else, including impossible dates."""
    t = _col(text)
    return F.when(t.rlike(_DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def report_day(text: Column | str) -> Column:
    """The day a report timestamp was written for: its first ten characters as ``yyyy-MM-dd``.

    Time of day and any offset are ignored, so ``2020-02-24T23:30:00-05:00`` is
    2020-02-24. Shorter or malformed text gives null.
    """
    return parse_day_text(F.substring(_col(text), 1, 10))


def format_day(day: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a day."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def epoch_seconds(day: Column | str) -> Column:
    """Seconds from 1970-01-01T00:00Z to UTC midnight of the day, as a 64-bit integer."""
    return F.unix_date(_col(day)).cast("long") * F.lit(86400)


def dated_path(template: Column | str, day: Column | str) -> Column:
    """A file address: the template with its ``%s`` replaced by the day as ``yyyyMMdd``."""
    return F.replace(_col(template), F.lit("%s"), F.date_format(_col(day), "yyyyMMdd"))


def trailing_week_range(as_of: Column | str) -> Column:
    """The seven days before ``as_of``, oldest first, as an array of days."""
    d = _col(as_of)
    return F.sequence(F.date_sub(d, 7), F.date_sub(d, 1))


def backfill_day_range(
    as_of: Column | str,
    start: Column | str | None = None,
    end: Column | str | None = None,
) -> Column:
    """Days a replay run fetches, as an array.

    With both ``start`` and ``end`` set: ``start`` through ``end``, empty when
    ``end`` is earlier (``sequence`` would count down). Otherwise ``as_of - 28``
    through ``as_of + w - 11``, ``w`` being the weekday with Monday 0.
    """
    d = _col(as_of)
    weekday = F.weekday(d)
    default = F.sequence(F.date_sub(d, 28), F.date_add(d, weekday - 11))
    if start is None or end is None:
        return default
    s, e = _col(start), _col(end)
    explicit = F.when(e >= s, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
    return F.when(s.isNotNull() & e.isNotNull(), explicit).otherwise(default)
