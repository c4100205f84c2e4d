"""Region codes and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(text: Column | str) -> Column:
    """A base-10 integer written as text (sign allowed, no spaces); null when unreadable."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER_PATTERN), t.try_cast("long"))


def pad_code(code: Column | str) -> Column:
    """A region code with at least two digits, never shortened: 3 and 03 give '03', 123 stays.

    The code is read as a base-10 integer first; text that is not one gives null.
    ``lpad`` would cut '123' to '12', hence ``format_string``.
    """
    number = parse_count(_col(code).cast("string"))
    # format_string writes a null argument as the text 'null', so guard it.
    return F.when(number.isNotNull(), F.format_string("%02d", number))


def clamp_count(value: Column | str) -> Column:
    """``floor(max(0, value))`` as a count; null stays null (``greatest`` alone would give 0)."""
    v = _col(value)
    return F.when(v.isNotNull(), F.floor(F.greatest(v, F.lit(0))).cast("long"))
