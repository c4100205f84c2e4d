"""Quality rules whose limits adapt to each language and source.

Fixed cutoffs fit one kind of text. Here every document gets a few ratios, a quantile sketch per
(language, source) learns what is usual there, and a document is rejected when a ratio lies far
above the usual spread of its group. The smaller a group, the more its limits lean on its language's.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneltrend.sources.tables import stored

SPACE_CHARS = " \t\n\x0b\f\r"
WORD_CHAR = r"[^\x20\x09-\x0D]"
NOT_SYMBOLS = r"[^#*$%&|<>]+"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratio: (columns whose quotient it is, least spread by which a document must exceed its group).
RATIOS = {
    "word_length": ("word_chars", "n_words", 0.3),
    "symbols_per_word": ("n_symbols", "n_words", 0.05),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.12),
    "repeat_word_share": ("n_repeat_words", "n_words", 0.11),
}
SPREADS = 4.0  # spreads above the median at which a ratio counts as unusual
GROUP_WEIGHT = 200  # judged documents at which a group's own limits count as much as its language's


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row instead of once per use."""
    return F.transform(F.array(value), body)[0]


def _words(body: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space."""
    for c in SPACE_CHARS[1:]:
        body = F.replace(body, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(body, " "), "")


def _window_keys(words: Column) -> Column:
    """A 63-bit hash of each three-word window, in text order."""
    return F.transform(F.slice(words, 1, F.size(words) - 2), lambda x, i: F.shiftright(F.xxhash64(x, words[i + 1], words[i + 2]), 1))


def _covered_words(keys: Column) -> Column:
    """Number of words that lie in windows whose key occurs more than once.

    Each window becomes one long, its key rounded down to a multiple of the number of windows plus
    its position, so that one plain sort brings equal windows together in text order. Windows that
    only share the rounded key are told apart afterwards by their whole keys.
    """
    n = F.size(keys).cast("long")

    def starts(s):
        key = lambda x: x - F.pmod(x, n)
        equal = lambda x, j: F.coalesce(key(F.get(s, j)) == key(x), F.lit(False))
        likely = F.filter(s, lambda x, i: equal(x, i + 1) | equal(x, i - 1))
        return F.sort_array(F.transform(likely, lambda x: F.struct(F.get(keys, F.pmod(x, n).cast("int")).alias("key"), F.pmod(x, n).alias("at"))))

    def certain(s):
        equal = lambda x, j: F.coalesce(F.get(s, j)["key"] == x["key"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, i: equal(x, i + 1) | equal(x, i - 1)), lambda x: x["at"]))

    def covered(p):
        reach = F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3).cast("long"))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

    ordered = F.sort_array(F.transform(keys, lambda x, i: x - F.pmod(x, n) + i))
    return _let(_let(_let(ordered, starts), certain), covered)


def _repeat_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice in ``words``."""
    none = F.lit(0).cast("long")
    counted = _let(_window_keys(words), lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), none).otherwise(_covered_words(k)))
    return F.when(F.size(words) < 4, none).otherwise(counted)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules look at, over whole texts.

    Adds n_words, word_chars (code points in words), n_symbols, n_lines (lines with a word),
    n_dup_lines (those equal to an earlier line), n_repeat_words and base_failed. A null text has
    no words. Columns of ``docs`` with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD_CHAR))
    counted = _let(
        _words(body),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).alias("n_repeat_words"),
        ),
    )
    line_counts = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("all"), F.size(F.array_distinct(x)).cast("long").alias("distinct")))
    out = docs.withColumns({"_w": counted, "_l": line_counts}).withColumns(
        {
            "n_words": F.col("_w.n_words"),
            "word_chars": F.col("_w.word_chars"),
            "n_symbols": F.length(F.regexp_replace(body, NOT_SYMBOLS, "")).cast("long"),
            "n_lines": F.col("_l.all"),
            "n_dup_lines": F.col("_l.all") - F.col("_l.distinct"),
            "n_repeat_words": F.col("_w.n_repeat_words"),
        }
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return out.drop("_w", "_l").withColumn("base_failed", failed)


def _ratio(name: str) -> Column:
    top, bottom, _ = RATIOS[name]
    return F.col(top) / F.greatest(F.col(bottom), F.lit(1))


def _limit(sketch: Column, least: float) -> Column:
    mid, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
    return mid + SPREADS * F.greatest(upper - mid, F.lit(least))


def learned_limits(measured: DataFrame, lang: str = "lang", source: str = "source", group_weight: int = GROUP_WEIGHT) -> DataFrame:
    """Upper limits of each ratio per (language, source), from mergeable quantile sketches.

    One row per group with ``limit_<ratio>``: the median plus SPREADS times the distance from the
    median to the upper quartile, that distance being at least the ratio's least spread. The limit is
    the mean of the group's own and its whole language's, made by merging the sketches of its sources;
    the group's counts by its number of judged documents, the language's as ``group_weight`` of them.
    Null languages and sources form groups of their own.
    """
    judged = measured.where(~F.col("base_failed"))
    sketches = judged.groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(_ratio(r)).alias(f"_k_{r}") for r in RATIOS]
    )
    merged = sketches.groupBy(F.col("_lang").alias("_whole")).agg(*[F.kll_merge_agg_double(f"_k_{r}").alias(f"_m_{r}") for r in RATIOS])
    both = sketches.join(merged, F.col("_lang").eqNullSafe(F.col("_whole")))
    limits = []
    for r, (_, _, least) in RATIOS.items():
        own, whole = (_limit(F.col(f"{sketch}_{r}"), least) for sketch in ("_k", "_m"))
        limits.append(((F.col("_n") * own + group_weight * whole) / (F.col("_n") + group_weight)).alias(f"limit_{r}"))
    return both.select("_lang", "_source", *limits)


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``measured`` with ``kept``: false when a base rule fails or a ratio exceeds its group's limit."""
    joined = measured.join(limits, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for r in RATIOS:
        usual = usual & F.coalesce(_ratio(r) <= F.col(f"limit_{r}"), F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & usual).drop("_lang", "_source", *[f"limit_{r}" for r in RATIOS])


def quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Judge every document; returns its ``keep`` columns (default: all) with the measures and ``kept``.

    The measures are written once to the shared folder and read twice: to learn the limits and to
    judge. Repeated rows are judged one by one, an empty table gives an empty result, and a null or
    empty text fails the base rules.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in [*names, "kept"]]
    carried = list(dict.fromkeys([*keep, lang, source]))
    measured = stored(text_measures(docs, text).select(*carried, *names), "measures")
    return judge(measured, learned_limits(measured, lang, source), lang, source).select(*keep, *names, "kept")
