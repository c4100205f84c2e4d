"""Phrase mining: word sequences that stand together more often than apart.

Each word leads one window of up to four words, cut short at the end of its piece. Only these longest
windows are counted. A ROLLUP then sums them to the counts of all their beginnings, and so of every
phrase. No phrase is more frequent than a part of it, so windows also end before the first word, pair
or triple that is too rare. Which of these are frequent is counted first, by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneltrend.llm.batches import parts
from paneltrend.sources.tables import stored

LONGEST = 4  # words of the longest phrase
KNOWN = 250_000  # words remembered between batches of a task
RUN = 3  # words of the longest runs that are counted by hash first
KEY_BITS = 40  # of a run's hash, as it is counted; runs that share them only let more windows pass
FILTER_BITS = 27  # the filter of frequent runs has 2**27 bits (16 MB), whatever the corpus
BREAK = b"."  # stands for all marks that end a piece
MARKS = b".,;:!?\n\x0b\x0c\r"
PIECES = bytes.maketrans(b"\t" + MARKS, b" " + BREAK * len(MARKS))
MIX = np.uint64(0x9E3779B97F4A7C15)
SLICES = 64  # parts in which a language's phrases are ranked before the last ranking


class Words(dict):
    """Number of each word seen in one language, with its hash; number 0 is the end of a piece."""

    def __init__(self, lang: str):
        super().__init__({BREAK: 0})
        self.lang, self.seed = lang, xxhash.xxh32_intdigest(lang.encode())
        self.names, self.codes = [None], [0]

    def __missing__(self, word: bytes) -> int:
        self.names.append(word)
        self.codes.append(xxhash.xxh64_intdigest(word, self.seed))
        self[word] = len(self.names) - 1
        return self[word]


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray]]:
    """Per part of a batch and language: its words, and their numbers in the order of the texts."""
    known: dict[str, Words] = {}
    for batch in parts(batches):
        if sum(map(len, known.values())) > KNOWN:
            known.clear()
        texts: dict[str, list[bytes]] = {}
        for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            texts.setdefault(lang, []).append(text or b"")
        for lang, some in texts.items():
            if lang not in known:
                known[lang] = Words(lang)
            split = BREAK.join(some).lower().translate(PIECES).replace(BREAK, b" . ").split()
            if split:
                yield known[lang], np.fromiter(map(known[lang].__getitem__, split), np.int64, len(split))


def _keys(words: Words, row: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words: hash of the run at each place, and whether it stands in one piece."""
    codes = np.append(np.array(words.codes, np.uint64)[row], np.zeros(longest, np.uint64))
    ahead = np.append(row, np.zeros(longest, np.int64))
    keys, whole = np.zeros(len(row), np.uint64), np.ones(len(row), bool)
    for i in range(longest):
        keys = (keys ^ keys >> np.uint64(29) ^ codes[i : i + len(row)]) * MIX
        whole = whole & (ahead[i : i + len(row)] > 0)
        yield keys, whole


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_runs(texts: DataFrame, least: int) -> np.ndarray:
    """Filter bits of the runs of up to ``RUN`` words that occur ``least`` times, over (binary text, lang) rows.

    Words and pairs are counted first, then longer runs wherever all their parts are frequent. The filter
    lets some rare runs pass, and more of them the fuller it gets, but never stops a frequent one.
    """
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    for lengths in [(1, 2), *((n,) for n in range(3, RUN + 1))]:
        sent = texts.sparkSession.sparkContext.broadcast(bits)

        def run(batches: Iterator[pa.RecordBatch], lengths: tuple = lengths, sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
            for words, row in _word_rows(batches):
                for n, (keys, whole) in enumerate(_keys(words, row, lengths[-1]), 1):
                    if n in lengths:
                        wanted = whole if n < 3 else whole[:-1] & shorter[:-1] & shorter[1:]
                        found, counts = np.unique(keys[: len(wanted)][wanted] >> np.uint64(64 - KEY_BITS), return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["key", "n"])
                    elif n == lengths[0] - 1:
                        shorter = _passes(sent.value, keys)

        counted = texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        at = F.shiftright("key", KEY_BITS - FILTER_BITS + 6)
        bit = F.expr(f"shiftleft(1L, CAST(shiftright(key, {KEY_BITS - FILTER_BITS}) & 63 AS INT))")
        filled = counted.groupBy(at.alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()  # at most 2**21 rows
        bits = bits.copy()
        bits[filled["at"].to_numpy(np.int64)] |= filled["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def longest_windows(texts: DataFrame, frequent: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """The window that each word leads, with its number of occurrences: (lang, w1, w2, ..., n).

    A window ends with its piece or before the first run outside the filter ``frequent``; nulls fill it up.
    A word that is rare itself leads a window of nulls only. Rows may repeat, one per part of a batch.
    """
    sent = texts.sparkSession.sparkContext.broadcast(frequent)
    columns = [f"w{i + 1}" for i in range(longest)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, row in _word_rows(batches):
            ahead = np.append(row, np.zeros(longest, np.int64))
            goes_on, group, columns_at = np.ones(len(row), bool), (row > 0).astype(np.int64), []
            passed = [whole & _passes(sent.value, keys) for keys, whole in _keys(words, row, min(RUN, longest))]
            for i in range(longest):
                last = passed[min(i, len(passed) - 1)]  # the run that ends with the window's next word
                skipped = max(i + 1 - len(passed), 0)
                goes_on = goes_on & np.append(last[skipped:], np.zeros(min(skipped, len(last)), bool))
                columns_at.append(np.where(goes_on, ahead[i : i + len(row)], 0))
                # Number the distinct windows word by word.
                group = np.unique(group * len(words.names) + columns_at[-1], return_inverse=True)[1]
            _, first, times = np.unique(np.where(row > 0, group, -1), return_index=True, return_counts=True)
            led = row[first] > 0
            names = pa.array(words.names, pa.binary()).view(pa.string())
            filled = [names.take(pa.array(column[first[led]])) for column in columns_at]
            lang = pa.array([words.lang]).take(pa.array(np.zeros(int(led.sum()), np.int64)))
            yield pa.RecordBatch.from_arrays([lang, *filled, pa.array(times[led])], ["lang", *columns, "n"])

    return texts.mapInArrow(run, ", ".join(["lang string", *(f"{c} string" for c in columns), "n long"]))


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, longest: int = LONGEST) -> DataFrame:
    """Phrases of 1 to ``longest`` words that occur ``least`` times in their language: (lang, words, f).

    The row without words counts all words of the language. Null texts are empty; a null language is ``und``.
    """
    texts = docs.select(F.col(text).cast("binary").alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    windows = longest_windows(texts, frequent_runs(texts, least), longest)
    columns = windows.columns[1:-1]
    counted = windows.groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    summed = counted.rollup("lang", *columns).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    words = F.array_compact(F.array(*columns))
    # A window that ends early appears at each longer level again, with nulls that are no words.
    exact = F.size(words) + F.bit_count("left_out") == longest
    return summed.where(exact & ((F.col("f") >= least) | (F.size(words) == 0))).select("lang", words.alias("words"), "f")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, first: int = 2000, longest: int = LONGEST) -> DataFrame:
    """The ``first`` phrases of each language by score: (lang, rank, phrase, a, l, r, n, score).

    A phrase of 2 or more words with ``a`` >= ``least`` occurrences is cut in two parts, which occur ``l`` and
    ``r`` times; its score is 2,000,000 a / (l + r), rounded down, at the cut where that is lowest (of equal
    ones the first). Phrases that mostly occur inside one longer phrase (80% of the time) are left out. ``n``
    is the number of words of the language. Ties go to the more frequent phrase, then to the first by bytes.
    Texts without words add nothing, repeated rows count each, and an empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, text, lang, least, longest), "phrase-counts").withColumn("phrase", F.array_join("words", " "))
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("f", "a")
    part = counts.select("lang", "phrase", "f")

    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.array_join(F.slice("words", 1, F.col("k")), " "), "right": F.array_join(F.slice("words", F.col("k") + 1, longest), " ")})
    cuts = cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
    # Products may pass 64 bits, so they are taken in decimals.
    cuts = cuts.withColumn("score", F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 div (CAST(l AS DECIMAL(20,0)) + r)"))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    spans = phrases.where(F.size("words") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    inner = spans.select("lang", "a", F.explode(F.expr("transform(sequence(1, size(words) - size + 1), i -> array_join(slice(words, i, size), ' '))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    free = scored.join(inner, ["lang", "phrase"], "left").where(F.expr("inside IS NULL OR CAST(inside AS DECIMAL(20,0)) * 100 < CAST(a AS DECIMAL(20,0)) * 80"))

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    sliced = free.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)))
    best = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= first)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= first)
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
