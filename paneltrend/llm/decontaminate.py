"""Benchmark decontamination that also catches re-parameterised questions.

Texts are brought to templates: numbers, names and units become typed placeholders, other words are
lower-cased and lose their punctuation. A document and a benchmark item meet on equal windows of
their templates. The values behind the placeholders must then fit together: within one placement of
an item, each of its values stands for a single value of the document. A capitalised word that opens a
sentence may be a name or not, so its windows are read both ways. Items too short or too full of
values for a template are looked for word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltrend.sources.tables import stored

WINDOW = 5
SHARE = 0.8  # of an item's windows that a document must hold
MIN_PLAIN = 3  # words of a window that are not placeholders
LEAST_WORDS = 3  # of an item that is looked for word by word
SHORT = 8  # items with fewer words may be ordinary phrases
ORDINARY = (10, 0.001)  # a short item found in more texts than this, and in a larger share of all, is one
FILTER_BITS = 24  # the filter of benchmark windows has 2**24 bits, whatever the benchmark's size

# Units of measure and currency that may follow a number.
UNITS = "mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hrs hours days weeks months years usd eur gbp dollars euros cents percent % $ € £ °c °f kb mb gb tb hz khz mhz ghz w kw v".split()

NUMBER = regex.compile(r"[-+$€£]?\d[\d.,:/]*%?")
EDGES = r"!\"#$%&'()*+,-./:;<=>?@[\]^_`{|}~«»„“”‘’…"
ENDS = (b".", b"!", b"?", b":", b"|")
PLAIN, NUM, NAME, UNIT = range(4)
STRICT, LOOSE, WHOLE = range(3)  # readings of a window: opening words as words, as names, no template at all
MIX = np.uint64(0x9E3779B97F4A7C15)
UNMIX = np.uint64(pow(int(MIX), -1, 1 << 64))


class Templates:
    """Turns texts into template words, remembering the words it has seen."""

    def __init__(self, limit: int = 1_000_000):
        self.limit, self.known = limit, {}
        self.kinds, self.codes = [], []

    def _learn(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        bare = text.strip(EDGES) or text
        low = bare.lower()
        if NUMBER.fullmatch(text.strip("()[]{},;:.!?\"'")):
            kind = NUM
        elif low in UNITS:
            kind = UNIT
        else:
            kind = NAME if bare[0].isupper() and not (len(bare) > 1 and bare.isupper()) else PLAIN
        self.kinds.append(kind | 4 * word.endswith(ENDS))
        self.codes.append(xxhash.xxh64_intdigest(low.encode(), 7))
        self.known[word] = len(self.kinds) - 1
        return self.known[word]

    def windows(self, texts: list[bytes], lengths: list[int] | None = None) -> tuple[list[np.ndarray], list[list[bytes]]]:
        """Of all windows: hash, number of the text, place in it, length and reading; and the words of each text.

        A capitalised word is a name unless it opens a text, a line or a sentence; there it is read both
        ways. A unit counts only after a number. Windows of the given ``lengths`` are taken word by word
        too; without ``lengths``, each text that has no other window is one such window.
        """
        if len(self.known) > self.limit:
            self.__init__(self.limit)
        known, learn = self.known, self._learn
        split = [t.split() for t in texts]
        seen = [known[w] if w in known else learn(w) for words in split for w in words]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        at = np.array(seen, np.int64)
        kinds, codes = np.array(self.kinds, np.int8)[at], np.array(self.codes, np.uint64)[at]
        first = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        opens = np.concatenate(([True], kinds[:-1] >= 4))[: len(at)]
        opens[first[sizes > 0]] = True
        kinds = kinds & 3
        after_number = np.concatenate(([False], kinds[:-1] == NUM))[: len(at)]
        opening = (kinds == NAME) & opens
        kinds[opening | ((kinds == UNIT) & ~after_number)] = PLAIN
        found = []
        n = max(len(codes) - WINDOW + 1, 0)
        for reading in (STRICT, LOOSE):
            read = np.where(opening, NAME, kinds) if reading else kinds
            marks = np.where(read == PLAIN, codes, read.astype(np.uint64))
            keys, plain, named = np.zeros(n, np.uint64), np.zeros(n, np.int8), np.zeros(n, bool)
            for i in range(WINDOW):
                keys = (keys ^ (keys >> np.uint64(29)) ^ marks[i : i + n]) * MIX
                plain += read[i : i + n] == PLAIN
                named |= opening[i : i + n]
            # An opening name takes the place of one plain word, so a window stays one in both readings.
            fit = named & (plain >= MIN_PLAIN - 1) if reading else plain >= MIN_PLAIN
            good = np.flatnonzero((owner[:n] == owner[WINDOW - 1 :][:n]) & fit)
            found.append((keys[good], good, np.full(len(good), WINDOW), np.full(len(good), reading)))
        if lengths is None:
            alone = np.setdiff1d(np.flatnonzero(sizes), owner[found[0][1]])
            spans = [(first[alone], sizes[alone])]
        else:
            spans = [(at, np.full(len(at), m)) for m in lengths if m <= len(codes) for at in [np.flatnonzero(owner[: len(codes) - m + 1] == owner[m - 1 :])]]
        if spans:
            up, down = (np.cumprod(np.append(np.uint64(1), np.full(len(codes), m, np.uint64))) for m in (MIX, UNMIX))
            sums = np.append(np.uint64(0), np.cumsum(codes * up[:-1]))
            found += [((sums[at + m] - sums[at]) * down[at] ^ m.astype(np.uint64), at, m, np.full(len(at), WHOLE)) for at, m in spans]
        keys, at, length, reading = (np.concatenate(c) for c in zip(*found, strict=True))
        return [keys, owner[at], at - first[owner[at]], length, reading], split


def _slots(words: list[bytes], at: int, length: int) -> list[str]:
    """The words of a window as they stand, lower-cased and without punctuation at their edges."""
    return [w.decode("utf-8", "replace").strip(EDGES).lower() for w in words[at : at + length]]


def template_windows(texts: DataFrame, key: str, text: str, allowed: np.ndarray | None = None, lengths: list[int] | None = None) -> DataFrame:
    """Windows (key, window, place, words, reading) of all texts, see ``Templates.windows``; only those that
    pass the bit filter ``allowed`` if it is given."""
    sent = None if allowed is None else texts.sparkSession.sparkContext.broadcast(allowed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, len(whole), 1000)):
                found, split = templates.windows([t.as_py() or b"" for t in batch.column(1)], lengths)
                if sent is not None:
                    low = (found[0] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                    hit = np.flatnonzero(sent.value[low >> 3] >> (low & 7).astype(np.uint8) & 1)
                    found = [c[hit] for c in found]
                keys, owner, place, length, reading = found
                words = [_slots(split[o], p, n) for o, p, n in zip(owner.tolist(), place.tolist(), length.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), pa.array(keys.view(np.int64)), pa.array(place), pa.array(words, pa.list_(pa.string())), pa.array(reading)], ["key", "window", "place", "words", "reading"]
                )

    kind = texts.select(key).schema[0].dataType.simpleString()
    rows = texts.select(F.col(key), F.col(text).cast("binary"))
    return rows.mapInArrow(run, f"key {kind}, window long, place long, words array<string>, reading long")


def leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", share: float = SHARE) -> DataFrame:
    """Benchmark items found in texts: (text_key, item_id, n_windows, n_shared, exact).

    ``text_key`` is the MD5 of the text, so copies of a text are matched once whatever their ids.
    An item is found when at least ``share`` of its distinct windows lie in the text with consistent values;
    ``exact`` says that no value was replaced. Items without a template, such as those under five words,
    are found where all their words stand in a row. Null and empty items are found nowhere, nor are items
    of one or two words, nor short ones that so many texts hold that they are ordinary phrases.
    """
    windows = template_windows(benchmark, item_id, item_text).where((F.col("reading") < WHOLE) | (F.size("words") >= LEAST_WORDS))
    items = stored(windows, "benchmark-windows").withColumnRenamed("key", "item_id")
    filled = items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS + 3).alias("byte"), F.expr(f"shiftleft(1, CAST(shiftrightunsigned(window, {64 - FILTER_BITS}) & 7 AS INT))").alias("bit"))
    bits = filled.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas()  # at most 2**21 rows
    allowed = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    allowed[bits["byte"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.uint8)

    lengths = [n for (n,) in items.where(F.col("reading") == WHOLE).select(F.size("words")).distinct().collect()]
    keyed = docs.select(F.md5(F.col(text).cast("binary")).alias("text_key"), F.col(text).alias("_text"))
    found = template_windows(keyed, "text_key", "_text", allowed, lengths).withColumnRenamed("key", "text_key").dropDuplicates(["text_key", "place", "window"])
    wanted = items.select("item_id", "window", F.col("place").alias("item_place"), F.col("words").alias("item_words"), F.col("reading").alias("item_reading"))
    met = found.join(wanted, "window").where((F.greatest("reading", "item_reading") < WHOLE) | (F.col("words") == F.col("item_words")))
    loose = (F.col("reading") == LOOSE) | (F.col("item_reading") == LOOSE)
    met = stored(met.select("text_key", "item_id", "item_place", "item_words", "words", loose.alias("loose"), (F.col("place") - F.col("item_place")).alias("shift")), "benchmark-matches")
    pairs = met.select("text_key", "item_id", "shift", "loose", F.explode(F.arrays_zip("item_words", "words")).alias("w"))
    placement = ["text_key", "item_id", "shift"]
    word, sure = F.col("w.words"), F.when(~F.col("loose"), F.col("w.words"))
    values = pairs.groupBy(*placement, F.col("w.item_words").alias("value")).agg((F.min(sure) != F.max(sure)).alias("clash"), (F.min(word) != F.max(word)).alias("doubtful"))
    sound = values.groupBy(*placement).agg(F.coalesce(F.bool_or("clash"), F.lit(False)).alias("clash"), F.collect_set(F.when(F.col("doubtful"), F.col("value"))).alias("doubtful")).where("NOT clash")
    # An opening word read as a name must fit the other values; if it doesn't, only its own windows are lost.
    fitting = met.join(sound, placement).where(~F.col("loose") | ~F.arrays_overlap("item_words", "doubtful"))
    same = F.when(F.col("words") == F.col("item_words"), F.col("item_place"))
    shared = fitting.groupBy("text_key", "item_id").agg(F.countDistinct("item_place").alias("n_shared"), F.countDistinct(same).alias("n_same"))
    shared = shared.withColumn("exact", F.col("n_same") == F.col("n_shared"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("place").alias("n_windows"))
    found = stored(shared.join(sizes, "item_id").where(F.col("n_shared") >= share * F.col("n_windows")), "benchmark-hits")

    n_words = F.size(F.split(F.trim(item_text), r"\s+"))
    short = benchmark.groupBy(F.col(item_id).alias("item_id")).agg(F.max(n_words).alias("n_words")).where(F.col("n_words") < SHORT)
    many = max(ORDINARY[0], ORDINARY[1] * docs.count())
    ordinary = found.groupBy("item_id").agg(F.count("*").alias("n_texts")).where(F.col("n_texts") > many).join(short, "item_id", "left_semi")
    return found.join(ordinary, "item_id", "left_anti").select("text_key", "item_id", "n_windows", "n_shared", "exact")


def contaminated(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of each document that holds benchmark items, one row per item found."""
    found = leaks(docs, benchmark, text)
    rows = docs.select(*keep, F.md5(F.col(text).cast("binary")).alias("text_key"))
    return rows.join(found, "text_key").drop("text_key")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = stored(leaks(docs, benchmark, text).select("text_key").distinct(), "leaks")
    key = F.coalesce(F.md5(F.col(text).cast("binary")), F.lit(""))
    return docs.join(found, key == found["text_key"], "left_anti")
