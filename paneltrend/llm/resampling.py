"""Importance resampling: draw the documents that look most like a target corpus.

Word n-grams are hashed into a fixed number of buckets. A bucket's gain says how much more frequent it
is in the target than in the documents. A document's weight is the sum of its gains; with random noise
added, the highest scores are a weighted draw without replacement.

Texts are handled by the batch: joined with separators, so that one pass finds all words. Each word's
document follows from its position, which masks the n-grams that would cross from one text to the next.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltrend.llm.batches import parts
from paneltrend.sources.tables import stored

BUCKETS = 10_000
LONGEST = 3  # words of the longest n-gram
LEAST_WORDS = 20  # of a document that may be drawn
KNOWN = 250_000  # words remembered between batches of a task

SEPARATOR = b"\x00"  # not part of any word
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
IN_WORD = np.array([WORD.fullmatch(bytes([b])) is not None for b in range(256)])


def _append_zeros(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _zero_tables(count: int) -> list[np.ndarray]:
    """Tables that turn the CRC-32 of any data into that of the data followed by 1, 2, 4, ... zero bytes."""
    one = [[zlib.crc32(b"\0", (b << 8 * i) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)] for i in range(4)]
    tables = [np.array(one, np.uint32)]
    while len(tables) < count:
        tables.append(np.stack([_append_zeros(row, tables[-1]) for row in tables[-1]]))
    return tables


ZEROS = _zero_tables(31)


def joined_crc(left: np.ndarray, right: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings joined, from that of each and the length of the second."""
    crc = left.copy()
    for i in range(int(right_size.max(initial=0)).bit_length()):
        some = np.flatnonzero(right_size >> i & 1)
        crc[some] = _append_zeros(crc[some], ZEROS[i])
    return crc ^ right


class Words(dict):
    """Number of each word seen, with the checksums that n-grams are built from."""

    def __init__(self):
        super().__init__()
        self.alone, self.spaced, self.size = [], [], []

    def __missing__(self, word: bytes) -> int:
        self.alone.append(zlib.crc32(word))
        self.spaced.append(zlib.crc32(b" " + word))
        self.size.append(len(word) + 1)
        self[word] = len(self.size) - 1
        return self[word]


def features(texts: list[bytes], known: Words, buckets: int = BUCKETS, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all n-grams of a batch: number of the text and bucket; and the number of words of each text."""
    joined = SEPARATOR.join(texts).lower()
    inside = IN_WORD[np.frombuffer(joined, np.uint8)]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1]))[: len(inside)])
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    owner = np.searchsorted(offsets, starts, side="right") - 1
    at = np.fromiter(map(known.__getitem__, WORD.findall(joined)), np.int64, len(starts))
    alone, spaced = np.array(known.alone, np.uint32)[at], np.array(known.spaced, np.uint32)[at]
    size = np.array(known.size, np.int64)[at]
    crc, owners, found = alone, [owner], [alone % buckets]
    for n in range(1, longest):
        crc = joined_crc(crc[:-1], spaced[n:], size[n:])
        same = owner[: len(crc)] == owner[n:]
        owners.append(owner[n:][same])
        found.append(crc[same] % buckets)
    return np.concatenate(owners), np.concatenate(found).astype(np.int64), np.bincount(owner, minlength=len(texts))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column(0).to_pylist()]


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = LONGEST) -> DataFrame:
    """Number of n-grams of all texts in each bucket: (bucket, n), buckets without any left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Words(), np.zeros(buckets, np.int64)
        for batch in parts(batches):
            total += np.bincount(features(_texts(batch), known, buckets, longest)[1], minlength=buckets)
            known = known if len(known) < KNOWN else Words()
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(run, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def gains(docs: DataFrame, target: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """Gain of every bucket, in thousandths of a natural logarithm, rounded down."""
    ours, theirs = (np.zeros(buckets) for _ in range(2))
    for counts, texts in ((ours, docs), (theirs, target)):
        rows = bucket_counts(texts, text, buckets, longest).toPandas()  # at most one row per bucket
        counts[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy()
    ratio = (theirs + 1) * (ours.sum() + buckets) / ((ours + 1) * (theirs.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weights(docs: DataFrame, gain: np.ndarray, text: str = "text", longest: int = LONGEST, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of each document, ``n_words``, ``n_features`` and ``weight``, the sum of its gains."""
    sent = docs.sparkSession.sparkContext.broadcast(gain)  # one number per bucket
    own = ["n_words", "n_features", "weight"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in own]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for batch in parts(batches):
            owner, bucket, n_words = features(_texts(batch), known, len(sent.value), longest)
            known = known if len(known) < KNOWN else Words()
            # Sums of whole numbers stay exact in doubles up to 2**53.
            weight = np.bincount(owner, sent.value[bucket], len(batch)).astype(np.int64)
            measures = [n_words, np.bincount(owner, minlength=len(batch)), weight]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, measures)], [*keep, *own])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    return docs.select(F.col(text).cast("binary").alias("_text"), *keep).mapInArrow(run, ", ".join([*fields, *(f"{c} long" for c in own)]))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5, seed: int = 42, least_words: int = LEAST_WORDS, keep: list[str] | None = None) -> DataFrame:
    """All documents with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``; only those drawn have a rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn, ranked by score from 1; ties
    go to the smaller ``key``. The noise comes from the key and the ``seed``, so a draw can be repeated. Null
    and empty texts have no features, weigh nothing and are never drawn. Rows that repeat a key are ranked
    one after the other. Columns named like the results are replaced. An empty target gives every bucket a
    gain by its rarity alone; an empty ``docs`` gives no rows.
    """
    own = ["n_words", "n_features", "weight", "score", "rank"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in own]
    weighed = weights(docs.withColumn("_key", F.col(key)), gains(docs, target, text), text, keep=["_key", *keep])
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("_key").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    scored = scored.withColumn("_fit", F.col("n_words") >= least_words)

    # Sorted by ranges over all tasks. The high bits of a row's number name its task, the low ones its place there.
    ordered = scored.orderBy(F.desc("_fit"), F.desc("score"), "_key").withColumn("_place", F.monotonically_increasing_id())
    ordered = stored(ordered, "resampling-scores").withColumn("_task", F.shiftright("_place", 33))
    tasks = ordered.groupBy("_task").agg(F.count("*").alias("n"), F.count_if("_fit").alias("fit")).orderBy("_task").collect()  # one row per task
    before = [(t["_task"], b) for t, b in zip(tasks, accumulate((t["n"] for t in tasks), initial=0), strict=False)]
    starts = docs.sparkSession.createDataFrame(before, "_task long, _before long")
    drawn = percent * sum(t["fit"] for t in tasks) // 100
    rank = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    ranked = ordered.join(F.broadcast(starts), "_task")
    return ranked.select(*keep, *own[:-1], F.when(rank <= drawn, rank).alias("rank"))
