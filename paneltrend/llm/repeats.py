"""Removal of long repeated passages by a sparse suffix array over the whole corpus.

A byte goes if a string of LENGTH bytes that covers it starts anywhere else too. Ordering all suffixes
of a large corpus would move each byte many times, so only anchors are ordered: in every string of
LENGTH bytes, the KEY-byte string with the least hash. Equal strings have the same anchor at the same
place, and a key that occurs once rules its strings out.

Anchors whose whole surroundings occur twice are settled by counting. The others lie where a repeated
passage begins, ends or was edited. Their suffixes are brought together by key and sorted the
deep-shallow way: multikey quicksort splits them to a shallow depth, and blind tries order the groups
that still agree there. The common prefixes of neighbours, with the bytes before each anchor, tell
exactly which strings occur again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltrend.sources.tables import stored

LENGTH, KEY = 200, 40
BEFORE = LENGTH - KEY  # bytes before an anchor that a string around it can reach
SHALLOW = 8 * 8  # bytes that multikey quicksort looks at
HELD = 50_000  # distinct surroundings of one key that a task sorts at once (18 MB)
HOT_ROWS, HOT_VALUES = 10_000, 1_000  # rows from which a value is frequent, and how many such values are broadcast
BLOCK = 20_000  # suffixes after which a task sorts what it has gathered

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = _scrambled(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Hashes:
    """Hashes of any substrings of a text, from running sums of its bytes' values."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data) + 1
        if len(Hashes.powers) < n:
            Hashes.powers, Hashes.inverses = (np.cumprod(np.append(np.uint64(1), np.full(n, b, np.uint64)), dtype=np.uint64) for b in (BASE, INVERSE))
        values = BYTE_VALUES[np.frombuffer(data, np.uint8)] * self.powers[: n - 1]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _scrambled((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def windows(self, size: int) -> np.ndarray:
        return _scrambled((self.sums[size:] - self.sums[:-size]) * self.inverses[: len(self.sums) - size])


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over all runs of ``width`` values."""
    step = 1
    while step * 2 <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values if step == width else pick(values[: len(values) - (width - step)], values[width - step :])


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, hashes of their keys and of their whole surroundings."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = Hashes(data)
    keys = hashes.windows(KEY)
    least = _sliding(np.minimum, keys, BEFORE + 1)
    edge = np.zeros(BEFORE, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate((edge, least, edge)), BEFORE + 1) == keys)
    starts, ends = np.maximum(at - BEFORE, 0), np.minimum(at + LENGTH, len(data))
    around = _scrambled(hashes.of(starts, ends) + ((at - starts) * 1024 + ends - at).astype(np.uint64))
    return at.astype(np.int32), keys[at].view(np.int64), around.view(np.int64)


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class BlindTrie:
    """Orders strings with long common prefixes, looking at branching bytes only.

    A node is ``[depth, {byte: child}]``, a leaf the list of equal strings' numbers. An insertion
    follows the branching bytes blindly to some leaf, compares the two strings once, and branches where
    they differ. A string's end counts as byte -1.
    """

    def __init__(self, texts: list[bytes]):
        self.texts, self.root = texts, None

    def byte(self, i: int, depth: int) -> int:
        return self.texts[i][depth] if depth < len(self.texts[i]) else -1

    def insert(self, i: int) -> None:
        if self.root is None:
            self.root = (None, [i])
            return
        node = self.root
        while node[0] is not None:
            node = node[1].get(self.byte(i, node[0])) or next(iter(node[1].values()))
        other = node[1][0]
        if self.texts[i] == self.texts[other]:
            node[1].append(i)
            return
        depth = common_prefix(self.texts[i], self.texts[other])
        above, node = None, self.root
        while node[0] is not None and node[0] < depth:
            above, node = node, node[1][self.byte(i, node[0])]
        if node[0] == depth:
            node[1][self.byte(i, depth)] = (None, [i])
            return
        split = (depth, {self.byte(other, depth): node, self.byte(i, depth): (None, [i])})
        if above is None:
            self.root = split
        else:
            above[1][self.byte(i, above[0])] = split

    def ordered(self) -> Iterator[tuple[int, int]]:
        """Each string's number in order, with the length it shares with the one before it."""
        stack, shared = [(self.root, 0)], 0
        while stack:
            node, shared = stack.pop()
            if node[0] is None:
                for i in node[1]:
                    yield i, shared
                    shared = len(self.texts[i])
            else:
                children = [node[1][b] for b in sorted(node[1])]
                stack += [(c, node[0]) for c in reversed(children[1:])] + [(children[0], shared)]


def deep_shallow(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``texts`` and the length each shares with the one before it (0 for the first).

    Multikey quicksort, eight bytes at a time, splits them around a pivot into lesser, equal and
    greater ones until they differ or agree on SHALLOW bytes; blind tries order what is left.
    """
    heads = np.frombuffer(b"".join(t[:SHALLOW].ljust(SHALLOW, b"\0") for t in texts), ">u8").reshape(len(texts), -1).astype(np.uint64)
    order, shared = [], []
    stack = [(np.arange(len(texts)), 0)]
    while stack:
        some, level = stack.pop()
        if len(some) > 8 and level < heads.shape[1]:
            column = heads[some, level]
            pivot = column[len(column) // 2]
            parts = [(some[column < pivot], level), (some[column == pivot], level + 1), (some[column > pivot], level)]
            stack += [p for p in reversed(parts) if len(p[0])]
            continue
        trie = BlindTrie(texts)
        for i in some.tolist():
            trie.insert(i)
        for n, (i, common) in enumerate(trie.ordered()):
            shared.append(common if n else common_prefix(texts[order[-1]], texts[i]) if order else 0)
            order.append(i)
    return np.array(order, np.int64), np.array(shared, np.int64)


def repeated_starts(lefts: list[bytes], rights: list[bytes], copies: np.ndarray) -> np.ndarray:
    """Which strings around anchors occur again: (anchors, BEFORE + 1), by bytes before the anchor.

    ``lefts`` are the bytes before each anchor, nearest first; ``rights`` start at it. Anchors with
    ``copies`` over one occur again by themselves.
    """
    order, shared = deep_shallow(rights)
    n = len(order)
    left = np.frombuffer(b"".join(lefts[i].ljust(BEFORE, b"\0") for i in order), np.uint8).reshape(n, BEFORE)
    before, after = np.array([len(lefts[i]) for i in order]), np.array([len(rights[i]) for i in order])
    weight = copies[order]
    past, out = np.zeros(n, np.uint64), np.zeros((n, BEFORE + 1), bool)
    for r in range(BEFORE + 1):
        if r:
            past = _scrambled(past * np.uint64(BASE) + BYTE_VALUES[left[:, r - 1]])
        run = np.cumsum(shared < LENGTH - r).astype(np.uint64)  # neighbours that agree to the string's end
        fits = np.flatnonzero((before >= r) & (after >= LENGTH - r))
        _, group = np.unique(past[fits] ^ _scrambled(run[fits]), return_inverse=True)
        out[fits, r] = np.bincount(group, weight[fits])[group] > 1 if len(fits) else False
    result = np.empty_like(out)
    result[order] = out
    return result


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true values in each row: row, first and last column."""
    change = np.diff(np.pad(flags.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, first = np.nonzero(change == 1)
    return row, first, np.nonzero(change == -1)[1] - 1


SURROUNDED = "key long, text_key binary, place int, copies long, before binary, after binary"
COVERED = "text_key binary, first int, last int"


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes around the anchors listed with each text, once for equal texts of a batch."""
    for batch in batches:
        rows, seen = [], set()
        for key, text, wanted in zip(batch["text_key"], batch["_bytes"], batch["wanted"], strict=True):
            if key not in seen:
                seen.add(key)
                k, data = key.as_py(), text.as_py()
                rows += [(w["key"], k, w["place"], w["copies"], data[max(0, w["place"] - BEFORE) : w["place"]][::-1], data[w["place"] : w["place"] + LENGTH]) for w in wanted.as_py()]
        types = [pa.int64(), pa.binary(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["key", "text_key", "place", "copies", "before", "after"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered bytes of anchors that arrive in the order of their keys, whole keys at a time."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        _, texts, places, copies, lefts, rights = zip(*rows, strict=True)
        row, first, last = _spans(repeated_starts(lefts, rights, np.array(copies)))
        place = np.array(places)[row]
        return pa.RecordBatch.from_arrays([pa.array([texts[i] for i in row], pa.binary()), pa.array((place - last).astype(np.int32)), pa.array((place - first + LENGTH).astype(np.int32))], ["text_key", "first", "last"])

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and row[:3] == held[-1][:3]:
                continue  # the same anchor, sent by an equal text
            if len(held) >= BLOCK and row[0] != held[-1][0]:
                yield solve(held)
                held = []
            held.append(row)
    if held:
        yield solve(held)


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each string around each anchor, for keys with very many surroundings."""
    for batch in batches:
        for text, place, copies, before, after in zip(*(batch[c].to_pylist() for c in ("text_key", "place", "copies", "before", "after")), strict=True):
            found = Hashes(before[::-1] + after).windows(LENGTH).view(np.int64)
            n = len(found)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([text] * n, pa.binary()), pa.array(np.arange(n, dtype=np.int32) + place - len(before)), pa.array([copies] * n, pa.int64())], ["hash", "text_key", "first", "copies"])


def _of_repeated(rows: DataFrame, by: list[str], counts: DataFrame) -> DataFrame:
    """The ``rows`` whose ``by`` values ``counts`` lists, without bringing the rows of a frequent value together.

    ``counts`` has the ``by`` columns and ``n``, how many rows each has. The most frequent values, HOT_VALUES at
    most, are broadcast and their rows stay where they are; only the others are joined by a shuffle.
    """
    hot = counts.where(F.col("n") >= HOT_ROWS).orderBy(F.desc("n")).limit(HOT_VALUES).select(*by, F.lit(True).alias("_hot"))
    marked = rows.join(F.broadcast(hot), by, "left")
    there = marked.where("_hot").drop("_hot")
    return there.unionByName(marked.where("_hot IS NULL").drop("_hot").join(counts.select(*by), by, "left_semi"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(text_key, first, last): byte ranges [first, last) of repeated strings, overlaps not merged.

    ``texts`` has ``text_key`` (a digest) and ``_bytes``, a row per document.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(t.as_py()) for t in batch["_bytes"]]
            offsets = pa.array(np.concatenate(([0], np.cumsum([len(f[0]) for f in found]))).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([f[i] for f in found]))) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch["text_key"], *lists], ["text_key", "places", "keys", "arounds"])

    listed = stored(texts.select("text_key", "_bytes").mapInArrow(find, "text_key binary, places array<int>, keys array<long>, arounds array<long>").withColumn("row", F.monotonically_increasing_id()), "anchors")
    every = listed.select("row", F.explode(F.arrays_zip("places", "keys", "arounds")).alias("a")).select("row", F.col("a.places").alias("place"), F.col("a.keys").alias("key"), F.col("a.arounds").alias("around"))
    often = every.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    kept = stored(_of_repeated(every, ["key"], often), "repeated-anchors")

    kinds = kept.groupBy("key", "around").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "place")).alias("at"))
    per_key = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"))
    names = listed.select("row", "text_key")
    full = _of_repeated(kept, ["key", "around"], kinds.where("copies > 1").withColumnRenamed("copies", "n")).groupBy("row").agg(F.collect_list("place").alias("places"))
    settled = full.join(names, "row").select("text_key", F.explode("places").alias("place")).select("text_key", F.greatest(F.col("place") - BEFORE, F.lit(0)).alias("first"), (F.col("place") + LENGTH).alias("last"))

    open_kinds = kinds.join(per_key.where("kinds > 1"), "key").select(F.col("at.row").alias("row"), F.struct("key", "at.place", "copies", "kinds").alias("w"))
    wanted = open_kinds.groupBy("row").agg(F.collect_list("w").alias("wanted")).join(names, "row").select("text_key", "wanted")
    crowded = F.filter("wanted", lambda w: w["kinds"] > HELD)
    around = texts.join(wanted, "text_key")
    few = around.withColumn("wanted", F.filter("wanted", lambda w: w["kinds"] <= HELD)).mapInArrow(_cut_surroundings, SURROUNDED)
    sorted_out = few.repartition("key").sortWithinPartitions("key", "text_key", "place").mapInArrow(_settle, COVERED)

    many = around.withColumn("wanted", crowded).where(F.size("wanted") > 0).mapInArrow(_cut_surroundings, SURROUNDED)
    single = many.mapInArrow(_window_hashes, "hash long, text_key binary, first int, copies long").dropDuplicates(["text_key", "first"])
    again = single.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1").select("hash")
    counted = single.join(again, "hash", "left_semi").select("text_key", "first", (F.col("first") + LENGTH).alias("last"))
    return settled.unionByName(sorted_out).unionByName(counted)


def without_repeats(docs: DataFrame, text: str = "text", keep: list[str] | None = None, as_text: bool = False) -> DataFrame:
    """The ``keep`` columns (default: all but the text), ``kept`` (the bytes left), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (runs removed).

    Strings are judged on the input, all copies of a repeated passage go, and none spans two
    documents. Null and empty texts stay empty. Cuts may fall inside a character, hence bytes; with
    ``as_text`` what is left comes as a string without such broken characters.
    """
    own = ("kept", "n_bytes", "n_removed", "n_spans")
    keep = [c for c in (keep if keep is not None else [c for c in docs.columns if c != text]) if c not in own]
    texts = docs.select(F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_bytes"), *keep).withColumn("text_key", F.coalesce(F.unhex(F.md5("_bytes")), F.lit(b"")))  # never null, so both joins share one shuffle of the texts
    merged = repeated_spans(texts).groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, spans in zip(batch["_bytes"], batch["spans"], strict=True):
                data, left, end, removed, runs = data.as_py(), [], 0, 0, 0
                for first, last in sorted((s["first"], min(s["last"], len(data))) for s in spans.as_py() or ()):
                    runs += first > end or not runs
                    if first > end:
                        left.append(data[end:first])
                    removed += max(0, last - max(first, end))
                    end = max(end, last)
                kept = b"".join([*left, data[end:]])
                out.append((kept.decode("utf-8", "ignore") if as_text else kept, len(data), removed, runs))
            types = [pa.string() if as_text else pa.binary(), *[pa.int64()] * 3]
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 4, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *columns], [*keep, *own])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    return texts.join(merged, "text_key", "left").mapInArrow(cut, ", ".join([*fields, f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long"]))
