"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Finding close fingerprints follows the generalised pigeonhole principle. The 64 bits are dealt to
parts, correlated bits together: four of 16, or three wider ones when there are so many fingerprints
that too many would share 16 bits. If two fingerprints differ in at most ``d`` bits, then for any
thresholds ti of at least -1 with sum(ti + 1) = d + 1, they differ in at most ti bits in some part i. Each fingerprint picks its own thresholds: dynamic programming over the parts finds
those with the fewest candidates, estimated from the counts of all part values. It then probes the
index within these thresholds, and the join verifies the whole distance.

Large groups of close fingerprints share all their part values, so any probe would pair everybody
with everybody. Such fingerprints are linked through common neighbours instead: two fingerprints
differ in at most two bits exactly when one value lies within one bit of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltrend.llm.components import connected_components
from paneltrend.sources.tables import materialize, stored

MANY = 1_000_000  # fingerprints above which the parts are wider
DENSE = 256  # candidates and probes above which a fingerprint is linked through common neighbours
CHUNK = 1 << 15  # shingles hashed, or counts handed on, at once
BLOCK = 1 << 12  # part values whose counts are packed into one row


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text: words between ASCII white space, A-Z lower-cased, shingles hashed by XXH64.

    A bit is set if it is set in over half the shingles' hashes. Fewer words than ``shingle`` make
    one shingle; no words give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    spans = list(zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True))
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(spans), CHUNK):
        hashes = np.array([digest(joined[i:j], 42) for i, j in spans[at : at + CHUNK]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.int32)
    chosen = np.packbits(2 * counts > len(spans), bitorder="little")
    return int(chosen.view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str, shingle: int, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and ``fp``, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(0)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(prints), *batch.columns[1:]], ["fp", *keep])

    rows = docs.select(F.col(text).cast("binary").alias("_text"), *keep)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    return rows.mapInArrow(run, ", ".join(["fp long", *fields]))


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def part_widths(count: int) -> list[int]:
    """Bits of each part for ``count`` fingerprints.

    Evenly spread, a probe of 16 bits finds count / 2**16 candidates, one of 21 bits count / 2**21.
    """
    return [22, 21, 21] if count > MANY else [16] * 4


def correlated_parts(prints: DataFrame) -> list[list[int]]:
    """The 64 bit numbers in the parts that suit the number of ``prints``, bits that tend to be set together in one part."""

    def pairs(batches):
        total, n = np.zeros((64, 64)), 0
        for b in batches:
            x = _bits(b.column(0).to_numpy()).astype(np.float32)
            total, n = total + x.T @ x, n + len(x)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(4097)), pa.array(np.append(total.ravel(), n).astype(np.int64))], ["k", "n"])

    got = prints.select("fp").mapInArrow(pairs, "k long, n long").groupBy("k").agg(F.sum("n")).collect()
    flat = np.zeros(4097)
    for k, n in got:
        flat[k] = n
    n = max(flat[4096], 1)
    both = flat[:4096].reshape(64, 64) / n
    mean = both.diagonal()
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    link = np.abs(both - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(link, 0)
    left, parts = list(range(64)), []
    for width in part_widths(n):
        part = [max(left, key=lambda b: link[b, left].sum())]
        left.remove(part[0])
        while len(part) < width:
            part.append(max(left, key=lambda b: link[b, part].sum()))
            left.remove(part[-1])
        parts.append(part)
    return parts


def part_values(prints: np.ndarray, parts: list[list[int]]) -> np.ndarray:
    """Each fingerprint's value in each part, as keys that also number the part: shape (parts, n)."""
    out, first = np.empty((len(parts), len(prints)), np.int64), 0
    for i, part in enumerate(parts):
        out[i] = first
        for k, bit in enumerate(part):
            out[i] += ((prints >> bit) & 1) << k
        first += 1 << len(part)
    return out


def _flipped(keys: np.ndarray, mask: int, first: int) -> np.ndarray:
    """Keys of a part that starts at key ``first``, with the bits of ``mask`` flipped in their values."""
    return ((keys - first) ^ mask) + first


def value_counts(prints: DataFrame, parts: list[list[int]]) -> np.ndarray:
    """Number of ``prints`` with each value of each part, DENSE + 1 at most, as no fingerprint looks at more.

    The counts cover all fingerprints. They are added up in blocks over all tasks, so the driver gets two
    bytes for each value: 17 MB at most, as the parts' widths fix the number of values.
    """
    size = sum(1 << len(part) for part in parts)

    def count(batches):
        total = np.zeros(size, np.int64)
        for b in batches:
            seen, n = np.unique(part_values(b.column(0).to_numpy(), parts), return_counts=True)
            total[seen] += n
        seen = np.flatnonzero(total)
        for at in range(0, len(seen), CHUNK):
            some = seen[at : at + CHUNK]
            yield pa.RecordBatch.from_arrays([pa.array(some // BLOCK), pa.array(some), pa.array(total[some])], ["block", "k", "n"])

    def pack(batches):
        total = np.zeros(size, np.int64)
        for b in batches:
            np.add.at(total, b["k"].to_numpy(), b["n"].to_numpy())
        blocks = np.minimum(total, DENSE + 1).astype("<u2").reshape(-1, BLOCK)
        seen = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array([blocks[i].tobytes() for i in seen], pa.binary())], ["block", "counts"])

    got = prints.select("fp").mapInArrow(count, "block long, k long, n long").repartition("block").mapInArrow(pack, "block long, counts binary")
    counts = np.zeros((size // BLOCK, BLOCK), np.uint16)
    for block, packed in got.collect():
        counts[block] = np.frombuffer(packed, "<u2")
    return counts.ravel()


def counts_within(counts: np.ndarray, widths: list[int], max_bits: int) -> np.ndarray:
    """Fingerprints within 0..max_bits bits of every value of every part, DENSE + 1 at most: (max_bits + 1, values of all parts).

    Sums fit 16 bits: a value of 22 bits has 254 values within two bits, with DENSE + 1 fingerprints each at most.
    """
    within = np.zeros((max_bits + 1, len(counts)), np.uint16)
    within[0], first = counts, 0
    for width in widths:
        here = within[:, first : first + (1 << width)]
        for bit in range(width):
            pairs = [level.reshape(-1, 2, 1 << bit) for level in here]  # values that differ in this bit lie side by side
            for t in range(max_bits, 0, -1):
                pairs[t] += pairs[t - 1][:, ::-1]
        first += 1 << width
    for t in range(max_bits):
        within[t + 1] += within[t]
    return np.minimum(within, DENSE + 1, out=within)


def allocate(values: np.ndarray, within: np.ndarray, max_bits: int, widths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Thresholds of each part (-1: not probed) with the fewest candidates and probes, and that cost.

    Dynamic programming: after each part, the least cost of having given out b of the
    ``max_bits + 1`` units, a part with threshold t taking t + 1.
    """
    units, n = max_bits + 1, values.shape[1]
    best = np.full((units + 1, n), np.inf)
    best[0] = 0
    taken = np.zeros((len(values), units + 1, n), np.int8)
    for i, (value, width) in enumerate(zip(values, widths, strict=True)):
        probes = np.cumsum([1, width, width * (width - 1) // 2][:units])
        new = best.copy()
        for t in range(units):
            cost = within[t, value] + probes[t]
            for b in range(t + 1, units + 1):
                better = best[b - t - 1] + cost < new[b]
                new[b][better] = (best[b - t - 1] + cost)[better]
                taken[i, b][better] = t + 1
        best = new
    thresholds, left = np.empty((len(values), n), np.int8), np.full(n, units)
    for i in range(len(values) - 1, -1, -1):
        step = taken[i, left, np.arange(n)]
        thresholds[i], left = step - 1, left - step
    return thresholds, best[units]


def _masks(t: int, width: int) -> list[int]:
    """Part values to flip so as to differ in at most ``t`` bits."""
    ones = [1 << b for b in range(width)]
    return [0, *(ones if t else []), *([x | y for x in ones for y in ones if x < y] if t > 1 else [])]


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that join all pairs within ``max_bits`` bits.

    Pairs of large groups are joined through one member per common neighbour, not listed in full.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    parts = correlated_parts(prints)
    sent = prints.sparkSession.sparkContext.broadcast(value_counts(prints, parts))
    widths = [len(part) for part in parts]

    def dealt(batches):
        """Rows of three kinds: 0 index entry, 1 probe, 2 fingerprint in a large group."""
        within = counts_within(sent.value, widths, max_bits)
        for batch in batches:
            fp = batch.column(0).to_numpy()
            values = part_values(fp, parts)
            thresholds, cost = allocate(values, within, max_bits, widths)
            dense = cost > DENSE
            keys, owners, kinds = [np.zeros(int(dense.sum()), np.int64)], [fp[dense]], [2]
            for i, (value, width) in enumerate(zip(values, widths, strict=True)):
                first = sum(1 << w for w in widths[:i])
                listed = within[0, value] <= DENSE
                keys, owners, kinds = [*keys, value[listed]], [*owners, fp[listed]], [*kinds, 0]
                for t in range(max_bits + 1):
                    probing = (thresholds[i] >= t) & ~dense
                    for mask in _masks(t, width)[len(_masks(t - 1, width)) if t else 0 :]:
                        keys, owners, kinds = [*keys, _flipped(value[probing], mask, first)], [*owners, fp[probing]], [*kinds, 1]
            kind = np.repeat(np.array(kinds, np.int32), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(np.concatenate(keys)), pa.array(np.concatenate(owners))], ["kind", "key", "fp"])

    rows = materialize(prints.select("fp").mapInArrow(dealt, "kind int, key long, fp long"))
    index = rows.where("kind = 0").select("key", F.col("fp").alias("b"))
    probes = rows.where("kind = 1").select("key", F.col("fp").alias("a"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = probes.join(index, (probes["key"] == index["key"]) & (F.col("a") != F.col("b")) & (differing <= max_bits)).select("a", "b")

    near = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)])
    around = rows.where("kind = 2").select("fp", F.explode(near).alias("flip")).select(F.col("fp").bitwiseXOR(F.col("flip")).alias("key"), "fp")
    meeting = around.groupBy("key").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)  # 65 at most
    hub = F.array_min("fps") if max_bits == 2 else F.when(F.array_contains("fps", F.col("key")), F.col("key"))
    stars = meeting.select(hub.alias("a"), F.explode("fps").alias("b")).where("a <> b") if max_bits else found.limit(0)
    return found.unionByName(stars)


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2, keep: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` with its fingerprint and its group of near duplicates.

    Returns the ``keep`` columns (default: the id), ``fp`` (signed long), ``fingerprint`` (16 hex
    digits), ``component_id``, the least id reachable over links of at most ``max_bits`` bits, and
    ``is_first``, true for one row of each group: the first with that id. Texts
    without words, empty or null, have fingerprint zero and are linked like others. Rows with equal
    ids stay apart; a null id never names a group unless all its ids are null.
    """
    keep = [c for c in (keep or [doc_id]) if c not in ("fp", "fingerprint", "component_id", "is_first")]
    carried = list(dict.fromkeys([doc_id, *keep]))
    numbered = with_fingerprints(docs, text, shingle, carried).withColumn("_row", F.monotonically_increasing_id())
    rows = stored(numbered, "fingerprints")
    prints = materialize(rows.groupBy("fp").agg(F.min(F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), "_row")).alias("_least")))
    components = connected_components(close_pairs(prints, max_bits))
    grouped = prints.join(components.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    named = grouped.groupBy("component").agg(F.min("_least").alias("first"))
    by_print = grouped.join(named, "component").select("fp", "first")
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint")
    return rows.join(by_print, "fp").select(*keep, "fp", digits, F.col("first.id").alias("component_id"), (F.col("first._row") == F.col("_row")).alias("is_first"))
