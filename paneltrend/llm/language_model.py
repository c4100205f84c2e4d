"""Language-model scores of whole texts by deleted interpolation.

The model mixes two estimates of the next token: how often it followed the word before it, and how
often it occurs at all. Contexts are put in buckets by their frequency. Each bucket has its own mixing
weight, learned by expectation-maximisation on counts from which the judged token itself was deleted.

Word counts of the VOCABULARY most frequent words go to every task, a table of fixed size that saves
work but changes no score. Pairs of such words are dealt to partitions by a hash and counted there. Any
other word is rare: all its occurrences go to one partition, with the words around them, so its count
and its pairs are known there. Of two rare words in a row, each partition knows one; what they know
meets when the shares of a batch of texts are added up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneltrend.sources.tables import materialize, stored

VOCABULARY = 1 << 18  # words with their counts in every task (4 MB)
TOKENS = 3_000_000  # tokens that a partition counts
ALPHA = 0.1  # added to every word's count
BUCKETS = 64  # a context seen n times is in bucket log2(n) + 1, one never seen in bucket 0
RATIOS = 512  # classes of how much likelier one estimate makes a token than the other
END, START = b"\n", b"\t"  # no word holds these characters
CODE = 5  # bytes of a word pair: two numbers of 20 bits


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) >> 1


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then an end token."""
    return [*(text or b"").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): how often each token, named by its hash, occurs in ``_bytes``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(np.fromiter(map(word_hash, seen), np.int64, len(seen))), pa.array(np.fromiter(seen.values(), np.int64, len(seen)))], ["word", "n"])

        for batch in batches:
            for text in batch["_bytes"]:
                seen.update(tokens(text.as_py()))
                if len(seen) > 2 * VOCABULARY:
                    yield rows()
                    seen.clear()
        yield rows()

    return texts.select("_bytes").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """The frequent words' counts, and what follows from all counts: total, distinct tokens, texts."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int, texts: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], np.append(counts[order], [0, texts]).astype(np.int64)
        self.total, self.distinct, self.texts = total, distinct, texts

    def number(self, word: bytes) -> int:
        """A word's place in the table, -1 if it isn't there."""
        key = word_hash(word)
        at = int(np.searchsorted(self.words, key))
        return at if at < len(self.words) and self.words[at] == key else -1

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Smoothed probability of tokens with these counts."""
        return (counts + ALPHA) / (self.total + ALPHA * (self.distinct + 1))


def bucket(counts: np.ndarray) -> np.ndarray:
    """Buckets of contexts with these counts."""
    return np.log2(2 * np.maximum(counts, 0.5)).astype(np.int64)


def _packed(codes: np.ndarray) -> bytes:
    return codes.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :CODE].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // CODE, 8), np.uint8)
    wide[:, :CODE] = np.frombuffer(data, np.uint8).reshape(-1, CODE)
    return wide.view("<i8").ravel()


BATCH = 1000  # texts that are dealt, and have their shares added up, at once
DEALT = "part int, batch long, about binary, rows binary, trained binary, pairs binary, n_pairs binary, rare binary, before binary, after binary, next binary, n_rare binary"
COUNTED = [f.split()[0] for f in DEALT.split(", ") if "about" not in f]
SHARES = "part int, batch long, about binary, rows binary, score binary, base binary, known binary, asked binary, told binary"
# Of a rare word after a rare one: its place among the batch's rare words, and what either partition knows.
ASKED = np.dtype([("at", "<i4"), ("row", "<i4"), ("pair", "<f8"), ("rest", "<f8")])
TOLD = np.dtype([("at", "<i4"), ("share", "<f8")])
TEXTS = "text_key binary, n_tokens long, n_known long, base_score double, score double"


def deal(texts: DataFrame, words, parts: int) -> DataFrame:
    """Each batch's texts, cut into a row per partition: word pairs and rare words in text order.

    ``before`` and ``after`` a rare word stand the numbers of its neighbours. A rare neighbour has none:
    ``before`` is then -1 - the word's own place among the batch's rare words, ``after`` -2 - the place of
    the next word, whose hash is in ``next``. After a text's last token is -1.
    One more row per batch carries the measures of the texts themselves, in ``about`` as Arrow data.
    Batches are numbered by task and order, so a task that runs again gives the same numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = words.value, {}
        start, name = len(table.words) + 1, TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in (whole.slice(i, BATCH) for i in range(0, len(whole), BATCH)):
                name += 1
                if len(known) > 2 * VOCABULARY:
                    known = {}
                split = [tokens(t.as_py()) for t in batch["_bytes"]]
                for word in set().union(*split) - known.keys():
                    known[word] = table.number(word)
                sizes = np.fromiter(map(len, split), np.int64, len(split))
                owner = np.repeat(np.arange(len(split)), sizes)
                number = np.fromiter((known[w] for s in split for w in s), np.int64, int(sizes.sum()))
                before = np.append(start, number[:-1])
                before[np.cumsum(sizes) - sizes] = start
                frequent = number >= 0
                base = np.bincount(owner[frequent], np.log10(table.share(table.counts[number[frequent]])), len(split)).astype(float)
                about = pa.RecordBatch.from_arrays([batch["text_key"], pa.array(sizes), pa.array(np.bincount(owner[frequent], minlength=len(split))), pa.array(base)], ["text_key", "n_tokens", "n_known", "base"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, about.schema) as stream:
                    stream.write_batch(about)

                paired = frequent & (before >= 0)
                codes = before[paired] << 20 | number[paired]
                part = _part(codes, parts)
                order = np.argsort(part, kind="stable")
                pair_parts, pair_codes, pair_owner = part[order], codes[order], owner[paired][order]
                flat = np.flatnonzero(~frequent)
                hashes = np.fromiter((word_hash(w) for s in split for w in s if known[w] < 0), np.int64, len(flat))
                place = np.cumsum(~frequent) - 1
                after = np.append(np.where(frequent, number, -2 - place)[1:], -1)
                after[np.cumsum(sizes) - 1] = -1
                part = _part(hashes, parts)
                order = np.argsort(part, kind="stable")
                rare_parts, rare, rare_owner = part[order], hashes[order], owner[flat][order]
                before, after = (v[flat][order].astype(np.int32) for v in (np.where(before >= 0, before, -1 - place), after))
                following = np.append(hashes, 0)[np.maximum(-2 - after, -1)]
                trained = batch["trained"].to_numpy(zero_copy_only=False)
                out = [(name % parts, name, sink.getvalue().to_pybytes(), *[b""] * 9)]
                pair_cut, rare_cut = (np.searchsorted(p, np.arange(parts + 1)) for p in (pair_parts, rare_parts))
                for p in range(parts):
                    a, b, c, d = pair_cut[p], pair_cut[p + 1], rare_cut[p], rare_cut[p + 1]
                    if a == b and c == d:
                        continue
                    n_pairs, n_rare = np.bincount(pair_owner[a:b], minlength=len(split)), np.bincount(rare_owner[c:d], minlength=len(split))
                    at = np.flatnonzero(n_pairs + n_rare)
                    out.append((p, name, None, at.astype(np.int32).tobytes(), trained[at].tobytes(), _packed(pair_codes[a:b]), n_pairs[at].astype(np.int32).tobytes(), rare[c:d].tobytes(), before[c:d].tobytes(), after[c:d].tobytes(), following[c:d][after[c:d] < -1].tobytes(), n_rare[at].astype(np.int32).tobytes()))
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int64(), *[pa.binary()] * 10], strict=True)], [f.split()[0] for f in DEALT.split(", ")])

    return texts.mapInArrow(run, DEALT)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


class Part:
    """One partition's tokens with the counts, in the training texts, that judge them.

    ``names`` are the part and batch of each row dealt to it, ``cuts`` where each begins in ``rows``.
    ``row``, ``trained``, ``context``, ``pair`` and ``word`` describe the tokens whose counts are all known
    here; ``asked_`` those after a rare word that are rare themselves, whose own count is not.
    """

    def __init__(self, batches: Iterator[pa.RecordBatch], table: Words):
        columns: dict[str, list] = {c: [] for c in COUNTED}
        for batch in batches:
            for c in COUNTED:
                columns[c] += batch[c].to_pylist()
        self.names = columns["part"], columns["batch"]
        self.cuts = np.cumsum([0, *(len(r) // 4 for r in columns["rows"])])
        read = lambda c, kind: np.frombuffer(b"".join(columns.pop(c)), kind)
        rows, trained = read("rows", np.int32), read("trained", np.bool_)
        n_pairs, n_rare = read("n_pairs", np.int32), read("n_rare", np.int32)
        self.rows, self.table = rows, table
        pair_row, self.rare_row = (np.repeat(np.arange(len(rows)), n) for n in (n_pairs, n_rare))
        codes = _unpacked(b"".join(columns.pop("pairs")))
        rare, before, after, following = read("rare", np.int64), read("before", np.int32), read("after", np.int32), read("next", np.int64)
        group = np.unique(rare, return_inverse=True)[1]
        self.rare_count = self._counts(group, trained[self.rare_row])

        led, leads, asks = (np.flatnonzero(v) for v in (before >= 0, after >= 0, after < -1))
        second = after.astype(np.int64)
        second[asks] = (1 << 20) + np.unique(following, return_inverse=True)[1]
        follows = np.flatnonzero(after != -1)
        pairs = group << 32 | second
        pair = np.zeros(len(rare), np.int64)
        pair[follows] = self._counts(pairs[follows], trained[self.rare_row[follows]])
        self.row = np.concatenate((pair_row, self.rare_row[led], self.rare_row[leads]))
        self.trained = trained[self.row]
        self.context = np.concatenate((table.counts[codes >> 20], table.counts[before[led]], self.rare_count[leads]))
        self.pair = np.concatenate((self._counts(codes, trained[pair_row]), self._counts(group[led] << 32 | before[led], trained[self.rare_row[led]]), pair[leads]))
        self.word = np.concatenate((table.counts[codes & ((1 << 20) - 1)], self.rare_count[led], table.counts[after[leads]]))

        self.asked_row, self.asked_at, self.asked_word, self.asked_key = self.rare_row[asks], -2 - after[asks], following, pairs[asks]
        self.asked_trained, self.asked_context, self.asked_pair = trained[self.asked_row], self.rare_count[asks], pair[asks]
        self.told = np.flatnonzero(before < 0)
        self.told_at = -1 - before[self.told]

    @staticmethod
    def _counts(keys: np.ndarray, trained: np.ndarray) -> np.ndarray:
        _, group = np.unique(keys, return_inverse=True)
        return np.bincount(group, trained)[group].astype(np.int64) if len(keys) else np.zeros(0, np.int64)


def ratio_classes(part: Part) -> np.ndarray:
    """Training tokens by context bucket and likelihood ratio of the two estimates, the token deleted.

    A pair of rare words that occurs once has ratio 0; others are left to ``asked_pairs``.
    """
    at = np.flatnonzero(part.trained)
    context = part.context[at]
    followed = (part.pair[at] - 1) / np.maximum(context - 1, 1)
    ratio = followed / part.table.share(part.word[at] - 1)
    kind = np.where(ratio > 0, np.clip(np.log2(np.maximum(ratio, 1e-30)) * 8 + RATIOS // 2, 1, RATIOS - 1), 0).astype(np.int64)
    once = part.asked_context[part.asked_trained & (part.asked_pair == 1)]
    return np.bincount(np.concatenate((bucket(context) * RATIOS + kind, bucket(once) * RATIOS)), minlength=BUCKETS * RATIOS)


def asked_pairs(part: Part) -> list[np.ndarray]:
    """Repeated pairs of rare words: first class of the context's bucket, second word, pair estimate, occurrences."""
    at = np.flatnonzero(part.asked_trained & (part.asked_pair > 1))
    at = at[np.unique(part.asked_key[at], return_index=True)[1]]
    context, pair = part.asked_context[at], part.asked_pair[at]
    return [bucket(context) * RATIOS, part.asked_word[at], (pair - 1) / np.maximum(context - 1, 1), pair]


def mixing_weights(classes: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weight of the pair estimate in each bucket, by expectation-maximisation over the classes."""
    counts = classes.reshape(BUCKETS, RATIOS).astype(float)
    ratio = np.append(0.0, 2 ** ((np.arange(1, RATIOS) + 0.5 - RATIOS // 2) / 8))
    weights = np.full((BUCKETS, 1), 0.5)
    for _ in range(rounds):
        share = weights * ratio / (weights * ratio + 1 - weights)
        weights = np.clip((counts * share).sum(1, keepdims=True) / np.maximum(counts.sum(1, keepdims=True), 1), 0, 0.999)
    return weights.ravel()


def added_up(shares: pa.Table) -> pa.Table:
    """Measures and scores of one batch's texts, from the shares that the partitions found."""
    shares = shares.sort_by("part")  # so that sums come out alike in every run
    about = next(a for a in shares["about"].to_pylist() if a is not None)
    texts = pa.ipc.open_stream(about).read_all()
    read = lambda c, kind: np.frombuffer(b"".join(v for v in shares[c].to_pylist() if v), kind)
    rows = read("rows", np.int32)
    score, base, known = (0.0 + np.bincount(rows, read(c, np.float64), len(texts)) for c in ("score", "base", "known"))
    asked, told = (np.sort(read(c, kind), order="at") for c, kind in (("asked", ASKED), ("told", TOLD)))
    score += np.bincount(asked["row"], np.log10(asked["pair"] + asked["rest"] * told["share"]), len(texts))
    columns = [texts["text_key"], texts["n_tokens"], pa.array(texts["n_known"].to_numpy() + known.astype(np.int64)), pa.array(texts["base"].to_numpy() + base), pa.array(score)]
    return pa.table(columns, [f.split()[0] for f in TEXTS.split(", ")])


def frequent_words(counts: DataFrame, limit: int) -> pd.DataFrame:
    """The ``limit`` most frequent words or slightly fewer, the most frequent first.

    Only the words chosen reach the driver: the number of words of each frequency class tells where to
    cut, and of the class that doesn't fit whole, words are taken by their hash.
    """
    kind = F.floor(F.log2("n") * 16)
    chosen, room = F.lit(False), limit
    for k, size in counts.groupBy(kind.alias("k")).count().orderBy(F.desc("k")).collect():  # some hundred classes
        if size > room:
            chosen |= (kind == k) & (F.col("word") < int(0.98 * room / size * 2**63))
            break
        chosen, room = kind >= k, room - size
    return counts.where(chosen).toPandas().sort_values(["n", "word"], ascending=[False, True])


def score_texts(docs: DataFrame, trained: Column, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all) with each whole text's scores under a model of the rows where ``trained``.

    Adds n_tokens, n_known (tokens that occur in the training texts), train_tokens, base_score (log10
    probability by smoothed word shares) and score (by the mixed model). A null or empty text is its
    end token alone. Equal texts score alike; without training texts the score is that of unseen words.
    Read ``docs`` from a table, so that a lost task finds its rows in the same order when it runs again.
    """
    own = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in own]
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    keyed = docs.select(body.alias("_bytes"), F.unhex(F.md5(body)).alias("text_key"), F.coalesce(trained, F.lit(False)).alias("trained"), F.struct(F.lit(None).alias("_none"), *keep).alias("_kept"))
    counts = stored(word_counts(keyed.where("trained")), "word-counts")
    total, distinct, texts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.coalesce(F.max(F.when(F.col("word") == word_hash(END), F.col("n"))), F.lit(0))).first()
    top = frequent_words(counts, VOCABULARY - 2)
    words = docs.sparkSession.sparkContext.broadcast(Words(top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64), total, distinct, texts))

    parts = max(1, math.ceil(total / TOKENS))
    dealt = materialize(deal(keyed.select("_bytes", "text_key", "trained"), words, parts).repartitionById(parts, "part"))

    def classes(batches):
        part = Part(batches, words.value)
        found = ratio_classes(part)
        at = np.flatnonzero(found)
        names = ["k", "word", "followed", "n"]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.nulls(len(at), pa.int64()), pa.nulls(len(at), pa.float64()), pa.array(found[at])], names)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in asked_pairs(part)], names)

    histogram = np.zeros(BUCKETS * RATIOS, np.int64)
    counted = dealt.where("about IS NULL").select(*COUNTED)
    found = counted.mapInArrow(classes, "k long, word long, followed double, n long").groupBy("k", "word", "followed").agg(F.sum("n").alias("n"))
    found = found.join(counts.select("word", F.col("n").alias("count")), "word", "left")
    ratio = F.col("followed") * (total + ALPHA * (distinct + 1)) / (F.col("count") - 1 + ALPHA)
    kind = F.greatest(F.lit(1), F.least(F.lit(RATIOS - 1), F.floor(F.log2(ratio) * 8 + RATIOS // 2)))
    for k, n in found.groupBy((F.col("k") + F.when(F.col("word").isNull(), 0).otherwise(kind)).alias("k")).agg(F.sum("n")).collect():
        histogram[k] = n
    weights = mixing_weights(histogram)

    def scored(batches):
        part = Part(batches, words.value)
        table = part.table
        weigh = lambda context: np.where(context > 0, weights[bucket(context)], 0.0)
        weight = weigh(part.context)
        chance = weight * part.pair / np.maximum(part.context, 1) + (1 - weight) * table.share(part.word)
        n = len(part.rows)
        base = np.log10(table.share(part.rare_count))
        score = 0.0 + np.bincount(part.row, np.log10(chance), n)
        values = [score, *(0.0 + np.bincount(part.rare_row, v, n) for v in (base, part.rare_count > 0))]
        asked, told = np.zeros(len(part.asked_at), ASKED), np.zeros(len(part.told), TOLD)
        weight = weigh(part.asked_context)
        asked["at"], asked["row"], asked["pair"], asked["rest"] = part.asked_at, part.rows[part.asked_row], weight * part.asked_pair / np.maximum(part.asked_context, 1), 1 - weight
        told["at"], told["share"] = part.told_at, table.share(part.rare_count[part.told])
        packed = [[v[a:b].tobytes() for a, b in zip(part.cuts[:-1], part.cuts[1:], strict=True)] for v in (part.rows, *values)]
        for v, row in ((asked, part.asked_row), (told, part.rare_row[part.told])):
            cuts = np.searchsorted(row, part.cuts)
            packed.append([v[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        names = [pa.array(v, t) for v, t in zip(part.names, (pa.int32(), pa.int64()), strict=True)]
        yield pa.RecordBatch.from_arrays([*names, pa.nulls(len(part.cuts) - 1, pa.binary()), *(pa.array(p, pa.binary()) for p in packed)], [f.split()[0] for f in SHARES.split(", ")])

    nothing = [F.lit(None).cast("binary").alias(c) for c in ("rows", "score", "base", "known", "asked", "told")]
    shares = counted.mapInArrow(scored, SHARES).unionByName(dealt.where("about IS NOT NULL").select("part", "batch", "about", *nothing))
    sums = shares.groupBy("batch").applyInArrow(added_up, TEXTS)
    by_text = sums.groupBy("text_key").agg(*[F.first(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    return keyed.select("text_key", "_kept").join(by_text, "text_key").select(*[F.col("_kept")[c].alias(c) for c in keep], "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
