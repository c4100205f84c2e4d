"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A batch's distinct words are encoded together. An index maps every mergeable pair to all positions
where it occurs. The pair of lowest rank that still occurs is merged at all its positions at once,
and the lists of the pairs beside them are updated, until no listed pair is left.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 1000  # texts handed back at once
KNOWN = 1_000_000  # words remembered between batches of a task


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes words by a BPE vocabulary with word ends, as stored in a tokenizer's JSON file.

    ``spec`` is the file's text. It must hold lower-casing byte-level BPE with an end-of-word mark,
    each merge ranked after those that make its parts.
    """

    def __init__(self, spec: str):
        spec = json.loads(spec)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], np.int64)
        self.final = np.array([vocab[c + end] for c in chars], np.int64)
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, i in chain(vocab.items(), self.special.items()):
            self.tokens[i] = text
        self.base = len(self.tokens)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.pairs = [(vocab[a], vocab[b]) for a, b in merges]
        self.made = [vocab[a + b] for a, b in merges]
        keys = np.array([a * self.base + b for a, b in self.pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def words(self, text: str) -> list[str]:
        """The pieces of a text that are encoded one by one; special tokens written in it stay whole."""
        if "<|" in text:
            parts = self.special_split.split(text)
            if len(parts) > 1:
                return list(chain.from_iterable([p] if p in self.special else self.words(p) for p in parts))
        if not text.isascii():
            # Letters are lower-cased one by one, so a final sigma gets no form of its own.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        return self.pattern.findall(text.lower())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, -1 where the pair isn't merged."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in turn, and each word's number of tokens."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(sizes) - 1
        token = self.inner[data]
        token[ends] = self.final[data[ends]]
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        after[ends], before[ends - sizes + 1] = -1, -1

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            rank = self.ranks(token[positions], token[after[positions]])
            positions, rank = positions[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            positions, rank = positions[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, some in zip(rank[cuts].tolist(), np.split(positions, cuts[1:]), strict=True) if len(cuts) else ():
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(some)

        add(np.flatnonzero(after >= 0))
        while active:
            r = heapq.heappop(active)
            lists = index.pop(r)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            a, b = self.pairs[r]
            at = at[(token[at] == a) & (after[at] >= 0)]
            at = at[token[after[at]] == b]
            if a == b and len(at) > 1:  # of overlapping pairs, every second one from the left
                free, chosen = -1, []
                for p, q in zip(at.tolist(), after[at].tolist(), strict=True):
                    if p != free:
                        chosen.append(p)
                        free = q
                at = np.array(chosen)
            if not len(at):
                continue
            gone = after[at]
            then = after[gone]
            token[at], token[gone], after[at] = self.made[r], -1, then
            before[then[then >= 0]] = at[then >= 0]
            prior = before[at]
            add(np.unique(np.concatenate([at[then >= 0], prior[prior >= 0]])))
        left = token >= 0
        return token[left], np.add.reduceat(left.astype(np.int64), ends - sizes + 1) if len(raw) else sizes


def encode_and_decode(docs: DataFrame, text: str = "text", vocabulary: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all), ``ids`` (token ids of the whole text) and ``decoded``.

    ``vocabulary`` is the tokenizer's JSON file; by default ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names. ``decoded`` is made from the ids: this kind of vocabulary has no decoder, so
    its tokens are joined by spaces. A null or empty text has no ids and decodes to the empty string.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    spec = docs.sparkSession.sparkContext.broadcast(path.read_text(encoding="utf-8"))  # one vocabulary file
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(spec.value)
        names = pa.array(encoder.tokens)
        known: dict[str, int] = {}
        for whole in batches:
            for batch in (whole.slice(i, ROWS * 10) for i in range(0, len(whole), ROWS * 10)):
                if not known or len(known) > KNOWN:
                    known = {s: i for i, s in enumerate(encoder.special)}
                    tokens = [np.array([*encoder.special.values()], np.int32)]
                    counts = [np.ones(len(known), np.int64)]
                split, fresh = [], {}
                for value in batch.column(0):
                    words = encoder.words(value.as_py() or "")
                    for w in words:
                        if w not in known:
                            fresh[w] = known[w] = len(known)
                    split.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
                if fresh:
                    got, sizes = encoder.encode_words([*fresh])
                    tokens, counts = [np.concatenate([*tokens, got.astype(np.int32)])], [np.concatenate([*counts, sizes])]
                starts = np.cumsum(counts[0]) - counts[0]
                for i in range(0, len(batch), ROWS):
                    some = split[i : i + ROWS]
                    words = np.concatenate(some)
                    sizes = counts[0][words]
                    first = np.cumsum(sizes) - sizes
                    ids = tokens[0][np.repeat(starts[words] - first, sizes) + np.arange(int(sizes.sum()))]
                    until = np.append(first, len(ids))[[0, *accumulate(map(len, some))]]
                    offsets = pa.array(until.astype(np.int32))
                    listed = pa.ListArray.from_arrays(offsets, pa.array(ids))
                    decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, names.take(pa.array(ids))), " ")
                    yield pa.RecordBatch.from_arrays([*batch.slice(i, ROWS).columns[1:], listed, decoded], [*keep, "ids", "decoded"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    return docs.select(F.col(text).alias("_text"), *keep).mapInArrow(run, ", ".join([*fields, "ids array<int>", "decoded string"]))
