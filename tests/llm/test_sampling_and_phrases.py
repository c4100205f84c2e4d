"""Phrase mining, resampling and byte-level encoding against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from paneltrend.llm import byte_bpe
from paneltrend.llm.collocations import collocations
from paneltrend.llm.resampling import LEAST_WORDS, resample


def _made_up_texts(seed: int, count: int) -> list[str | None]:
    rnd = random.Random(seed)
    words = ["new", "york", "city", "New", "the", "of", "Été", "été", "a\u0000b", "x1", "don't"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ", "\x1c", "-"]
    texts = ["".join(rnd.choice(words) + rnd.choice(gaps) for _ in range(rnd.randint(0, 80))) for _ in range(count)]
    return [None, "", " . ", "\x00", *texts, texts[0], "new york city " * 40_000]


def _phrases_by_hand(rows: list[tuple], least: int, first: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                found.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = set()
    for lang, found in counts.items():
        total = sum(f for p, f in found.items() if len(p) == 1)
        frequent = {p: f for p, f in found.items() if f >= least and len(p) > 1}
        ranked = []
        for p, a in frequent.items():
            longer = (q for q, f in frequent.items() if len(q) > len(p) and 100 * f >= 80 * a)
            if any(p == q[i : i + len(p)] for q in longer for i in range(len(q) - len(p) + 1)):
                continue
            score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:first], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return result


@pytest.mark.parametrize(("least", "first"), [(5, 2000), (30, 7)])
def test_phrases_equal_a_count_by_hand(spark, least, first):
    rows = [(t, random.Random(i).choice(["en", "fr", None])) for i, t in enumerate(_made_up_texts(1, 300))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(5)
    got = [tuple(r) for r in collocations(docs, least=least, first=first).collect()]
    assert len(got) == len(set(got)) > 3
    assert set(got) == _phrases_by_hand(rows, least, first)
    assert collocations(docs.limit(0)).count() == 0


def _features(text: str | None) -> list[list[str]]:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return [[" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] for n in (1, 2, 3)]


def _draw_by_hand(texts: dict[int, str | None], target: list[str | None], percent: int) -> dict[int, tuple]:
    def buckets(text: str | None) -> list[int]:
        return [zlib.crc32(f.encode()) % 10_000 for some in _features(text) for f in some]

    ours, theirs = Counter(b for t in texts.values() for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    s, t = ours.total() + 10_000, theirs.total() + 10_000
    gain = {b: math.floor(1000 * math.log((theirs[b] + 1) * s / ((ours[b] + 1) * t))) for b in range(10_000)}
    rows = {}
    for key, text in texts.items():
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets(text))
        rows[key] = (len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    fit = sorted((-rows[k][2], k) for k, text in texts.items() if len(_features(text)[0]) >= LEAST_WORDS)
    ranks = {k: i for i, (_, k) in enumerate(fit[: percent * len(fit) // 100], 1)}
    return {k: (*row, ranks.get(k)) for k, row in rows.items()}


def test_a_draw_equals_one_by_hand(spark):
    texts = dict(enumerate(_made_up_texts(2, 400)))
    target = ["New York City, the city of x1", None, "été " * 30]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], "doc_id long, text string, rank string, n_words int").repartition(7)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = resample(docs, benchmark, percent=5)
    assert drawn.columns == ["doc_id", "text", "n_words", "n_features", "weight", "score", "rank"]
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in drawn.collect()}
    assert got == _draw_by_hand(texts, target, 5)
    assert resample(docs.limit(0), benchmark).count() == 0
    assert resample(docs, benchmark.limit(0)).where("rank IS NOT NULL").count() > 0


def test_a_draw_prefers_texts_like_the_target(spark):
    near, far = "the river runs to the sea and " * 6, "price list for spare parts of " * 6
    docs = spark.createDataFrame([(i, near if i % 10 == 0 else far) for i in range(1000)], "doc_id long, text string")
    drawn = resample(docs, docs.where("doc_id = 0"), percent=5).where("rank IS NOT NULL").collect()
    assert len(drawn) == 50
    assert all(r.doc_id % 10 == 0 for r in drawn)


def _library() -> tiktoken.Encoding:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})


def test_byte_level_ids_and_bytes_equal_the_library(spark):
    library = _library()
    rnd = random.Random(5)
    texts = [None, "", "  ", "<|endoftext|> it's", "日本語 \U0001f44d\U0001f3fd", "a" * 300_000, " " * 300_000 + "x", "word  \n\n it's 12² " * 40_000]
    texts += ["".join(rnd.choice("aB é's't1!\n\t \x1c\x85　<|>ß") for _ in range(rnd.randint(1, 80))) for _ in range(500)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, ids int")
    rows = byte_bpe.encode_and_decode(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.encode_and_decode(docs.limit(0)).count() == 0
    broken = byte_bpe.encode_and_decode(spark.createDataFrame([(bytearray(b"a\xff"),)], "text binary")).first()
    assert bytes(broken.decoded).decode() == "a�"


def test_pieces_never_cut_a_match():
    library = _library()
    rnd = random.Random(6)
    for _ in range(300):
        text = "".join(rnd.choice("aB é's't1!\n\t \x1c\x85\u3000<|>ß") for _ in range(rnd.randint(1, 80)))
        cut = list(byte_bpe.pieces(text, rnd.randint(1, 12)))
        assert "".join(cut) == text
        assert [i for p in cut for i in library.encode_ordinary(p)] == library.encode_ordinary(text)
