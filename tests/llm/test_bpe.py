"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest

from paneltrend.llm.bpe import encode_and_decode

tokenizers = pytest.importorskip("tokenizers")


def test_ids_and_texts_equal_the_library(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rnd = random.Random(3)
    texts = [None, "", "  ", "ΟΔΟΣ Σ İstanbul", "<|endoftext|>it's<|startoftext|>", "aaaaaaa!!!!!", "日本語 👍🏽", "word " * 3000]
    texts += ["".join(rnd.choice("aAbB eéÉ'sTt 1!<|>\nΣßİ") for _ in range(rnd.randint(1, 60))) for _ in range(500)]
    rows = encode_and_decode(spark.createDataFrame([(t, 1) for t in texts], "text string, ids int"), keep=["text"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert list(r.ids) == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    assert encode_and_decode(spark.createDataFrame([], "text string")).count() == 0
