"""The whole corpus pipeline over small tables: which documents come out, and as which tokens."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from paneltrend.llm.bpe import encode_and_decode

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int) -> str:
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("aeioubcdlmnrst") for _ in range(rnd.randint(2, 9))) for _ in range(90)]
    return ". ".join(" ".join(words[i : i + 9]) for i in range(0, 90, 9)) + "."


@pytest.fixture(scope="module")
def question() -> str:
    return "When the train left the old station it held many people and after the next stop only a few people were still on it"


def _run(spark, folder, docs, items):
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_only_clean_distinct_documents_become_tokens(spark, tmp_path, question):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = {i: f"The {_prose(i)}" for i in range(40)}
    odd = {50: texts[3], 51: f"{_prose(51)} {question} {_prose(52)}", 52: "too short", 53: "again and again " * 60, 54: "", 55: None}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in {**texts, **odd}.items()]
    out = _run(spark, tmp_path, rows, [("q", question), ("word", "The"), ("empty", None)])
    got = {r.doc_id: r.ids for r in out.collect()}
    assert set(got) == set(texts)
    want = encode_and_decode(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert got == {r.doc_id: r.ids for r in want}


def test_empty_tables_give_no_tokens(spark, tmp_path):
    assert _run(spark, tmp_path, [], []).count() == 0
