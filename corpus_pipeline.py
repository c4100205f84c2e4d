"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage gets all documents that the one before it kept, and hands on the columns of ``documents``;
the last returns the tokens. Stages are written to the shared folder, so a lost executor never sends
the run back to its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltrend.llm import bpe, decontaminate, quality, repeats, simhash
from paneltrend.sources.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.quality_rules(docs).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.simhash_groups(docs, shingle=3, max_bits=2, keep=docs.columns).where("is_first").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand elsewhere too; characters that a cut splits go as well."""
    cut = repeats.without_repeats(docs, as_text=True)
    return cut.withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left, with its id, language and source."""
    return bpe.encode_and_decode(docs, keep=["doc_id", "lang", "source"]).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the whole table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
