"""Corpus jobs over a folder of tables: one function of (spark, tables_dir) per operator.

Each applies its operator with production settings to a whole table (``documents`` or ``pages``)
and returns one row per text with its measures, ids and digests.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltrend.llm import bpe, byte_bpe, collocations, decontaminate, extract, language_model, quality, repeats, resampling, simhash, toxicity, urls, warc
from paneltrend.sources.tables import read_table

# The curated address list: (verdict, host, path).
ADDRESS_LIST = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

TOXIC_FROM = 0.7  # score from which a text is called toxic


def _fold(count: int) -> Column:
    """A document's fold, from its id: the same in every run."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document: three-word shingles, two bits."""
    docs = read_table(spark, tables_dir, "documents")
    return simhash.simhash_groups(docs, shingle=3, max_bits=2).select("doc_id", "fingerprint", "component_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document, and whether it passes the rules of its language and source."""
    return quality.quality_rules(read_table(spark, tables_dir, "documents"), keep=["doc_id"])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record and report what the archives hold, read back from them."""
    records = warc.archive_pages(read_table(spark, tables_dir, "pages"), f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of byte-level tokens of every document, with digests of its token ids and of the bytes decoded from them."""
    coded = byte_bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most often: 2,000 each, of those found 30 times."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), least=30, first=2000)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those drawn: 5% of the longer ones."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    drawn = resampling.resample(docs, benchmark, percent=5, seed=42, keep=["doc_id"])
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other numbers, names and units."""
    return decontaminate.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])


def address_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL, from the address list or from rules mined from its verdicts."""
    judged = urls.filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), ADDRESS_LIST)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = extract.main_text(read_table(spark, tables_dir, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings takes from every document, with a digest of what is left."""
    cut = repeats.without_repeats(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out, so its scores can be judged."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold(3) == 1
    sample = toxicity.fitting_sample(docs.select("doc_id", "text"), read_table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_texts(docs, *toxicity.learn(sample), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    held_out = _fold(10) == 0
    scored = language_model.score_texts(read_table(spark, tables_dir, "documents"), ~held_out, keep=["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
