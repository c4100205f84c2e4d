"""URL filter: a host and path list first, association rules mined from its verdicts for the rest.

A curated list judges part of the web. Spark's FP-growth finds token combinations that go with its
verdicts, rules of low support or confidence are pruned, and the rest judge URLs the list leaves
open. Confidence is the share among all pages, so tokens that are also common on open pages prove
nothing: a list that blocks two languages of a domain doesn't block the whole domain. Each rule is filed under its rarest token, so a URL only meets rules that share that token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneltrend.sources.tables import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICTS = ("allow", "block")


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both empty for a null or a URL without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url), F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(address, pattern, 1), UPPER, LOWER), "path": F.regexp_extract(address, pattern, 2)})


def listed_rule(rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest (verdict, host, path) entry that covers ``host`` and ``path``.

    An entry covers its host and all subdomains, where the path starts with its path.
    """
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        covers = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        found = F.when(covers, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: str = "url") -> Column:
    """Distinct tokens of a URL: labels of the host, words of the path, names in the query; numbers as one token."""
    query = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    pieces = lambda text, by, kind: F.transform(
        F.array_remove(F.split(text, by), ""), lambda t: F.concat(F.lit(kind), F.when(t.rlike("^[0-9]+$"), F.lit("#")).otherwise(t))
    )
    return F.sort_array(F.array_distinct(F.concat(pieces(F.col("host"), r"\.", "h:"), pieces(F.col("path"), r"[/._-]", "p:"), pieces(F.regexp_replace(query, "=[^&]*", ""), "&", "q:"))))


def mine_rules(judged: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Rules (key, antecedent, verdict, confidence, support) from rows with ``tokens`` and ``verdict``.

    The verdict of a page that the list leaves open is null; such pages lower the confidence of their tokens.
    A rule is dropped when a shorter one with the same verdict is at least as confident. ``key`` is
    the antecedent's rarest token.
    """
    verdicts = F.array_compact(F.array(F.concat(F.lit("="), "verdict")))
    baskets = judged.where(F.size("tokens") > 0).select(F.concat("tokens", verdicts).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence, itemsCol="items").fit(materialize(baskets))
    verdict = F.element_at("consequent", 1)
    rules = materialize(model.associationRules.where(F.startswith(verdict, F.lit("="))).select("antecedent", F.substring(verdict, 2, 9).alias("verdict"), "confidence", "support"))
    shorter = rules.select(F.col("antecedent").alias("part"), F.col("verdict").alias("v"), F.col("confidence").alias("c"))
    one_less = rules.withColumn("left_out", F.explode("antecedent")).withColumn("part", F.sort_array(F.array_except("antecedent", F.array("left_out"))))
    implied = one_less.join(shorter.withColumn("part", F.sort_array("part")), "part").where("v = verdict AND c >= confidence").select("antecedent", "verdict").distinct()
    common = model.freqItemsets.where("size(items) = 1").select(F.element_at("items", 1).alias("token"), "freq")
    pruned = rules.join(implied, ["antecedent", "verdict"], "left_anti")
    rarest = pruned.withColumn("token", F.explode("antecedent")).join(common, "token").groupBy("antecedent", "verdict", "confidence", "support")
    return rarest.agg(F.min_by("token", F.struct("freq", "token")).alias("key"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url", min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """``pages`` with host, path, ``rule`` (the list's entry or null) and ``verdict``.

    URLs outside the list take the verdict of the most confident mined rule they match, and ``allow``
    where none matches. Every row is judged, repeated or null URLs too.
    """
    named = with_address(pages.drop("host", "path", "rule", "verdict"), url).withColumns({"_listed": listed_rule(rules), "_tokens": url_tokens(url)})
    mined = mine_rules(named.select(F.col("_tokens").alias("tokens"), "_listed.verdict"), min_support, min_confidence)
    kinds = named.where("_listed IS NULL").select("_tokens").distinct()  # URLs that differ in numbers only are judged once
    best = F.struct("confidence", "support", F.size("antecedent"), "verdict")
    matched = (
        kinds.withColumn("key", F.explode("_tokens"))
        .join(mined, "key")
        .where(F.size(F.array_except("antecedent", "_tokens")) == 0)
        .groupBy("_tokens")
        .agg(F.max_by("verdict", best).alias("_mined"))
    )
    joined = named.join(matched, "_tokens", "left")
    verdict = F.coalesce("_listed.verdict", "_mined", F.lit(VERDICTS[0]))
    return joined.withColumns({"rule": F.col("_listed.rule"), "verdict": verdict}).drop("_listed", "_tokens", "_mined")
