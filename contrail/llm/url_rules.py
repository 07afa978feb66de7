"""URL filtering by listed rules and by rules mined from labelled pages and those they decide.

A listed rule names a host and the beginning of a path. Pages that no listed rule fits are judged
by association rules: combinations of URL tokens that, among the pages already decided, nearly
always come with the same verdict. Mined rules are found through an index on their rarest token,
so a page only meets rules that share that token with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.near_duplicates import with_row_id
from contrail.operators.enrich import small_side
from contrail.operators.graph import Steps

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and a path's beginning."""

    verdict: str
    host: str
    path: str


RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, between the first :// and the next of / ? #, in lower case; and the path, up to
    the next of ? #. Both are empty for a null url or one without ://."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(url)), r"^[^?#]*", 0)
    return (F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit("")))


def listed_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"),
                                      F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's labels from the right, then the path's words, with each number
    written as #."""
    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda x: F.concat(F.lit("host:"), x))
    body = F.regexp_replace(F.lower(path), "[0-9]+", "#")
    parts = F.transform(F.split(body, r"[/._-]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, parts),
                                     lambda x: ~x.isin("host:", "path:")))


def mine_rules(labelled: DataFrame, *, min_support: float = 0.01, min_confidence: float = 0.8
               ) -> DataFrame:
    """(anchor, tokens, verdict, confidence, support) from rows of (tokens, verdict).

    ``support`` is a rule's share of the labelled rows. Tokens below ``min_support`` are left out
    first; all others are combined, wherever they stand in a URL.
    """
    spark = labelled.sparkSession
    schema = "anchor string, tokens array<string>, verdict string, confidence double, support double"
    if labelled.isEmpty():
        return spark.createDataFrame([], schema)
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    steps = Steps(spark, "url-rules")
    rules = steps.materialize(
        model.associationRules.withColumn("verdict", F.element_at("consequent", 1))
        .filter(F.col("verdict").startswith("="))
        .select(F.col("antecedent").alias("tokens"), F.substring("verdict", 2, 99).alias("verdict"),
                "confidence", "support"))
    common = (model.freqItemsets.filter(F.size("items") == 1)
              .select(F.element_at("items", 1).alias("anchor"), "freq"))
    anchors = (rules.withColumn("anchor", F.explode("tokens")).join(common, "anchor")
               .groupBy("tokens", "verdict", "confidence", "support")
               .agg(F.min_by("anchor", F.struct("freq", "anchor")).alias("anchor")))
    return steps.materialize(anchors.select("anchor", "tokens", "verdict", "confidence", "support"))


def judge_urls(pages: DataFrame, *, rules: Sequence[UrlRule] = tuple(RULES), key: str = "page_id",
               url: str = "url", label: str | None = None, otherwise: str = "allow", **mining
               ) -> DataFrame:
    """One row per page: (key, host, path, rule, verdict, confidence).

    ``rule`` is the longest listed rule that fits, such as 'com/fr/', and decides the verdict.
    Pages without one take the verdict of the mined rule of highest confidence, then support;
    ``confidence`` is that rule's. Pages that no mined rule fits get ``otherwise``. ``label`` names a
    column that says ``allow`` or ``block`` for pages judged before, by people or by their content.
    Rules are mined from these and, where it says neither, from listed rules' verdicts. Null and odd
    urls have an empty host and path and so no rule. Options for mining: see mine_rules.
    ``pages`` must be read from files (see near_duplicates.with_row_id).
    """
    known = F.lit(None).cast("string") if label is None else F.col(label)
    rows = with_row_id(pages.select(F.col(key), F.col(url).alias("__url"), known.alias("label")))
    host, path = host_and_path(F.col("__url"))
    rows = rows.select("row_id", key, host.alias("host"), path.alias("path"),
                       F.when(F.col("label").isin("allow", "block"), F.col("label")).alias("label"))
    rows = (rows.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
            .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    taught = rows.select("tokens", F.coalesce("label", "listed.verdict").alias("verdict"))
    mined = mine_rules(taught.filter("verdict IS NOT NULL"), **mining)
    index = small_side(mined.select("anchor", F.struct("confidence", "support", "verdict",
                                                       F.col("tokens").alias("needs")).alias("m")))
    open_tokens = F.when(F.col("listed").isNull(), F.col("tokens"))
    met = (rows.withColumn("anchor", F.explode_outer(open_tokens)).join(index, "anchor", "left")
           .withColumn("m", F.when(F.size(F.array_except("m.needs", "tokens")) == 0, F.col("m"))))
    return (met.groupBy("row_id", key, "host", "path", "listed").agg(F.max("m").alias("m"))
            .select(key, "host", "path", "listed.rule",
                    F.coalesce("listed.verdict", "m.verdict", F.lit(otherwise)).alias("verdict"),
                    "m.confidence"))
