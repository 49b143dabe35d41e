"""URL filtering with pattern rules that are looked up by a rare token.

A rule list may hold very many patterns, and running all of them on every
URL is out of the question.  Each rule is therefore filed under one literal
token that any matching URL must contain, the one that the fewest URLs
have.  The tokens of a URL fetch the few rules filed under them, and only
those run as regular expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import read_table, stored

# Host and path rules: (rule, verdict).  A rule covers its host with all
# subdomains, where the path starts with the rule's path.
SITE_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
# Words that give away a host when they stand between its dots and hyphens.
HOST_WORDS = ["adult", "betting", "casino", "cheap-pills", "payday", "pills", "poker", "porn",
              "replica", "spam", "viagra", "warez", "xxx"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or
    the end, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != ""))


def _quoted(text: Column) -> Column:
    return F.concat(F.lit("\\Q"), text, F.lit("\\E"))


def rule_table(spark: SparkSession, site_rules: Sequence[tuple[str, str]],
               host_words: Sequence[str]) -> DataFrame:
    """(rule, verdict, weight, pattern, tokens) per rule.

    ``pattern`` runs on ``.host/path``; ``tokens`` are the whole tokens that
    every match contains.  The last token of a site rule counts only when
    the rule goes on after it, as ``/1`` also fits ``/123``.  A site rule
    beats a host word, and a longer site rule a shorter one.
    """
    kind = F.col("kind")
    rule = F.col("rule")
    site = F.regexp_extract_all(F.concat(F.lit("."), rule),
                                F.lit("(?<=[^A-Za-z0-9])[A-Za-z0-9]+(?=[^A-Za-z0-9])"), F.lit(0))
    rows = [("site", r, v) for r, v in site_rules] + [("word", w, "block") for w in host_words]
    return spark.createDataFrame(rows, "kind string, rule string, verdict string").select(
        F.when(kind == "site", rule).alias("rule"), "verdict",
        F.when(kind == "site", F.length(rule)).otherwise(0).alias("weight"),
        F.when(kind == "site", F.concat(F.lit("^[^/]*\\."), _quoted(rule)))
        .otherwise(F.concat(F.lit("^[^/]*[.-]"), _quoted(rule), F.lit("([.-]|/|$)")))
        .alias("pattern"),
        F.when(kind == "site", F.array_distinct(F.transform(site, F.lower)))
        .otherwise(_tokens(rule)).alias("tokens"))


def rule_index(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``rules`` with the ``token`` each is filed under: of its tokens the
    one that the fewest rows of ``urls`` (with ``tokens``) have.  A rule
    without a whole token is filed under the empty one, which every URL is
    looked up by."""
    wanted = rules.select(F.explode("tokens").alias("token")).distinct()
    seen = urls.select(F.explode("tokens").alias("token")) \
        .groupBy("token").agg(F.count(F.lit(1)).alias("n")).join(wanted, "token", "left_semi")
    keys = ["rule", "verdict", "weight", "pattern"]
    return rules.select(*keys, F.explode_outer("tokens").alias("token")) \
        .join(seen, "token", "left").groupBy(*keys) \
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"),
                            F.coalesce("token", F.lit("")).alias("token"))).alias("rarest")) \
        .select(*keys, F.col("rarest.token"))


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    The heaviest matching rule decides; ``rule`` is NULL when no site rule
    fits.  Without any match the verdict is ``allow``.  A NULL URL and one
    without ``://`` have an empty host and path.  Repeated rows stay apart,
    and columns other than ``page_id`` and ``url`` are not read.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), "page_id",
                        url_host(url).alias("host"), url_path(url).alias("path")) \
        .withColumn("target", F.concat(F.lit("."), "host", "path")) \
        .withColumn("tokens", _tokens(F.col("target")))
    index = stored(rule_index(urls, rules), "url_rules")
    looked_up = urls.withColumn(
        "token", F.explode(F.concat("tokens", F.array(F.lit(""))))).drop("tokens")
    found = F.when(F.regexp_like("target", F.col("pattern")),
                   F.struct("weight", "verdict", "rule"))
    best = looked_up.join(index, "token", "left") \
        .groupBy("row", "page_id", "host", "path").agg(F.max(found).alias("best"))
    return best.select("page_id", "host", "path", "best.rule",
                       F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL may enter the corpus, and by which rule."""
    return filter_urls(read_table(spark, base, "pages"),
                       rule_table(spark, SITE_RULES, HOST_WORDS))
