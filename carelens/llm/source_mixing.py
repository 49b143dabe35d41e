"""Mixing documents to target shares of sources, languages and topics.

The tokens per source, language and topic are raked (iterative proportional
fitting) until their sums meet the target shares of all three at once.  The
ratio of wanted to present tokens, scaled so that the scarcest combination is
taken whole, is then each document's probability to be sampled.

Sources may be many, languages and topics are few.  Spark fits the sources;
the driver only ever sees the sums per language and topic.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.common import read_table, stored, whole_row

_log = logging.getLogger(__name__)

# Target shares are the present ones to this power: below 1, large sources,
# languages and topics give way to small ones.
EVENNESS = 0.95
TOLERANCE = 1e-6
MOST_ROUNDS = 100
# First pattern found in the text names its topic.
TOPICS = [
    ("legal", r"(?i)copyright|licen[cs]e|all rights reserved"),
    ("contact", r"[\w.]+@[\w-]+\.\w"),
    ("tabular", r" \| .* \| "),
]
OTHER_TOPIC = "general"


def text_topic(text: Column) -> Column:
    """A coarse topic by what the text contains."""
    topic = F.when(F.lit(False), "")
    for name, pattern in TOPICS:
        topic = topic.when(text.rlike(pattern), name)
    return topic.otherwise(OTHER_TOPIC)


def even_shares(cells: DataFrame, dimension: str, evenness: float = EVENNESS) -> DataFrame:
    """(dimension, share): target shares by the present tokens to the power
    ``evenness``.  They need not sum to 1."""
    return cells.groupBy(dimension).agg(
        F.pow(F.sum("tokens"), F.lit(evenness)).alias("share"))


def _fit_pairs(tokens: np.ndarray, rows: np.ndarray, columns: np.ndarray,
               factor: np.ndarray) -> np.ndarray:
    """Factors that give ``tokens * factor`` the wanted row and column sums."""
    for _ in range(MOST_ROUNDS):
        before = factor
        for axis, wanted in ((1, rows), (0, columns)):
            now = (tokens * factor).sum(axis=axis)
            scale = np.divide(wanted, now, out=np.ones_like(wanted), where=now > 0)
            factor = factor * np.expand_dims(scale, axis)
        if np.abs(factor / before - 1).max() < TOLERANCE:
            break
    return factor


def rake(cells: DataFrame, sources: DataFrame, langs: DataFrame, topics: DataFrame) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with ``weight``, the wanted
    tokens over the present ones.

    The other arguments give the target ``share`` per value.  Values without
    tokens are left out, and each set of shares is scaled to sum to 1.
    Targets may contradict each other, as with sources of one language each.
    Then the weights of the last fit hold: they meet the shares of the
    sources, and a warning tells how far languages and topics are off.
    """
    spark = cells.sparkSession
    targets = []
    for name, shares in (("lang", langs), ("topic", topics)):
        found = shares.join(cells.select(name).distinct(), name, "left_semi").orderBy(name).collect()
        values = np.array([r.share for r in found], float)
        targets.append(([r[name] for r in found], values / max(values.sum(), 1e-300)))
    (lang_names, lang_shares), (topic_names, topic_shares) = targets
    present = sources.join(cells.select("source").distinct(), "source", "left_semi")
    total = present.agg(F.sum("share")).first()[0] or 1.0
    cells = stored(cells.join(present.select("source", (F.col("share") / total).alias("share")),
                              "source"), "mix_cells")
    factor = np.ones((len(lang_names), len(topic_names)))
    if not factor.size:
        return cells.select("source", "lang", "topic", "tokens", F.lit(0.0).alias("weight"))
    mixed = np.zeros_like(factor)
    of_source = Window.partitionBy("source")
    for _ in range(MOST_ROUNDS):
        pairs = spark.createDataFrame(
            [(lang, topic, float(factor[i, k])) for i, lang in enumerate(lang_names)
             for k, topic in enumerate(topic_names)], "lang string, topic string, factor double")
        # One row per language and topic, all of them in the driver already.
        fitted = cells.join(F.broadcast(pairs), ["lang", "topic"]).withColumn(
            "scale", F.col("share") / F.sum(F.col("tokens") * F.col("factor")).over(of_source))
        tokens = np.zeros_like(factor)
        for r in fitted.groupBy("lang", "topic").agg(
                F.sum(F.col("tokens") * F.col("scale")).alias("n")).collect():
            tokens[lang_names.index(r.lang), topic_names.index(r.topic)] = r.n
        # The shares that the weights of this round give.
        last, mixed = mixed, tokens * factor
        before, factor = factor, _fit_pairs(tokens, lang_shares, topic_shares, factor)
        if np.abs(factor / before - 1).max() < 1e-3 or np.abs(mixed - last).max() < TOLERANCE:
            break
    off = max(np.abs(mixed.sum(axis=axis) / wanted - 1).max()
              for axis, wanted in ((1, lang_shares), (0, topic_shares)))
    if off > 1e-2:
        _log.warning("target shares cannot all be met: a language or topic is off by %.1f %%",
                     100 * off)
    return fitted.select("source", "lang", "topic", "tokens",
                         (F.col("scale") * F.col("factor")).alias("weight"))


def sample_mix(docs: DataFrame, evenness: float = EVENNESS) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``topic``, ``tokens``
    (words), ``probability`` and ``selected``.

    NULL and empty sources and languages are one category each.  A document
    without words has probability 1, as it changes no share.  The draw
    depends on id and text alone, so a rerun selects the same documents.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        whole_row(docs).alias("doc"), F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("lang", F.lit("")).alias("lang"), text_topic(text).alias("topic"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"))
    cells = stored(rows.where("tokens > 0").groupBy("source", "lang", "topic")
                   .agg(F.sum("tokens").alias("tokens")), "mix_tokens")
    weights = stored(rake(cells, *[even_shares(cells, d, evenness)
                                   for d in ("source", "lang", "topic")]), "mix_weights")
    most = weights.agg(F.max("weight")).first()[0] or 1.0
    chances = weights.select("source", "lang", "topic", (F.col("weight") / most).alias("chance"))
    draw = F.pmod(F.xxhash64("doc.doc_id", "doc.text"), F.lit(1 << 32)) / float(1 << 32)
    joined = rows.join(chances, ["source", "lang", "topic"], "left") \
        .withColumn("probability", F.when(F.col("tokens") > 0, F.col("chance")).otherwise(1.0))
    return joined.select("doc", "topic", "tokens", "probability",
                         (draw < F.col("probability")).alias("selected"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """Topic, words and sampling probability of every document, and whether
    it was drawn."""
    return sample_mix(read_table(spark, base, "documents")).select(
        "doc.doc_id", "doc.source", "doc.lang", "topic", "tokens", "probability", "selected")
