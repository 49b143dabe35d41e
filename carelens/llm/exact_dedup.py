"""Exact deduplication that stays even under huge groups of copies.

Texts are grouped by their full content, in two steps.  First every task
combines its own copies, and what is left is merged within a salt, so that
the copies of one text are spread over ``SALTS`` groups.  Then the winners
of the salts, at most ``SALTS`` per text, are combined.  Both steps compare
whole texts.  Only then does the SHA-256 digest carry the outcome back to
the rows, again spread by a salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import join_spread, read_table, whole_row

SALTS = 16


def copy_groups(texts: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) of every text that occurs more than
    once; ``texts`` has ``doc_id``, ``text`` and ``digest``."""
    salted = texts.groupBy((F.spark_partition_id() % SALTS).alias("salt"), "digest", "text") \
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return salted.groupBy("digest", "text") \
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")) \
        .where("group_size > 1").drop("text")


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``text_sha256``,
    ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest ``doc_id`` stays.  A NULL text
    equals an empty one.  Rows without an id stay only in groups where no
    row has one; rows that repeat the largest id all stay, as they are the
    same document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(text, 256)
    groups = copy_groups(docs.select("doc_id", text.alias("text"), digest.alias("digest")))
    rows = docs.select(whole_row(docs).alias("doc"), digest.alias("digest"))
    joined = join_spread(rows, groups, ["digest"], spread="doc.doc_id", salts=SALTS)
    single = F.col("group_size").isNull()
    keep = F.when(single, F.col("doc.doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc", F.col("digest").alias("text_sha256"), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc.doc_id").eqNullSafe(keep).alias("kept"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return mark_copies(read_table(spark, base, "documents")).select(
        "doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
