"""Sharding by extendible hashing.

The leading bits of a document's hash choose its shard.  All documents
start in one shard; one that is larger than the byte limit is split on the
next bit, and only that one, until every shard fits.  The directory lists,
for a prefix length that all splits of a level fit into, which shard each
prefix leads to.  It is computed from the byte counts per prefix, so the
documents are not moved to find the splits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import read_table, stored, whole_row

SHARD_BYTES = 64 * 1024 * 1024
# Levels of splits below the expected depth that one pass looks ahead.
_AHEAD = 4
# Bits of the 64-bit hash that prefixes may use.
_MOST_BITS = 62


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _document_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _prefix(value: Column, bits: int) -> Column:
    return F.shiftrightunsigned(value, 64 - bits) if bits else F.lit(0).cast("long")


def _splits(rows: DataFrame, start: int, end: int, limit: int) -> DataFrame:
    """Every prefix of ``start`` to ``end`` bits with its bytes, documents
    and whether it may stay whole: within the limit, or of one hash only."""
    sums = [F.sum("bytes").alias("bytes"), F.sum("docs").alias("docs"),
            F.min("low").alias("low"), F.max("high").alias("high")]
    cells = rows.select(_prefix(F.col("hash"), end).alias("cell"), "bytes",
                        F.lit(1).alias("docs"), F.col("hash").alias("low"),
                        F.col("hash").alias("high")).groupBy("cell").agg(*sums)
    whole = (F.col("bytes") <= limit) | (F.col("low") == F.col("high")) \
        | (F.col("depth") == _MOST_BITS)
    return cells.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(end)))) \
        .groupBy("depth", F.expr(f"shiftrightunsigned(cell, {end} - depth)").alias("prefix")) \
        .agg(*sums).select("depth", "prefix", "bytes", "docs", whole.alias("fits"))


def _directory(nodes: DataFrame, start: int, end: int) -> DataFrame:
    """The shard that each prefix of ``end`` bits leads to.  Shards are the
    prefixes that fit although the one above them did not."""
    split = nodes.where("NOT fits").select(
        (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above"),
        F.lit(True).alias("was_split"))
    shards = nodes.where("fits").withColumn("above", F.shiftrightunsigned("prefix", 1)) \
        .join(split, ["depth", "above"], "left") \
        .where((F.col("depth") == start) | F.col("was_split"))
    span = f"shiftleft(1L, {end} - depth)"
    bits = F.when(F.col("depth") > 0, F.expr("lpad(bin(prefix), depth, '0')")).otherwise("")
    return shards.select(
        F.expr(f"explode(sequence(prefix * {span}, (prefix + 1) * {span} - 1))").alias("cell"),
        F.concat(F.lit("b"), bits).alias("shard"), F.col("bytes").alias("shard_bytes"),
        F.col("docs").alias("shard_docs"))


def directories(rows: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """(bits, directory) per level for rows of ``hash`` and ``bytes``.

    One level is the rule.  Prefixes that are still too large at its end,
    as very long documents may make them, are split further in the next.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    width = max(0, math.ceil(math.log2(max(total, 1) / limit))) + _AHEAD
    levels, start = [], 0
    while True:
        end = min(start + width, _MOST_BITS)
        nodes = stored(_splits(rows, start, end, limit), "shard_splits")
        levels.append((end, stored(_directory(nodes, start, end), "shard_directory")))
        too_large = nodes.where(f"NOT fits AND depth = {end}").select(F.col("prefix").alias("cell"))
        if too_large.isEmpty():
            return levels
        rows = rows.withColumn("cell", _prefix(F.col("hash"), end)) \
            .join(too_large, "cell", "left_semi").drop("cell")
        start = end


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``shard``,
    ``shard_bytes`` and ``shard_docs``.

    A shard's UTF-8 text is at most ``limit`` bytes, unless it holds a
    single longer document, which is not cut.  Rows with equal id and text
    hash alike and cannot be parted.  A NULL text has no bytes.
    """
    placed = docs.select(whole_row(docs).alias("doc"), _document_hash().alias("hash"))
    found = {"shard": [], "shard_bytes": [], "shard_docs": []}
    sizes = docs.select(_document_hash().alias("hash"), _document_bytes().alias("bytes"))
    for k, (bits, directory) in enumerate(directories(sizes, limit)):
        names = {c: f"{c}_{k}" for c in found}
        placed = placed.withColumn("cell", _prefix(F.col("hash"), bits)) \
            .join(directory.withColumnsRenamed(names), "cell", "left").drop("cell")
        for c, columns in found.items():
            columns.append(names[c])
    return placed.select("doc", *[F.coalesce(*columns).alias(c) for c, columns in found.items()])


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` as one Parquet folder ``shard=<prefix>`` per shard.
    An input column named ``shard`` is replaced."""
    assign_shards(docs.drop("shard"), limit).select("doc.*", "shard") \
        .repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document, with the shard's size."""
    return assign_shards(read_table(spark, base, "documents")).select(
        "doc.doc_id", "shard", "shard_bytes", "shard_docs")
