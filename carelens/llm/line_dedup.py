"""Removal of lines that repeat across documents.

What is known about lines is kept in sorted runs of line hashes.  A new
batch of documents is merge-joined against the runs: lines that are already
known to be repeated are left out, the others become a run of their own.
When a level holds ``FAN_IN`` runs, they are merged into one run of the next
level, so each hash is rewritten only a few times however many batches come.

Batches must come from the highest document ids down.  The first document
seen with a line is then the one that keeps it, and a line that has reached
the limit needs no further records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, LongType, StringType, StructField, StructType,
)

from carelens.llm.common import join_spread, read_table, stored, whole_row

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 4
FAN_IN = 3


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """128-bit hash of the line without blanks at its ends and with A-Z in
    lower case; None when fewer than ``min_chars`` characters are left."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key.decode("utf-8", "surrogatepass")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, key): the keys of each document's lines, each once."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for row, text in enumerate(batch.column(1)):
                lines = text.as_py().encode("utf-8", "surrogatepass").split(b"\n")
                own = {line_key(line, min_chars) for line in lines} - {None}
                at += [row] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(found, pa.binary())],
                names=["doc_id", "key"])

    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return rows.mapInArrow(keys, StructType([rows.schema["doc_id"],
                                             StructField("key", BinaryType())]))


class LineRuns:
    """Levels of sorted runs of (key, n_docs, keep_id)."""

    def __init__(self, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS):
        self.min_docs, self.min_chars = min_docs, min_chars
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, docs: DataFrame) -> None:
        """Add a batch whose ids are all below those added before."""
        new = line_keys(docs, self.min_chars).groupBy("key").agg(
            F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keep_id"))
        for run in [run for level in self.levels for run in level]:
            known = run.where(F.col("n_docs") >= self.min_docs).select("key")
            new = new.join(known.hint("merge"), "key", "left_anti")
        self._put(new, 0)

    def _put(self, records: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(stored(records.sortWithinPartitions("key"), f"line_run_{level}"))
        if len(runs) == FAN_IN:
            self.levels[level] = []
            self._put(self._merged(runs), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        every = runs[0]
        for run in runs[1:]:
            every = every.unionByName(run)
        return every.groupBy("key").agg(F.sum("n_docs").alias("n_docs"),
                                        F.max("keep_id").alias("keep_id"))

    def repeated(self) -> DataFrame:
        """(key, keep_id) of the lines found in at least ``min_docs``
        documents, with the largest id among them."""
        return self._merged([run for level in self.levels for run in level]) \
            .where(F.col("n_docs") >= self.min_docs).select("key", "keep_id")


def _without(min_chars: int):
    """Column function (text, keys) -> the text without the lines that have
    one of the keys."""

    @F.arrow_udf(StructType([StructField("text", StringType()), StructField("n_lines", LongType()),
                             StructField("n_dropped", LongType())]))
    def cut(texts: pa.Array, keys: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for text, drop in zip(texts, keys):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            n_lines.append(data.count(b"\n") + 1)
            drop = set(drop.as_py() or ())
            if drop:
                lines = data.split(b"\n")
                left = [line for line in lines if line_key(line, min_chars) not in drop]
                kept.append(b"\n".join(left).decode("utf-8", "surrogatepass"))
                n_dropped.append(len(lines) - len(left))
            else:
                kept.append(text.as_py() or "")
                n_dropped.append(0)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()),
             pa.array(n_dropped, pa.int64())], names=["text", "n_lines", "n_dropped"])

    return cut


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                        batches: int = BATCHES) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``cut``: the ``text``
    left, ``n_lines`` before and ``n_dropped``.

    A line of at least ``min_chars`` characters that ``min_docs`` documents
    share stays only in the one with the largest (numeric) id.  A NULL text
    is one empty line.  Rows without an id are not counted and keep all
    their lines; rows that repeat an id count as one document.
    """
    runs = LineRuns(min_docs, min_chars)
    inner = [k / batches for k in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", inner)).first()[0] or []
    below = None
    for bound in [*sorted(set(bounds), reverse=True), None]:
        batch = docs if below is None else docs.where(F.col("doc_id") <= below)
        runs.add(batch if bound is None else batch.where(F.col("doc_id") > bound))
        below = bound
    hits = join_spread(line_keys(docs, min_chars), runs.repeated(), ["key"], spread="doc_id",
                       how="inner").where("doc_id <> keep_id")
    drops = stored(hits.groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.collect_set("key").alias("keys")), "line_drops")
    rows = docs.select(whole_row(docs).alias("doc"))
    # The same plan at every size: most documents may have lines to drop.
    return rows.join(drops.hint("merge"), F.col("doc.doc_id") == F.col("of_doc"), "left") \
        .select("doc", _without(min_chars)("doc.text", "keys").alias("cut"))


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines and dropped lines per document, with the digest of the rest."""
    return drop_repeated_lines(read_table(spark, base, "documents")).select(
        "doc.doc_id", "cut.n_lines", "cut.n_dropped",
        F.sha2("cut.text", 256).alias("kept_sha256"))


DOCUMENT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keep_id FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT keyed.*, keep_id IS NOT NULL AND keep_id <> doc_id AS dropped
    FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
