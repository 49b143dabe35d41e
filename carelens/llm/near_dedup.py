"""Near-duplicate documents by BagMinHash signatures.

A document is the bag of its five-word shingles, and two documents are near
duplicates when the weighted Jaccard similarity of their bags (shared
occurrences over all occurrences) is at least ``SIMILARITY``.

Signatures follow Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted
Sets" (2018).  The weight axis of every shingle is cut into doubling levels
[0,1), [1,2), [2,4), ..., each with a Poisson process of its own.  A shingle
with weight w takes part with the points that lie below w.  Every point falls
on a random component, and a component keeps its earliest point.  Two bags
agree in a component with exactly the probability of their weighted Jaccard
similarity.  A process ends as soon as its next point comes too late for
every component, so heavy shingles cost little.

Documents that agree in all components of a band are candidates.  They are
compared by their full bags, and links join documents into groups.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, LongType, StructField, StructType,
)

from carelens.llm.common import join_spread, read_table, stored, whole_row
from carelens.operators.components import event_graph_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two documents at the least similarity share a band with probability
# 1 - (1 - 0.8 ** 5) ** 24 = 0.9999.
BANDS, ROWS = 24, 5
COMPONENTS = BANDS * ROWS
# Documents of a bucket that a copy of their representative's bag serves.
SHARE = 1000
# Documents of a bucket in which a link can avoid the first of them.
FEWEST = 3
# Documents of a bucket that meet in one task: two blocks of at most this many
# documents and, where full bags are read, about this many bytes.
BLOCK = 1000
BLOCK_BYTES = 8 << 20
# Shingles whose signatures are computed together.
_BLOCK_SHINGLES = 250_000
_KNOWN_WORDS = 500_000

_NO_PUNCTUATION = string.punctuation.encode()
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """Hash of every word asked for; forgets them when they are many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    data = (text or "").lower().encode("utf-8", "surrogatepass")
    return data.translate(None, _NO_PUNCTUATION).split()


def shingles(words: list[bytes], hashes: _WordHashes) -> np.ndarray:
    """Hash of every run of five words; a shorter text is one shingle."""
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    found = np.full(count, size, np.uint64)
    for k in range(size):
        found = _mix(found * _STEP + codes[k: k + count])
    return found


def signatures(bags: list[np.ndarray]) -> np.ndarray:
    """BagMinHash signature of every non-empty bag of shingles, one row of
    ``COMPONENTS`` values each."""
    parts = [np.unique(bag, return_counts=True) for bag in bags]
    items = np.concatenate([p[0] for p in parts])
    weight = np.concatenate([p[1] for p in parts])
    doc = np.repeat(np.arange(len(bags)), [len(p[0]) for p in parts])
    # One process per shingle and level of its weight: [low, low + width).
    seed, of_doc, low, width, below = [_mix(items)], [doc], [np.zeros(len(items))], \
        [np.ones(len(items))], [weight]
    level = 1
    while (deep := weight > level).any():
        seed.append(_mix(_mix(items[deep]) + np.uint64(level)))
        of_doc.append(doc[deep])
        low.append(np.full(deep.sum(), float(level)))
        width.append(np.full(deep.sum(), float(level)))
        below.append(weight[deep])
        level *= 2
    seed, of_doc, low, width, below = map(np.concatenate, (seed, of_doc, low, width, below))
    earliest = np.full(len(bags) * COMPONENTS, np.inf)
    latest = np.full(len(bags), np.inf)
    time = np.zeros(len(seed))
    while len(seed):
        seed = seed + _STEP
        draw = _mix(seed)
        time = time - np.log(((draw >> np.uint64(11)) + 0.5) * 2.0 ** -53) / width
        going = time < latest[of_doc]
        seed, of_doc, low, width, below, time, draw = (
            x[going] for x in (seed, of_doc, low, width, below, time, draw))
        draw = _mix(draw ^ _STEP)
        component = (draw & np.uint64(0xFFFFFFFF)) % np.uint64(COMPONENTS)
        height = low + width * ((draw >> np.uint64(32)) * 2.0 ** -32)
        inside = height < below
        np.minimum.at(earliest, of_doc[inside] * COMPONENTS + component[inside].astype(np.int64),
                      time[inside])
        live = np.flatnonzero(np.bincount(of_doc, minlength=len(bags)))
        latest[live] = earliest.reshape(-1, COMPONENTS)[live].max(axis=1)
    return earliest.reshape(-1, COMPONENTS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of every signature."""
    values = signature.view(np.uint64).reshape(-1, BANDS, ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(values), 1))
    for k in range(ROWS):
        keys = _mix(keys * _STEP + values[:, :, k])
    return keys.view(np.int64)


def document_signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, words, bands) of every document with an id and a word;
    ``words`` is a 128-bit hash of its words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()

        def block(ids: list, contents: list[bytes], bags: list[np.ndarray]) -> pa.RecordBatch:
            keys = band_keys(signatures(bags)).ravel()
            offsets = pa.array(np.arange(len(bags) + 1, dtype=np.int32) * BANDS)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(contents, pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(keys))],
                names=["doc_id", "words", "bands"])

        for batch in batches:
            ids, contents, bags, held = [], [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if words := words_of(text.as_py()):
                    ids.append(doc_id)
                    contents.append(xxhash.xxh3_128_digest(b" ".join(words)))
                    bags.append(shingles(words, hashes))
                    held += len(words)
                    if held >= _BLOCK_SHINGLES:
                        yield block(ids, contents, bags)
                        ids, contents, bags, held = [], [], [], 0
            if ids:
                yield block(ids, contents, bags)

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    return rows.mapInArrow(sign, StructType([
        StructField("doc_id", LongType()), StructField("words", BinaryType()),
        StructField("bands", ArrayType(LongType()))]))


def _bags(docs: DataFrame) -> DataFrame:
    """(doc_id, bag): sorted 32-bit hashes of the document's shingle
    occurrences; the second occurrence of a shingle differs from the first,
    so that shared elements count shared occurrences."""

    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            bags = []
            for text in batch.column(1):
                found = np.sort(shingles(words_of(text.as_py()), hashes))
                first = np.searchsorted(found, found)
                nth = (np.arange(len(found)) - first).astype(np.uint64)
                bags.append(np.sort((_mix(found + nth * _STEP) >> np.uint64(32))
                                    .astype(np.uint32)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bags, pa.binary())],
                                             names=["doc_id", "bag"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        bag, "doc_id long, bag binary")


def overlap(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two bags from ``_bags``."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return 0.0
    both = np.sort(np.concatenate([x, y]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


@F.arrow_udf(DoubleType())
def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([overlap(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())


def _compare_all(table: pa.Table) -> pa.Table:
    """Links (a, b) that join the groups of a bucket, over (band, doc_id,
    label, block, first, second, bands, bag).

    Every two documents of different groups are compared by their full bags,
    unless an earlier link has joined their groups or they share an earlier
    band, whose bucket compares them.  Two different blocks only meet each
    other here.
    """
    ids, labels, block = (table[c].to_numpy() for c in ("doc_id", "label", "block"))
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    bags = [np.frombuffer(bag.as_buffer(), np.uint32) for bag in table["bag"]]
    sizes = np.array([len(bag) for bag in bags])
    known, codes = np.unique(np.concatenate(bags), return_inverse=True)
    bags = np.split(codes.astype(np.int32), np.cumsum(sizes)[:-1])
    at = int(np.flatnonzero(bands[0] == table["band"][0].as_py())[0])
    two_blocks = table["first"][0] != table["second"][0]
    _, group, members = np.unique(labels, return_inverse=True, return_counts=True)
    waiting = np.ones(len(ids), bool)
    own = np.zeros(len(known), bool)
    a, b = [], []
    # Small groups first: what is left at last is one group and needs no look.
    for k in np.argsort(members[group], kind="stable"):
        waiting[k] = False
        others = waiting & (labels != labels[k]) \
            & (np.minimum(sizes, sizes[k]) >= SIMILARITY * np.maximum(sizes, sizes[k]))
        if two_blocks:
            others &= block != block[k]
        others = np.flatnonzero(others)
        others = others[~(bands[others, :at] == bands[k, :at]).any(axis=1)]
        if not len(others):
            continue
        own[bags[k]] = True
        starts = np.cumsum(sizes[others]) - sizes[others]
        shared = np.add.reduceat(own[np.concatenate([bags[j] for j in others])], starts,
                                 dtype=np.int64)
        own[bags[k]] = False
        for j in others[shared / (sizes[others] + sizes[k] - shared) >= SIMILARITY]:
            if labels[j] != labels[k]:
                a.append(min(ids[j], ids[k]))
                b.append(max(ids[j], ids[k]))
                labels = np.where(labels == labels[j], labels[k], labels)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with the label of their group, which is their own id at first."""
    return members.join(labels, "doc_id", "left") \
        .withColumn("label", F.coalesce("label", "doc_id"))


def _mixed(labelled: DataFrame, *sizes: Column) -> DataFrame:
    """The buckets whose documents are not all in one group yet, with their
    first document ``head`` (id and group)."""
    return labelled.groupBy("band").agg(
        F.min("label").alias("low"), F.max("label").alias("high"),
        F.min(F.struct("doc_id", "label")).alias("head"), *sizes).where("low < high").drop("low", "high")


def _links_to_first(members: DataFrame, bags: DataFrame, labels: DataFrame) -> DataFrame:
    """Links (a, b) between the first document ``a`` of a bucket and its
    documents ``b`` of other groups.

    One document may be the first of many in large buckets, so its bag is
    copied for every ``SHARE`` documents of its largest one.
    """
    labelled = _labelled(members, labels)
    mixed = _mixed(labelled, F.ceil(F.count(F.lit(1)) / SHARE).cast("int").alias("copies"))
    pairs = join_spread(labelled, mixed, ["band"], "doc_id", "inner").where("label <> head.label") \
        .groupBy(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b")) \
        .agg(F.max("copies").alias("copies")) \
        .withColumn("copy", F.pmod(F.xxhash64("b"), "copies").cast("int"))
    copied = mixed.groupBy(F.col("head.doc_id").alias("doc_id")).agg(F.max("copies").alias("copies")) \
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    first = bags.join(copied, "doc_id").select(F.col("doc_id").alias("a"), "copy", F.col("bag").alias("bag_a"))
    second = bags.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b"))
    return pairs.join(first, ["a", "copy"]).join(second, "b") \
        .where(_similarity("bag_a", "bag_b") >= SIMILARITY).select("a", "b")


def _remaining_links(members: DataFrame, signed: DataFrame, bags: DataFrame,
                     labels: DataFrame) -> DataFrame:
    """Links (a, b) between groups that the first documents did not join.

    Large buckets are cut into blocks, and every two blocks meet in one task.
    """
    sized = _labelled(members, labels).join(
        bags.select("doc_id", F.length("bag").alias("bytes")), "doc_id")
    part = F.greatest(F.lit(1 / BLOCK), F.col("bytes") / BLOCK_BYTES)
    mixed = _mixed(sized, F.count(F.lit(1)).alias("n"), F.ceil(F.sum(part)).cast("int").alias("blocks")) \
        .where(F.col("n") >= FEWEST).select("band", "blocks")
    numbers = F.sequence(F.lit(0), F.col("blocks") - 1)
    return join_spread(sized, mixed, ["band"], "doc_id", "inner") \
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")) \
        .withColumn("other", F.explode(numbers)) \
        .select("band", "doc_id", "label", "block", F.least("block", "other").alias("first"),
                F.greatest("block", "other").alias("second")) \
        .join(signed.select("doc_id", "bands"), "doc_id").join(bags, "doc_id") \
        .groupBy("band", "first", "second").applyInArrow(_compare_all, "a long, b long")


def _joined(links: list[DataFrame]) -> DataFrame:
    """(doc_id, label) of every linked document; ``label`` names its group."""
    edges = reduce(DataFrame.unionByName, links).select(
        F.col("a").alias("u"), F.col("b").alias("v"))
    return stored(event_graph_components(edges).withColumnRenamed("u", "doc_id"), "near_labels")


def near_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id) of every document with an id and a word;
    ``group_id`` is the id of one document of the group.

    Texts with the same words are one text from the start.  Then the first
    text of every bucket is compared with those of other groups in it, and
    linked groups are joined, until no link is found any more.  This joins
    most of what belongs together with at most one comparison per text and
    band.  At last all remaining pairs of different groups that share a band
    are compared, so no link is missed.
    """
    signed = stored(document_signatures(docs), "near_signatures")
    copies = stored(signed.groupBy("words").agg(F.max("doc_id").alias("text_id")), "near_copies")
    buckets = signed.join(copies.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi") \
        .select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = stored(join_spread(buckets, shared, ["band"], "doc_id", "inner"), "near_buckets")
    texts = docs.select(F.col("doc_id").cast("long"), "text") \
        .join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    bags = stored(_bags(texts), "near_bags")
    links, labels = [], members.select("doc_id", F.col("doc_id").alias("label")).limit(0)
    while not (found := stored(_links_to_first(members, bags, labels), "near_links")).isEmpty():
        links.append(found)
        labels = _joined(links)
    found = stored(_remaining_links(members, signed, bags, labels), "near_links")
    if not found.isEmpty():
        labels = _joined([*links, found])
    grouped = copies.join(labels.withColumnRenamed("doc_id", "text_id"), "text_id", "left") \
        .select("words", F.coalesce("label", "text_id").alias("group_id"))
    return join_spread(signed.select("doc_id", "words"), grouped, ["words"], "doc_id", "inner") \
        .select("doc_id", "group_id")


def mark_near_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``group_id`` and
    ``kept``, true for the one document of each group that stays.

    Documents without a word, and rows without an id, are like no other and
    stay.  ``doc_id`` must be a whole number; rows that repeat an id are the
    same document and share its outcome.
    """
    groups = near_groups(docs).groupBy("doc_id").agg(F.min("group_id").alias("group_id")) \
        .where("group_id <> doc_id").withColumnRenamed("doc_id", "of_doc")
    rows = docs.select(whole_row(docs).alias("doc"))
    return rows.join(stored(groups, "near_dropped"), F.col("doc.doc_id") == F.col("of_doc"), "left") \
        .select("doc", F.coalesce("group_id", "doc.doc_id").alias("group_id"),
                F.col("group_id").isNull().alias("kept"))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document and whether it stays."""
    return mark_near_copies(read_table(spark, base, "documents")).select(
        "doc.doc_id", "group_id", "kept")
