"""Collocations, found by Toivonen's sampling method.

Phrases that occur often in a sample of the texts are proposed.  One pass
over all documents then counts, exactly, the proposed phrases and their
negative border: the phrases that were not proposed although both phrases of
one word less inside them were (every single word belongs to it).  A phrase
cannot be frequent unless its parts are, so if no phrase of the border turns
out frequent, none is missing.  Otherwise the frequent ones join the proposal
and another pass counts what that adds to the border, until nothing does.

Most phrases of the border are rare.  So that they need not be shuffled as
text, each pass first adds up their occurrences by a part of their hash (the
PCY method), at two bytes each.  Only phrases whose hash part is frequent are
then counted by their text.

The proposal travels to the tasks as a bit set of fixed size.  Phrases that
share a bit with a proposed one are counted too, which costs time but changes
no result.  The same holds for frequent hash parts.

A phrase scores high when it accounts for much of the occurrences of the two
parts into which it is cut, at the cut where it does so least.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.common import join_spread, read_table, stored

LONGEST = 4
SUPPORT = 30
TOP = 2000
# A phrase is proposed when this share of all blocks holds it so many times.
SAMPLE, IN_SAMPLE = 0.03, 2
# A longer phrase that covers this part of a phrase's occurrences replaces it.
COVERED_PERCENT = 80
# The bit set takes 4 MB.
_BITS = 25
# Words for each hash part that is counted, and the most bits of a part: the
# bit set of the frequent ones takes 128 MB at most, 4 MB for 130 million words.
_WORDS_PER_PLACE, _MOST_BITS = 4, 30
# Occurrences that a task holds before it writes them.
_HELD = 1 << 22
# Words of all languages that a task holds before it writes them as blocks.
BLOCK_WORDS = 300_000
_SLICE = 1 << 20
_ROWS = 10_000

# A-Z to lower case, white space within a piece to a blank, ends of pieces to a stop.
_NORMAL = bytes.maketrans(string.ascii_uppercase.encode() + b"\t,;:!?\n\v\f\r",
                          string.ascii_lowercase.encode() + b" .........")
_STOP = b"."
_STEP = np.uint64(0x9E3779B97F4A7C15)
# The bit set that holds every phrase.
_ALL = np.full(1, ~np.uint64(0))


class _Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        return code


def _numbered(text: pa.Scalar, codes: _Codes) -> Iterator[np.ndarray]:
    """Codes of the words of a text, with a stop (0) between its pieces and
    after it."""
    data = text.as_buffer().to_pybytes().translate(_NORMAL) if text.is_valid else b""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _SLICE)
        end = len(data) if end < 0 else end
        words = data[start:end].replace(_STOP, b" . ").split()
        yield np.fromiter(map(codes.__getitem__, words), np.int32, len(words))
        start = end
    yield np.zeros(1, np.int32)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def numbered_blocks(docs: DataFrame) -> DataFrame:
    """(lang, n_words, words, borders, hashes, codes): the texts as blocks of
    word numbers, each with its own distinct words as one run of bytes, their
    borders in it and their hashes."""

    def block(lang: str, codes: _Codes, parts: list[np.ndarray]) -> pa.RecordBatch:
        packed, words = np.concatenate(parts), pa.array(list(codes), pa.binary())
        columns = [words.buffers()[2], words.buffers()[1], _word_hashes(list(codes)), packed]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.array([np.count_nonzero(packed)], pa.int64()),
             *(pa.array([memoryview(c).tobytes()], pa.binary()) for c in columns)],
            names=["lang", "n_words", "words", "borders", "hashes", "codes"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang not in held:
                    held[lang] = _Codes({_STOP: 0}), []
                codes, parts = held[lang]
                for part in _numbered(text, codes):
                    parts.append(part)
                    size += len(part)
                if size >= BLOCK_WORDS:
                    for name, found in held.items():
                        yield block(name, *found)
                    held, size = {}, 0
                    pa.default_memory_pool().release_unused()
        for name, found in held.items():
            yield block(name, *found)

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return rows.mapInArrow(number, "lang string, n_words long, words binary, borders binary, "
                                   "hashes binary, codes binary")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one word more."""
    return _mix(phrases * _STEP + words)


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - (64 * len(bits) - 1).bit_length())
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def phrase_bits(phrases: DataFrame) -> np.ndarray:
    """The bit set of a table with a column ``phrase``."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for phrase in batch.column(0).to_pylist():
                first, *rest = _word_hashes(phrase.split(b" "))
                for word in rest:
                    first = _longer(np.array([first]), np.array([word]))[0]
                found.append(int(first) >> (64 - _BITS))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["at"])

    at = F.col("at")
    words = phrases.select(F.col("phrase").cast("binary")).mapInArrow(places, "at long") \
        .groupBy(F.shiftright(at, 6).alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (_BITS - 6), np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def _distinct(codes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(one place, count) of every different phrase of ``size`` words among
    those at the places ``at``."""
    kind = codes[at].astype(np.int64)
    for k in range(1, size):
        key = kind * (int(codes.max()) + 1) + codes[at + k]
        if k == size - 1:
            _, first, counts = np.unique(key, return_index=True, return_counts=True)
            return at[first], counts
        kind = np.unique(key, return_inverse=True)[1]


def _border(hashes: np.ndarray, codes: np.ndarray, proposed: np.ndarray,
            before: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words in the phrase, places, hashes) of all occurrences in a block of
    the phrases of two words or more that ``proposed`` and its border hold and
    the earlier proposal ``before`` did not."""
    # Places of the phrases that are proposed, their hashes, and whether the
    # earlier proposal held them.
    known = _has(proposed, hashes)
    known[0] = False
    at = np.flatnonzero(known[codes])
    phrase = hashes[codes[at]]
    old = np.zeros(len(at), bool) if before is None else _has(before, hashes)[codes[at]]
    for size in range(2, LONGEST + 1):
        # Phrases whose two parts of one word less are proposed.
        pair = np.flatnonzero(at[1:] == at[:-1] + 1)
        at, old = at[pair], old[pair] & old[pair + 1]
        phrase = _longer(phrase[pair], hashes[codes[at + size - 1]])
        yield size, at[~old], phrase[~old]
        if size < LONGEST:
            inside = _has(proposed, phrase)
            at, phrase, old = at[inside], phrase[inside], old[inside]
            if before is not None:
                old &= _has(before, phrase)


def _packed(places: np.ndarray, least: int) -> pa.RecordBatch:
    """The places, at most ``least`` times each, as runs of their low 16 bits
    by the bits above."""
    places = np.sort(places)
    wanted = np.ones(len(places), bool)
    wanted[least:] = places[least:] != places[:-least]
    places = places[wanted]
    runs, starts = np.unique(places >> np.uint32(16), return_index=True)
    borders = (np.append(starts, len(places)) * 2).astype(np.int32)
    low = pa.Array.from_buffers(pa.binary(), len(runs), [
        None, pa.py_buffer(borders), pa.py_buffer(places.astype(np.uint16))])
    return pa.RecordBatch.from_arrays([pa.array(runs.astype(np.int32)), low], names=["run", "places"])


def likely_phrases(blocks: DataFrame, proposed: np.ndarray, before: np.ndarray | None, least: int,
                   n_words: int) -> np.ndarray:
    """A bit set with every phrase of two words or more that is found at least
    ``least`` times among those that ``proposed`` adds to ``before``, and with
    few others."""
    n_bits = min(max((n_words // _WORDS_PER_PLACE).bit_length(), 16), _MOST_BITS)
    shared = blocks.sparkSession.sparkContext.broadcast((proposed, before))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for hashes, codes in zip(*batch.columns):
                hashes, codes = np.frombuffer(hashes.as_buffer(), np.uint64), np.frombuffer(codes.as_buffer(), np.int32)
                for _, _, phrases in _border(hashes, codes, *shared.value):
                    held.append((phrases >> np.uint64(64 - n_bits)).astype(np.uint32))
                    size += len(phrases)
                if size >= _HELD:
                    yield _packed(np.concatenate(held), least)
                    held, size = [], 0
        if size:
            yield _packed(np.concatenate(held), least)

    def frequent(run: pa.Table) -> pa.Table:
        found = np.zeros(1 << 16, np.int64)
        for part in run["places"]:
            found += np.bincount(np.frombuffer(part.as_buffer(), np.uint16), minlength=1 << 16)
        return pa.table({"run": run["run"][:1], "bits": [np.packbits(found >= least, bitorder="little").tobytes()]})

    runs = blocks.select("hashes", "codes").mapInArrow(places, "run int, places binary") \
        .groupBy("run").applyInArrow(frequent, "run int, bits binary").toArrow()
    bits = np.zeros((1 << (n_bits - 16), 1 << 10), np.uint64)
    for run, found in zip(runs["run"].to_pylist(), runs["bits"]):
        bits[run] = np.frombuffer(found.as_buffer(), np.uint64)
    return bits.reshape(-1)


def _tally(words: pa.Array, hashes: np.ndarray, codes: np.ndarray, proposed: np.ndarray,
           before: np.ndarray | None, likely: np.ndarray) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """(words in the phrase, phrases, counts) of a block: what ``proposed``
    and its border hold and the earlier proposal ``before`` did not; of two
    words or more, only what ``likely`` holds."""
    if before is None:
        found = np.bincount(codes, minlength=len(words))[1:]
        yield 1, words[1:].filter(pa.array(found > 0)), found[found > 0]
    for size, at, phrases in _border(hashes, codes, proposed, before):
        at = at[_has(likely, phrases)]
        if len(at):
            start, counts = _distinct(codes, at, size)
            columns = [words.take(pa.array(codes[start + k])) for k in range(size)]
            yield size, pc.binary_join_element_wise(*columns, b" "), counts


def count_phrases(blocks: DataFrame, proposed: np.ndarray, before: np.ndarray | None,
                  least: int, likely: np.ndarray) -> DataFrame:
    """(lang, phrase, size, f) of the phrases found at least ``least`` times
    among those that ``proposed`` adds to ``before``.  ``likely`` holds those
    of two words or more that can be found so often."""
    shared = blocks.sparkSession.sparkContext.broadcast((proposed, before, likely))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, lang in enumerate(batch.column(0).to_pylist()):
                text, borders, hashes, codes = (c[k].as_buffer() for c in batch.columns[1:])
                hashes = np.frombuffer(hashes, np.uint64)
                words = pa.Array.from_buffers(pa.binary(), len(hashes), [None, borders, text])
                codes = np.frombuffer(codes, np.int32)
                for size, phrases, found in _tally(words, hashes, codes, *shared.value):
                    counted = pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), phrases,
                         pa.array(np.full(len(found), size, np.int32)), pa.array(found, pa.int64())],
                        names=["lang", "phrase", "size", "f"])
                    # Small batches keep the buffers small on both sides.
                    for start in range(0, len(found), _ROWS):
                        yield counted.slice(start, _ROWS)
                pa.default_memory_pool().release_unused()

    return blocks.select("lang", "words", "borders", "hashes", "codes") \
        .mapInArrow(count, "lang string, phrase binary, size int, f long") \
        .groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least) \
        .withColumn("phrase", F.col("phrase").cast("string"))


def frequent_phrases(blocks: DataFrame, support: int = SUPPORT) -> DataFrame:
    """(lang, phrase, size, f) of every phrase of at most ``LONGEST`` words
    that occurs at least ``support`` times in its language."""
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    sampled = blocks.sample(SAMPLE, seed=7)
    sample = count_phrases(sampled, _ALL, None, IN_SAMPLE, likely_phrases(sampled, _ALL, None, IN_SAMPLE, n_words))
    before, proposed, frequent = None, phrase_bits(sample.where(F.col("size") < LONGEST)), None
    while True:
        likely = likely_phrases(blocks, proposed, before, support, n_words)
        found = stored(count_phrases(blocks, proposed, before, support, likely), "phrases")
        frequent = found if frequent is None else frequent.unionByName(found)
        wider = proposed | phrase_bits(found.where(F.col("size") < LONGEST))
        if np.array_equal(wider, proposed):
            return frequent
        before, proposed = proposed, wider


def score_phrases(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of every frequent phrase of two words or
    more that no longer one covers."""
    known = frequent.select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))
    longer = frequent.where("size > 1").withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cut = F.col("cut")
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))) \
        .withColumn("first", part(1, cut)).withColumn("rest", part(cut + 1, F.col("size") - cut))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = join_spread(cuts, known.toDF("lang", side, name), ["lang", side], "phrase", "inner", salts=4)
    parts = F.col("l").cast("decimal(20,0)") + F.col("r")
    cuts = cuts.withColumn("score", F.call_function(
        "div", F.col("a").cast("decimal(20,0)") * F.lit(2_000_000), parts))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    inner = F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1)))
    covering = longer.where("size > 2").select("lang", inner.alias("phrase"), F.col("a").alias("longer")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    # A phrase of two words more is covered by one of those between, which is
    # at least as frequent, so looking one word further is enough.
    return lowest.join(covering, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * COVERED_PERCENT)) \
        .select("lang", "phrase", "a", "at.l", "at.r", "at.score")


def mine_phrases(docs: DataFrame, support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of every
    language, from rows with ``text`` and ``lang``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts and ``n`` all words
    of the language.  A NULL text has no words, a NULL language is ``und``,
    and repeated rows count as often as they stand.  A table without frequent
    phrases gives no rows.
    """
    blocks = stored(numbered_blocks(docs), "phrase_blocks", compression="zstd")
    scored = score_phrases(frequent_phrases(blocks, support))
    sizes = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .join(sizes, "lang") \
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The best phrases of every language of the documents."""
    return mine_phrases(read_table(spark, base, "documents"))
