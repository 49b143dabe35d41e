"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams
(one to three letters, blanks at word ends), in order of frequency.  A
document is ranked the same way and gets the language whose profile is
nearest by the out-of-place distance: the sum over the document's n-grams
of how far each stands from its place in the profile (Cavnar and Trenkle,
"N-Gram-Based Text Categorization", 1994).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from carelens.llm.common import id_hash_remainder, read_table

PROFILE_SIZE = 400
UNDETERMINED = "und"
# n-grams that a task holds before it sums them up.
_BLOCK = 4_000_000
# Letters end below this code point; three of them fit into one integer.
_BITS = 18


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """Lower-case code of every letter, 0 for every other code point."""
    table = np.zeros(0x110000, np.int64)
    for code in range(1 << _BITS):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngrams(text: str) -> np.ndarray:
    """Every n-gram of the text as an integer, repeats included."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.zeros(len(points) + 2, np.int64)
    letters[1:-1] = _letter_table()[points]
    one = letters[letters > 0]
    a, b = letters[:-1], letters[1:]
    two = ((a << _BITS) | b)[(a > 0) | (b > 0)] | (1 << 60)
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    three = ((a << 2 * _BITS) | (b << _BITS) | c)[b > 0] | (2 << 60)
    return np.concatenate([one, two, three])


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """(lang, gram, place) of the ``size`` most frequent n-grams of every
    language, over all documents with a text and a ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        n_held = 0

        def summed() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                grams, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                     pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = ngrams(text.as_py())
                held.setdefault(lang, []).append(found)
                n_held += len(found)
                if n_held > _BLOCK:
                    yield from summed()
                    held, n_held = {}, 0
        yield from summed()

    known = docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.mapInArrow(count, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("place", F.row_number().over(order) - 1) \
        .where(F.col("place") < size).select("lang", "gram", "place")


class RankOrderModel:
    """Profiles of all languages as one table: a row per n-gram, a column
    per language, ``size`` where a profile lacks the n-gram."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int = PROFILE_SIZE):
        self.size = size
        self.langs = sorted({lang for lang, _, _ in rows})
        self.grams = np.unique(np.array([gram for _, gram, _ in rows], np.int64))
        self.places = np.full((len(self.grams), len(self.langs)), -1, np.int32)
        column = {lang: k for k, lang in enumerate(self.langs)}
        for lang, gram, place in rows:
            self.places[np.searchsorted(self.grams, gram), column[lang]] = place

    def predict(self, text: str | None) -> tuple[str, float]:
        """Nearest language and its closeness: 1 for the profile's own
        order, 0 when no n-gram is shared.  Equal distances go to the first
        language by name."""
        found = ngrams(text) if text else np.empty(0, np.int64)
        if not len(found) or not self.langs:
            return UNDETERMINED, 0.0
        grams, counts = np.unique(found, return_counts=True)
        top = grams[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        places = self.places[at]
        known = (self.grams[at] == top)[:, None] & (places >= 0)
        out_of_place = np.where(known, np.abs(places - np.arange(len(top))[:, None]), self.size)
        distance = out_of_place.sum(axis=0)
        best = int(distance.argmin())
        return self.langs[best], 1.0 - float(distance[best]) / (len(top) * self.size)


def identify_languages(docs: DataFrame, profiles: DataFrame,
                       size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``.

    ``und`` with score 0 for a NULL text, one without letters, or when no
    profile was learned.  Repeated rows each get their own result; columns
    other than ``doc_id`` and ``text`` are neither read nor returned.  The
    profiles are collected: ``size`` rows per language.
    """
    model = RankOrderModel([tuple(r) for r in profiles.collect()], size)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in results], pa.string()),
                 pa.array([score for _, score in results], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(predict, StructType([
        rows.schema["doc_id"], StructField("lang_pred", StringType()),
        StructField("score", DoubleType())]))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled
    ones; ``held_out`` marks the other third, which no profile has seen."""
    docs = read_table(spark, base, "documents")
    profiles = learn_profiles(docs.where(id_hash_remainder(3) != 1))
    return identify_languages(docs, profiles).select(
        "doc_id", F.coalesce(id_hash_remainder(3) == 1, F.lit(False)).alias("held_out"),
        "lang_pred", "score")
