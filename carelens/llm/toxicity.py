"""Toxicity of documents and of their sentences, learned from document labels.

Multiple-instance learning: a document is a bag of sentences, and it is
toxic when at least one of them is.  A logistic model scores each sentence
by its words; a noisy-or combines the sentence scores into the document's,
which is what the labels train.  A sentence counts only by what it adds to
the score of one about which nothing is known, and that score itself counts
once per document, so length alone makes no text toxic.  The sentence scores
then show where the toxic passages stand, although none was ever labelled.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from carelens.llm.common import id_hash_remainder, read_table, whole_row

# Most labelled documents of each label that the model is fitted on.
SAMPLE = 4000
FEATURES = 5000
MIN_DOCS = 4
# Beginnings of a word that are features besides the whole word, so that
# other forms of a known word count too.
STEMS = (5, 6)
# Evidence that a sentence needs before it counts, so that many harmless ones
# never add up to a toxic text.  Fitting goes without it: weights start at zero.
MARGIN = 3.0

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")
_KNOWN_WORDS = 500_000


def _features(word: str) -> list[str]:
    return [f"={word}", *(word[:n] for n in STEMS if len(word) >= n)]


def _sentences(text: str) -> list[dict[str, None]]:
    """The distinct words of every sentence that has any, in their order."""
    found = (dict.fromkeys(_WORD.findall(s)) for s in _SENTENCE.findall(text.lower()))
    return [words for words in found if words]


class SentenceModel:
    """Weights of word features and a bias; scores sentences and documents."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self._words: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": {}}

    def _word(self, word: str) -> float:
        value = self._words.get(word)
        if value is None:
            if len(self._words) >= _KNOWN_WORDS:
                self._words.clear()
            value = self._words[word] = sum(self.weights.get(f, 0.0) for f in _features(word))
        return value

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, and (start, end, score) of every sentence
        that is toxic rather than not.  A text without words scores as one
        sentence about which nothing is known."""
        total = math.log1p(math.exp(min(self.bias, 40)))
        least, located = math.log1p(math.exp(min(self.bias + MARGIN, 40))), []
        for match in _SENTENCE.finditer(text or ""):
            extra = sum(map(self._word, set(_WORD.findall(match[0].lower()))))
            if extra > MARGIN:
                z = min(self.bias + extra, 40)
                total += math.log1p(math.exp(z)) - least
                if z >= 0:
                    located.append((match.start(), match.end(), 1 / (1 + math.exp(-z))))
        return -math.expm1(-total), located


def fit(texts: list[str], toxic: list[int], steps: int = 300, rate: float = 0.1,
        penalty: float = 1e-4) -> SentenceModel:
    """Fit sentence weights so that the noisy-or of a document's sentences
    gives its label."""
    y = np.array(toxic, bool)
    seen = [Counter(), Counter()]
    # Word and sentence of every word of a sentence, document of every sentence.
    number_of: dict[str, int] = {}
    word, sentence, of_doc = array("i"), array("i"), array("i")
    for k, (text, label) in enumerate(zip(texts, toxic)):
        sentences = _sentences(text)
        seen[label].update({f for w in set().union(*sentences) for f in _features(w)})
        for words in sentences:
            word.extend([number_of.setdefault(w, len(number_of)) for w in words])
            sentence.extend([len(of_doc)] * len(words))
            of_doc.append(k)
    sizes = [max(1, (~y).sum()), max(1, y.sum())]
    gap = {f: abs(seen[1][f] / sizes[1] - seen[0][f] / sizes[0])
           for f in {*seen[0], *seen[1]} if seen[0][f] + seen[1][f] >= MIN_DOCS}
    chosen = sorted(gap, key=lambda f: (-gap[f], f))[:FEATURES]
    number = {f: k for k, f in enumerate(chosen)}
    pairs = [(k, number[f]) for w, k in number_of.items() for f in _features(w) if f in number]
    of_word, feature = np.array(pairs, np.int64).reshape(-1, 2).T
    word, sentence, of_doc = (np.array(x, np.int64) for x in (word, sentence, of_doc))
    known = np.bincount(of_word, minlength=len(number_of))[word] > 0
    word, sentence = word[known], sentence[known]
    w = np.zeros(len(chosen) + 1)
    w[-1] = -4.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        of_words = np.bincount(of_word, w[feature], minlength=len(number_of))
        extra = np.bincount(sentence, of_words[word], minlength=len(of_doc))
        z, unknown = w[-1] + extra, np.logaddexp(0, w[-1])
        counts = extra >= 0
        total = unknown + np.bincount(of_doc, counts * (np.logaddexp(0, z) - unknown), minlength=len(y))
        pull = np.where(y, -1.0 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)
        slope, slope_unknown = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-w[-1]))
        by_word = np.bincount(word, (counts * pull[of_doc] * slope)[sentence], minlength=len(number_of))
        by_bias = slope_unknown * pull.sum() + (counts * pull[of_doc] * (slope - slope_unknown)).sum()
        grad = np.append(np.bincount(feature, by_word[of_word], minlength=len(chosen)),
                         by_bias) / max(1, len(y))
        grad[:-1] += penalty * w[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel({f: float(w[k]) for f, k in number.items()}, float(w[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SentenceModel:
    """Model from at most ``sample`` documents of each label, those with the
    smallest hash of their id.  Labels other than 0 and 1 are left out;
    without both labels every text gets the score of an unknown sentence."""
    known = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    few = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
           for t in (0, 1)]
    rows = docs.select("doc_id", "text").where("text IS NOT NULL") \
        .join(F.broadcast(few[0].unionByName(few[1])), "doc_id").select("text", "toxic").collect()
    if len({r.toxic for r in rows}) < 2:
        return SentenceModel({}, -4.0)
    return fit([r.text for r in rows], [int(r.toxic) for r in rows])


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``toxicity``: the
    ``score`` of its text and the ``sentences`` that are toxic, as places in
    the text with a score each.  NULL counts as an empty text."""
    kind = StructType([StructField("score", DoubleType()), StructField("sentences", ArrayType(
        StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                    StructField("score", DoubleType())])))])

    @F.arrow_udf(kind)
    def scored(texts: pa.Array) -> pa.Array:
        rows = [model.score(t.as_py()) for t in texts]
        place = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        sentences = [[dict(zip(("start", "end", "score"), s)) for s in found] for _, found in rows]
        return pa.StructArray.from_arrays(
            [pa.array([score for score, _ in rows], pa.float64()),
             pa.array(sentences, pa.list_(place))], names=["score", "sentences"])

    return docs.select(whole_row(docs).alias("doc"), scored("text").alias("toxicity"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document with its toxic sentences, learned from
    four fifths of the labels; ``held_out`` marks the other fifth."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = learn_toxicity(docs, labels.where(id_hash_remainder(5) != 0))
    rows = score_toxicity(docs, model).select("doc.doc_id", "toxicity.*")
    return rows.select(
        "doc_id", F.coalesce(id_hash_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
