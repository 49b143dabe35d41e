"""Quality rules with thresholds learned per language and source.

Two base rules hold everywhere: a text needs ``MIN_WORDS`` words, and at
most half of them may stand in repeated three-word phrases.  The other
limits are not fixed.  For every measure a quantile sketch is built per
language and source over the texts that pass the base rules; a text is
rejected when a measure lies far outside the middle half of its group.
Sketches merge, so the quartiles of a group are blended with those of its
language, without another look at the texts: the more texts a group has, the
more its own count.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carelens.llm.common import read_table, stored, whole_row

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Sketch size: quantile ranks are right to about 0.2 %.
SKETCH_K = 1000
# A group with this many texts counts as much as its language.  Its quartiles
# are then right to about a third of their distance, little next to SPREADS.
EVEN_GROUP = 20
# Limits lie this many spreads beyond the quartiles.
SPREADS = 3.0
# Measure -> (least spread, whether low values are rejected too).  The least
# spread keeps harmless variation in groups whose texts are nearly alike.  Texts
# labelled good repeat up to 0.34 of their lines and have up to 0.29 of their
# words in repeated phrases; the limits are 0.36 and 0.3 where most repeat none.
MEASURES = {
    "word_length": (1.0, True),
    "symbols_per_word": (0.05, False),
    "dup_line_share": (0.12, False),
    "repeat_word_share": (0.1, False),
}

_BLANKS = b" \t\n\r\x0b\f"
_SYMBOLS = b"#*$%&|<>"
_STATS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def measure_text(text: str | None) -> tuple[int, ...]:
    """The counts in ``_STATS``.  Words are separated by ASCII blanks;
    ``n_lines`` counts lines with a word, ``n_dup_lines`` those of them that
    equal an earlier line, ``n_repeat_words`` the words that stand in a
    three-word window found more than once.  A NULL text has no words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        starts = np.array([counts[w] > 1 for w in windows])
        inside = np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift: shift + len(starts)] |= starts
        repeated = int(inside.sum())
    return (len(words),
            len(text or "") - len(data) + len(data.translate(None, _BLANKS)),
            len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated)


@F.arrow_udf(StructType([StructField(c, LongType()) for c in _STATS]))
def text_stats(texts: pa.Array) -> pa.Array:
    rows = np.array([measure_text(t.as_py()) for t in texts], np.int64).reshape(-1, len(_STATS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=_STATS)


# Keeps Spark from running it a second time to filter on its result.
text_stats = text_stats.asNondeterministic()


def _measures(stats: str) -> dict[str, Column]:
    part = lambda n, of: F.col(f"{stats}.{n}") / F.greatest(F.col(f"{stats}.{of}"), F.lit(1))
    return {"word_length": part("word_chars", "n_words"),
            "symbols_per_word": part("n_symbols", "n_words"),
            "dup_line_share": part("n_dup_lines", "n_lines"),
            "repeat_word_share": part("n_repeat_words", "n_words")}


def _base_failed(stats: str) -> Column:
    words = F.col(f"{stats}.n_words")
    return (words < MIN_WORDS) | (
        100 * F.col(f"{stats}.n_repeat_words") > MAX_REPEATED_PERCENT * words)


def group_limits(docs: DataFrame) -> DataFrame:
    """(lang, source, <measure>_low, <measure>_high) per language and source
    with a text that passes the base rules; NULL is a language or source of
    its own."""
    measured = docs.select("lang", "source", text_stats("text").alias("stats")) \
        .where(~_base_failed("stats")).select("lang", "source", *[
            value.alias(name) for name, value in _measures("stats").items()])
    groups = stored(measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in MEASURES]),
        "quality_sketches")
    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(*[
        F.kll_merge_agg_double(m, F.lit(SKETCH_K)).alias(f"{m}_lang") for m in MEASURES])
    own = F.col("n") / (F.col("n") + EVEN_GROUP)

    def quartile(measure: str, rank: float) -> Column:
        of_group, of_language = (F.kll_sketch_get_quantile_double(c, F.lit(rank))
                                 for c in (measure, f"{measure}_lang"))
        return own * of_group + (1 - own) * of_language

    limits = []
    for m, (least, two_sided) in MEASURES.items():
        q1, q3 = quartile(m, 0.25), quartile(m, 0.75)
        spread = SPREADS * F.greatest(q3 - q1, F.lit(least))
        limits += [(q1 - spread if two_sided else F.lit(float("-inf"))).alias(f"{m}_low"),
                   (q3 + spread).alias(f"{m}_high")]
    return groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))) \
        .select("lang", "source", *limits)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``stats``,
    ``base_failed`` and ``kept``.

    The limits cover all rows and are stored, so that Spark sends them to
    every task when they are small and joins by language and source when
    not.  NULL and empty texts fail the base rules; an empty table gives an
    empty result.
    """
    limits = stored(group_limits(docs), "quality_limits").withColumnsRenamed(
        {"lang": "of_lang", "source": "of_source"})
    rows = docs.select(whole_row(docs).alias("doc"), text_stats("text").alias("stats"))
    inside = F.lit(True)
    for name, value in _measures("stats").items():
        inside &= value.between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    joined = rows.join(limits, F.col("doc.lang").eqNullSafe(F.col("of_lang"))
                       & F.col("doc.source").eqNullSafe(F.col("of_source")), "left")
    failed = _base_failed("stats")
    return joined.select("doc", "stats", failed.alias("base_failed"),
                         (~failed & F.coalesce(inside, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    judged = judge_quality(read_table(spark, base, "documents"))
    return judged.select("doc.doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols",
                         "stats.n_dup_lines", "stats.n_repeat_words", "base_failed", "kept")
