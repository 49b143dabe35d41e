"""Mined phrases against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from carelens.llm import phrase_mining
from carelens.llm.phrase_mining import mine_phrases


def _counted(rows, support, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[k:k + size]) for k in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        ranked = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a
                   and any(q[k:k + len(p)] == p for k in range(len(q) - len(p) + 1))
                   for q, b in candidates.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def _texts(rng, n):
    phrases = [["in", "front", "of", "the"], ["New", "York"], ["new", "york", "city"], ["a", "b", "a", "b"]]
    for _ in range(n):
        text = ""
        for _ in range(rng.randrange(40)):
            words = rng.choice(phrases) if rng.random() < 0.3 else [f"w{int(rng.paretovariate(0.7)) % 300}"]
            text += rng.choice([" ", "\t ", " ", " ", ", ", ".\n", "é "]) + " ".join(words)
        yield text


@pytest.mark.parametrize("sample, block", [(0.4, 500), (0.0, 2_000_000)])
def test_equals_a_full_count(spark, monkeypatch, sample, block):
    """Without a sample, every phrase is found through the border."""
    monkeypatch.setattr(phrase_mining, "SAMPLE", sample)
    monkeypatch.setattr(phrase_mining, "BLOCK_WORDS", block)
    rng = random.Random(4)
    rows = [(t, rng.choice(["en", "en", "de", None])) for t in _texts(rng, 500)] + [(None, "en"), ("", None)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = mine_phrases(docs, support=8, top=40)
    assert sorted(map(tuple, found.collect())) == _counted(rows, 8, 40)


def test_odd_rows(odd_docs):
    assert {r.phrase for r in mine_phrases(odd_docs, support=2).collect()} >= {"one two", "word0 word1 word2 word3"}
    assert mine_phrases(odd_docs.limit(0)).count() == 0


def test_rare_phrases_are_screened_by_hash(spark):
    """Of 20,000 pairs of known words, only the three frequent ones stay."""
    rng = random.Random(2)
    pairs = rng.sample([f"w{a} w{b}" for a in range(200) for b in range(200)], 20_000)
    docs = spark.createDataFrame([(". ".join(pairs), "en")] + [(". ".join(pairs[:3]), "en")] * 7, "text string, lang string")
    blocks = phrase_mining.numbered_blocks(docs.repartition(4)).cache()
    words = phrase_mining.phrase_bits(spark.createDataFrame([(f"w{a}",) for a in range(200)], "phrase string"))
    likely = phrase_mining.likely_phrases(blocks, words, None, 8, 40_042)
    assert int(np.bitwise_count(likely).sum()) == 3
    sent = phrase_mining.count_phrases(blocks, words, None, 1, likely).where("size = 2")
    assert {(r.phrase, r.f) for r in sent.collect()} >= {(p, 8) for p in pairs[:3]} and sent.count() < 30


def test_long_texts_are_read_in_slices(monkeypatch):
    import pyarrow as pa
    text = pa.scalar("Ab, c\td " * 50)
    whole = np.concatenate(list(phrase_mining._numbered(text, phrase_mining._Codes({b".": 0}))))
    monkeypatch.setattr(phrase_mining, "_SLICE", 7)
    sliced = np.concatenate(list(phrase_mining._numbered(text, phrase_mining._Codes({b".": 0}))))
    assert whole.tolist() == sliced.tolist() == [1, 0, 2, 3] * 50 + [0]
