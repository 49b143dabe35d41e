"""Fill-in-the-middle texts against a transformation of whole strings."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from carelens.llm import fill_in_middle as fim


def _transformed(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) of a whole text."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame", [1 << 16, 11])
def test_equals_a_transformation_of_strings(spark, monkeypatch, frame):
    monkeypatch.setattr(fim, "FRAME_BYTES", frame)
    rng = random.Random(2)
    texts = ["".join(rng.choices(["ab", "é", "漢", "😀", "\n", "\n", " ", "<", "S>"], k=rng.randrange(60)))
             for _ in range(300)]
    texts += ["", None, "\n", "\n\n", "a", "a\n", "<P>", "x" * 100 + "\n" + "y" * 100, "<S<S", "<"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    filled = fim.fill_in_middle(fim.frame_texts(docs))
    found = filled.withColumn("output", fim.text_of("frames")) \
        .withColumn("sha", fim._digests("frames", "form")).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        expected = _transformed(row.doc_id, text)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == expected
        assert row.sha.output == hashlib.sha256(expected[-1].encode()).hexdigest()
        assert row.sha.restored == hashlib.sha256((text or "").encode()).hexdigest()
    assert {r.form for r in found} == {"plain", "spm", "psm"}


def test_only_cut_frames_are_decompressed(monkeypatch):
    lines = [b"line %d\n" % k for k in range(100)]
    compress = fim.zstandard.ZstdCompressor().compress
    text = fim.FramedText([compress(b"".join(lines[k:k + 10])) for k in range(0, 100, 10)])
    opened = []
    monkeypatch.setattr(text, "_decompress",
                        lambda data, real=text._decompress: opened.append(data) or real(data))
    ended = list(range(10, 101, 10))
    first, last = (text.after_lines(k, ended, ended)[0] for k in (15, 72))
    parts = [*text.between((0, 0), first), *text.between(first, last), *text.between(last, (10, 0))]
    assert set(opened) == {text.frames[1], text.frames[7]}
    assert sum(whole for whole, _ in parts) == 8


def test_odd_rows_and_shares(odd_docs):
    found = fim.fill_in_middle(fim.frame_texts(odd_docs)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in odd_docs.collect())
    assert {r.form for r in found if r.doc_id in (1, 2)} == {"plain"}
    none = fim.fill_in_middle(fim.frame_texts(odd_docs), percent=0)
    assert none.where(F.col("form") != "plain").count() == 0
    assert fim.fill_in_middle(fim.frame_texts(odd_docs.limit(0))).count() == 0
